SELECT search_id, page, pos, d.* FROM {{search_listings}} JOIN {{detail_fields}} d USING (run_id, job_id)
