SELECT search_id, page, pos, run_id, job_id, title FROM {{search_listings}} WHERE job_id <> ''
