SELECT search_id, page, pos, job_id, link FROM {{search_listings}}
