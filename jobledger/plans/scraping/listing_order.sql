SELECT search_id, page, pos, ordinal, job_id FROM {{search_listings}}
