SELECT * EXCLUDE (run_id, ordinal) FROM {{search_listings}}
