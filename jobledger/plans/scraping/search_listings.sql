SELECT search_id, page, pos, run_id,
    (row_number() OVER (PARTITION BY search_id ORDER BY page, pos) - 1)::INT AS ordinal,
    job_id, title, company, location, salary, description, posted, link
FROM {{all_listings}}
WHERE accepted
