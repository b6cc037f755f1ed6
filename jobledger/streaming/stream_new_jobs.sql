SELECT sheet_id, job_id, saved_at AS first_seen, run_id, title, company, url
FROM saved_jobs
QUALIFY row_number() OVER (PARTITION BY sheet_id, job_id ORDER BY saved_at, run_id, pos) = 1
