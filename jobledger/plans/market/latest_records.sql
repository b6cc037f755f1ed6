-- Each job's latest record, and when the job was first saved.
SELECT *, min(saved_at) OVER (PARTITION BY job_id) AS first_saved_at
FROM saved_jobs
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY saved_at DESC, run_id DESC, pos DESC) = 1
