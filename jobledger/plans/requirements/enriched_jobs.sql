-- Every merged job with its search's sheet and start, and the outcome of its model call.
WITH replies AS (
    SELECT run_id, job_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.choices[0].message') END AS message
    FROM model_replies
    QUALIFY row_number() OVER (PARTITION BY run_id, job_id ORDER BY replied_at DESC, body DESC NULLS LAST) = 1
)
SELECT j.*, s.sheet_id, s.started_at,
    CASE WHEN coalesce(full_description, '') = '' THEN 'skipped'
         WHEN json_type(message) = 'OBJECT' THEN 'answered' ELSE 'failed' END AS outcome,
    if(outcome = 'answered', message ->> '$.content', '') AS core_requirements
FROM {{merged_jobs}} j
JOIN searches s ON s.search_id = j.search_id
LEFT JOIN replies r ON r.run_id = j.run_id AND r.job_id = j.job_id
