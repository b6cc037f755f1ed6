WITH described AS (SELECT DISTINCT * FROM saved_jobs)
SELECT run_id, pos, job_id, coalesce(line, '') AS core_requirements
FROM described LEFT JOIN {{text_requirements}} USING (full_description)
