WITH lists AS (SELECT *, saved_at::DATE - unnest(range(7))::INT AS window_start FROM saved_jobs)
SELECT window_start, skill, count(DISTINCT job_id) AS jobs
FROM lists JOIN {{list_items}} USING (core_requirements)
GROUP BY ALL
