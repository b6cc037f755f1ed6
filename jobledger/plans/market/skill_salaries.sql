WITH paid AS (
    SELECT job_id, currency, (low + high) / 2 AS pay, median((low + high) / 2) OVER (PARTITION BY currency) AS usual
    FROM {{salary_ranges}}
    WHERE currency IS NOT NULL
)
SELECT skill, currency, count(*) AS jobs, quantile_cont(pay, 0.25) AS p25, quantile_cont(pay, 0.5) AS p50,
    quantile_cont(pay, 0.75) AS p75, p50 / usual AS premium
FROM paid JOIN {{job_skills}} USING (job_id)
GROUP BY skill, currency, usual
