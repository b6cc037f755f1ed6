WITH mentions AS (
    SELECT coalesce(nullif(classification, ''), '(unknown)') AS classification, job_id, skill
    FROM {{job_skills}} JOIN {{latest_records}} USING (job_id)
), totals AS (
    SELECT classification, count(DISTINCT job_id) AS all_jobs FROM mentions GROUP BY classification
)
SELECT classification, row_number() OVER (PARTITION BY classification ORDER BY count(*) DESC, skill)::INT AS place,
    skill, count(*) AS jobs, count(*) / max(all_jobs) AS share
FROM mentions JOIN totals USING (classification)
GROUP BY classification, skill
QUALIFY place <= 10
