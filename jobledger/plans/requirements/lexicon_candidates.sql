SELECT skill, count(*) AS jobs, count(DISTINCT nullif(company, '')) AS companies, min(job_id) AS example_job_id
FROM {{job_skills}} JOIN {{latest_records}} USING (job_id)
WHERE skill NOT IN (SELECT lower(term) FROM lexicon)
GROUP BY skill
HAVING count(*) >= 2
