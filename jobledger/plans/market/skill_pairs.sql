WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS alone, count(DISTINCT job_id) OVER () AS all_jobs FROM {{job_skills}}
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS jobs, jobs / a.alone AS b_given_a, jobs / b.alone AS a_given_b,
    jobs * a.all_jobs / (a.alone * b.alone) AS lift
FROM mentions a JOIN mentions b ON a.job_id = b.job_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.alone, b.alone, a.all_jobs
HAVING count(*) >= 3
