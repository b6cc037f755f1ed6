WITH RECURSIVE mentions AS MATERIALIZED (
    SELECT job_id, skill, count(DISTINCT job_id) OVER () AS all_jobs FROM {{job_skills}}
), bundles AS (
    SELECT job_id, [skill] AS members, all_jobs FROM mentions
    UNION ALL
    SELECT b.job_id, list_append(members, skill), b.all_jobs
    FROM bundles b JOIN mentions m ON m.job_id = b.job_id AND m.skill > members[-1]
    WHERE len(members) < 5
    QUALIFY count(*) OVER (PARTITION BY members, skill) >= greatest(3, b.all_jobs / 200)
)
SELECT array_to_string(members, ', ') AS bundle, len(members)::INT AS skill_count, count(*) AS jobs, jobs / all_jobs AS support
FROM bundles
WHERE len(members) > 1
GROUP BY members, all_jobs
