WITH mentions AS (
    SELECT date_trunc('week', first_saved_at)::DATE AS week_start, job_id, skill
    FROM {{job_skills}} JOIN {{latest_records}} USING (job_id)
), weeks AS (
    SELECT week_start, count(DISTINCT job_id) AS all_jobs FROM mentions GROUP BY week_start
), shares AS (
    SELECT week_start, skill, count(*) AS jobs, count(*) / max(all_jobs) AS share
    FROM mentions JOIN weeks USING (week_start)
    GROUP BY week_start, skill
)
SELECT s.*, CASE WHEN s.week_start - 7 IN (SELECT week_start FROM weeks) THEN s.share - coalesce(e.share, 0) END AS share_change
FROM shares s LEFT JOIN shares e ON e.skill = s.skill AND e.week_start = s.week_start - 7
