WITH compared AS (
    SELECT *, captured_at > lag(captured_at) OVER (PARTITION BY run_id ORDER BY captured_at) + INTERVAL 5 MINUTE AS paused
    FROM (SELECT DISTINCT * FROM {{unwrapped_captures}})
), numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY run_id ORDER BY captured_at) AS session_no FROM compared
)
SELECT run_id, min(captured_at) AS first_at, max(captured_at) AS last_at,
    count(*) AS fetches, count(DISTINCT url) AS urls, count(error) AS failed
FROM numbered
GROUP BY run_id, session_no
