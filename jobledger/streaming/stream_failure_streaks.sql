WITH placed AS (
    SELECT *, row_number() OVER in_run AS fetch_no, lead(captured_at) OVER in_run AS next_at
    FROM (SELECT DISTINCT * FROM {{unwrapped_captures}})
    WINDOW in_run AS (PARTITION BY run_id ORDER BY captured_at, url, body NULLS FIRST)
), islands AS (
    SELECT *, fetch_no - row_number() OVER (PARTITION BY run_id ORDER BY fetch_no) AS island FROM placed WHERE html IS NULL
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY island)::INT AS streak_no,
    min(captured_at) AS first_at, max(captured_at) AS last_at, count(*) AS failures,
    last(next_at ORDER BY fetch_no) AS recovered_at
FROM islands
GROUP BY run_id, island
HAVING count(*) >= 3
