SELECT run_id, url, captured_at, count(*) OVER (PARTITION BY run_id, url) AS attempts, html, error
FROM (SELECT DISTINCT * FROM {{unwrapped_captures}})
QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY captured_at DESC, body DESC NULLS LAST) = 1
