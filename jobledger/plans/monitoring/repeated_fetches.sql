WITH compared AS (
    SELECT *, html IS NOT NULL AND lag(captured_at) OVER same_url >= captured_at - INTERVAL 24 HOUR AS is_recent,
        html = lag(html) OVER same_url AS is_same
    FROM (SELECT DISTINCT * FROM {{unwrapped_captures}})
    WINDOW same_url AS (PARTITION BY url, html IS NULL ORDER BY captured_at, run_id, body)
)
SELECT captured_at::DATE AS day, count(*) AS fetches, count(html) AS succeeded, count(*) FILTER (is_recent) AS recent,
    count(*) FILTER (is_recent AND is_same) AS redundant,
    coalesce(sum(strlen(html)) FILTER (is_recent AND is_same), 0)::BIGINT AS redundant_bytes
FROM compared
GROUP BY day
