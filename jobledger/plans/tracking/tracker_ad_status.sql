WITH checks AS (
    SELECT url, if(http_status = 200, 'open', 'closed') AS ad_status, captured_at AS checked_at
    FROM {{unwrapped_captures}}
    WHERE html IS NOT NULL AND http_status IN (200, 404, 410)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, http_status) = 1
)
SELECT sheet_id, row_no, url, coalesce(ad_status, 'unknown') AS ad_status, checked_at
FROM tracker LEFT JOIN checks USING (url)
WHERE url <> ''
