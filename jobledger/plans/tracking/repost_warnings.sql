WITH vacancies AS (
    SELECT url, min(group_id) AS group_id FROM {{repost_groups}} JOIN {{latest_records}} USING (job_id) GROUP BY url
), tracked AS (
    SELECT sheet_id, min(row_no) AS row_no, url, group_id, bool_or(apply) IS TRUE AS applied
    FROM tracker JOIN vacancies USING (url)
    WHERE url <> ''
    GROUP BY sheet_id, url, group_id
)
SELECT sheet_id, t.row_no, t.url, group_id, a.row_no AS applied_row_no, a.url AS applied_url
FROM tracked t JOIN tracked a USING (sheet_id, group_id)
WHERE a.applied AND NOT t.applied
QUALIFY row_number() OVER (PARTITION BY sheet_id, t.url ORDER BY a.row_no) = 1
