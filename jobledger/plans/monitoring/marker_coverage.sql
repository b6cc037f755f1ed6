WITH fields AS (
    SELECT captured_at::DATE AS day,
        unnest(['title', 'company', 'location', 'work_type', 'classifications', 'full_description']) AS field_name,
        unnest([title, company, location, work_type, classifications, full_description]) AS found
    FROM {{ingest_captures}} JOIN {{parsed_details}} USING (html)
    WHERE url LIKE 'https://jobs.example.com/id/job/_%'
), counts AS (
    SELECT day, field_name, count(*) FILTER (found IS NULL) AS absent, count(*) FILTER (found = '') AS blank,
        count(*) FILTER (found <> '') AS filled
    FROM fields
    GROUP BY ALL
)
SELECT *, filled / (absent + blank + filled) AS filled_share,
    sum(filled) OVER earlier / sum(absent + blank + filled) OVER earlier AS earlier_share
FROM counts
WINDOW earlier AS (PARTITION BY field_name ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
