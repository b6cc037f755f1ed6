WITH job_rows AS (
    SELECT sheet_id, apply, CASE WHEN url <> '' THEN 'url ' || url WHEN company <> '' THEN 'row ' || row_no END AS job,
        nullif(lower(regexp_replace(send_via, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS channel,
        nullif(lower(regexp_replace(cv_version, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS cv
    FROM tracker
), counts AS (
    SELECT sheet_id, count(DISTINCT job) AS jobs, count(DISTINCT job) FILTER (apply) AS ticked,
        count(DISTINCT job) FILTER (channel IS NOT NULL) AS sent
    FROM job_rows
    GROUP BY sheet_id
)
SELECT *,
    (SELECT channel FROM job_rows r WHERE r.sheet_id = c.sheet_id AND job IS NOT NULL AND channel IS NOT NULL
        GROUP BY channel ORDER BY count(DISTINCT job) DESC, channel LIMIT 1) AS top_channel,
    (SELECT cv FROM job_rows r WHERE r.sheet_id = c.sheet_id AND job IS NOT NULL AND cv IS NOT NULL
        GROUP BY cv ORDER BY count(DISTINCT job) DESC, cv LIMIT 1) AS top_cv
FROM counts c
