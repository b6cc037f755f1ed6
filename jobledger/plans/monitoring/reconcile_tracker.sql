WITH records AS (SELECT sheet_id, run_id, url FROM (SELECT DISTINCT * FROM saved_jobs)),
uploads AS (SELECT sheet_id, run_id, url FROM tracker WHERE run_id IS NOT NULL),
sides AS (
    SELECT *, 'saved' AS side FROM records
    UNION ALL SELECT *, 'uploaded' FROM uploads
    UNION ALL SELECT *, 'missing' FROM (FROM records EXCEPT ALL FROM uploads)
    UNION ALL SELECT *, 'extra' FROM (FROM uploads EXCEPT ALL FROM records)
)
SELECT sheet_id, run_id, count(*) FILTER (side = 'saved') AS saved, count(*) FILTER (side = 'uploaded') AS uploaded,
    count(*) FILTER (side = 'missing') AS missing, count(*) FILTER (side = 'extra') AS extra,
    CASE WHEN uploaded = 0 THEN 'not_uploaded' WHEN saved = 0 THEN 'no_snapshot'
         WHEN missing = 0 AND extra = 0 THEN 'complete' ELSE 'differs' END AS status
FROM sides
GROUP BY sheet_id, run_id
