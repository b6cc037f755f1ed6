WITH runs AS (
    SELECT sheet_id, run_id, min(saved_at) AS saved_at, list(DISTINCT job_id) AS ids FROM saved_jobs GROUP BY sheet_id, run_id
), compared AS (
    SELECT *, lag(run_id) OVER sheet AS previous_run_id, coalesce(lag(ids) OVER sheet, []) AS ids_before,
        coalesce(flatten(list(ids) OVER (sheet ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS ids_ever
    FROM runs
    WINDOW sheet AS (PARTITION BY sheet_id ORDER BY saved_at, run_id)
)
SELECT sheet_id, run_id, saved_at, previous_run_id, len(ids) AS jobs, len(list_intersect(ids, ids_before)) AS stayed,
    jobs - stayed AS added, len(ids_before) - stayed AS dropped, jobs - len(list_intersect(ids, ids_ever)) AS first_time
FROM compared
