WITH postings AS (
    SELECT DISTINCT *, (saved_at, run_id, pos) AS turn FROM saved_jobs ANTI JOIN tracker USING (sheet_id, run_id)
), added AS (FROM {{uploaded_rows}})
SELECT sheet_id, row_no, run_id, true AS appended, * EXCLUDE (sheet_id, row_no, run_id) FROM added
UNION ALL
SELECT sheet_id, row_no, run_id, false, * EXCLUDE (sheet_id, row_no, run_id)
FROM tracker ANTI JOIN added USING (sheet_id, row_no)
