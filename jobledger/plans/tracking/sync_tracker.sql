WITH reads AS (
    SELECT DISTINCT * FROM sheet_reads QUALIFY read_at = max(read_at) OVER (PARTITION BY sheet_id)
), stored AS (
    SELECT t.*, last_row,
        EXISTS (FROM saved_jobs s WHERE s.run_id = t.run_id AND s.saved_at > r.read_at) AS pending
    FROM tracker t JOIN (SELECT sheet_id, read_at, max(row_no) AS last_row FROM reads GROUP BY ALL) r USING (sheet_id)
), sides AS (
    SELECT *, row_number() OVER (PARTITION BY sheet_id, read_at, coalesce(url, '') ORDER BY row_no) AS turn,
        list_transform([coalesce(apply, false)::VARCHAR, posted_date, company, role, city, source, send_via, cv_version,
            salary, salary_expectation, core_requirements, requirements_gap, note, age, url, priority],
            lambda cell: coalesce(cell, '')) AS cells
    FROM (FROM reads UNION ALL BY NAME FROM stored WHERE NOT pending)
)
SELECT r.sheet_id, r.row_no, t.run_id,
    CASE WHEN t.row_no IS NULL THEN 'added' WHEN r.cells = t.cells THEN 'unchanged' ELSE 'edited' END AS action,
    t.row_no AS old_row_no, r.* EXCLUDE (sheet_id, row_no, run_id, read_at, last_row, pending, turn, cells)
FROM (FROM sides WHERE read_at IS NOT NULL) r LEFT JOIN (FROM sides WHERE read_at IS NULL) t
    ON t.sheet_id = r.sheet_id AND coalesce(t.url, '') = coalesce(r.url, '') AND t.turn = r.turn
UNION ALL BY NAME
SELECT * EXCLUDE (last_row, pending) REPLACE (last_row + row_number() OVER (PARTITION BY sheet_id ORDER BY row_no) AS row_no),
    'kept' AS action, stored.row_no AS old_row_no
FROM stored WHERE pending
UNION ALL BY NAME
SELECT *, 'kept' AS action, row_no AS old_row_no FROM tracker ANTI JOIN reads USING (sheet_id)
