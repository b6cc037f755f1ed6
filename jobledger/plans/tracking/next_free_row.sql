WITH bounds AS (
    SELECT sheet_id, coalesce(max(row_no) FILTER (company <> ''), 0) + 1 AS next_row, coalesce(max(row_no), 0) + 1 AS after_last
    FROM sheets LEFT JOIN tracker USING (sheet_id)
    GROUP BY sheet_id
)
SELECT *, (
    SELECT count(*) FROM tracker t
    WHERE t.sheet_id = b.sheet_id AND t.row_no >= b.next_row AND (apply OR concat(
        posted_date, company, role, city, source, send_via, cv_version, salary, salary_expectation,
        core_requirements, requirements_gap, note, age, url, priority) <> '')
) AS rows_at_risk
FROM bounds b
