-- The jobs of the caller's relation `postings` as numbered tracker rows, in the order of `turn`.
SELECT sheet_id, next_row - 1 + row_number() OVER (PARTITION BY sheet_id ORDER BY turn) AS row_no, run_id,
    false AS apply, posted_date, company, title AS role, location AS city, 'JobBoard' AS source,
    '' AS send_via, '' AS cv_version, salary, '' AS salary_expectation, core_requirements,
    '' AS requirements_gap, '' AS note, '' AS age, url, '' AS priority
FROM {{posting_times}} JOIN {{next_free_row}} USING (sheet_id)
