WITH open_jobs AS (
    SELECT *, CASE WHEN regexp_full_match(posted_date, '\d\d/\d\d/\d{4}')
        THEN (DATE '2026-03-02' - try_strptime(posted_date, '%d/%m/%Y')::DATE)::INT END AS age_days
    FROM tracker
    WHERE url <> ''
    WINDOW job AS (PARTITION BY sheet_id, url)
    QUALIFY row_no = max(row_no) OVER job AND bool_or(apply) OVER job IS NOT TRUE
)
SELECT sheet_id, row_number() OVER (PARTITION BY sheet_id ORDER BY fit DESC, age_days, row_no)::INT AS place,
    row_no, url, company, role, age_days, fit
FROM open_jobs JOIN {{requirements_gap}} USING (sheet_id, row_no)
WHERE age_days BETWEEN 0 AND 30 AND fit > 0
QUALIFY place <= 10
