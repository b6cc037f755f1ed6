WITH aged AS (
    SELECT *, CASE WHEN regexp_full_match(posted_date, '\d\d/\d\d/\d{4}') THEN
        (SELECT max(started_at + INTERVAL 7 HOUR)::DATE FROM searches) - try_strptime(posted_date, '%d/%m/%Y')::DATE
    END AS days
    FROM tracker
)
SELECT t.* EXCLUDE (days) REPLACE (
    coalesce(nullif(t.requirements_gap, ''), g.requirements_gap) AS requirements_gap,
    coalesce(nullif(t.age, ''), CASE WHEN days >= 0 THEN days::VARCHAR END, '') AS age)
FROM aged t JOIN {{requirements_gap}} g USING (sheet_id, row_no)
