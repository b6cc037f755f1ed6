WITH labelled AS (
    SELECT coalesce(nullif(COLUMNS(['classification', 'location', 'work_type']), ''), '(unknown)'), company, salary
    FROM {{latest_records}}
)
SELECT classification, location, work_type, count(*) AS jobs,
    count(DISTINCT nullif(company, '')) AS companies, count(nullif(salary, '')) AS with_salary
FROM labelled
GROUP BY CUBE (classification, location, work_type)
HAVING count(*) > 0
