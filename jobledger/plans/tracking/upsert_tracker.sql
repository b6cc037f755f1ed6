WITH incoming AS MATERIALIZED (
    FROM {{job_tracker}} QUALIFY row_number() OVER (PARTITION BY sheet_id, url ORDER BY row_no DESC) = 1
), refreshed AS (
    SELECT t.* REPLACE (
        if(i.posted_date <> '', i.posted_date, t.posted_date) AS posted_date,
        if(i.company <> '', i.company, t.company) AS company,
        if(i.role <> '', i.role, t.role) AS role,
        if(i.city <> '', i.city, t.city) AS city,
        if(i.salary <> '', i.salary, t.salary) AS salary,
        if(i.core_requirements <> '', i.core_requirements, t.core_requirements) AS core_requirements)
    FROM tracker t JOIN incoming i USING (sheet_id, url)
), merged AS (
    SELECT *, 'updated' AS action FROM (FROM refreshed EXCEPT FROM tracker)
    UNION ALL
    SELECT *, 'unchanged' FROM (FROM refreshed INTERSECT FROM tracker)
    UNION ALL
    SELECT *, 'kept' FROM tracker ANTI JOIN incoming USING (sheet_id, url)
    UNION ALL
    SELECT i.* REPLACE (coalesce(last_row, 0) + row_number() OVER (PARTITION BY sheet_id ORDER BY row_no) AS row_no), 'inserted'
    FROM (FROM incoming ANTI JOIN tracker USING (sheet_id, url)) i
    LEFT JOIN (SELECT sheet_id, max(row_no) AS last_row FROM tracker GROUP BY sheet_id) USING (sheet_id)
)
SELECT sheet_id, row_no, run_id, action, * EXCLUDE (sheet_id, row_no, run_id, action) FROM merged
