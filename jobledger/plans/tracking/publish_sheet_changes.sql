WITH synced AS MATERIALIZED (
    SELECT * EXCLUDE (action, old_row_no) FROM {{sync_tracker}}
), merged AS MATERIALIZED (
    WITH tracker AS (FROM synced) SELECT * EXCLUDE (action) FROM {{upsert_tracker}}
), sides AS (
    SELECT sheet_id, row_no, is_new, unnest(range(16)) AS place,
        unnest([upper(apply::VARCHAR), posted_date, company, role, city, source, send_via, cv_version, salary,
            salary_expectation, core_requirements, requirements_gap, note, age, url, priority]) AS cell
    FROM (SELECT *, false AS is_new FROM synced UNION ALL BY NAME SELECT *, true AS is_new FROM merged)
), changed AS (
    SELECT n.*, n.place - row_number() OVER (PARTITION BY sheet_id, row_no ORDER BY n.place) AS span
    FROM (FROM sides WHERE is_new) n LEFT JOIN (FROM sides WHERE NOT is_new) o USING (sheet_id, row_no, place)
    WHERE o.is_new IS NULL OR n.cell IS DISTINCT FROM o.cell
), spans AS (
    SELECT sheet_id, row_no, chr(65 + min(place)::INT) AS first_column, chr(65 + max(place)::INT) AS last_column,
        list(regexp_replace(coalesce(cell, ''), '^([-=+@])', chr(39) || '\1') ORDER BY place) AS cells
    FROM changed
    GROUP BY sheet_id, row_no, span
), stacked AS (
    SELECT *, row_no - row_number() OVER (PARTITION BY sheet_id, first_column, last_column ORDER BY row_no) AS stack
    FROM spans
)
SELECT sheet_id, row_no,
    first_column || (min(row_no) OVER one_write + 1) || ':' || last_column || (max(row_no) OVER one_write + 1) AS cell_range,
    cells
FROM stacked
WINDOW one_write AS (PARTITION BY sheet_id, first_column, last_column, stack)
