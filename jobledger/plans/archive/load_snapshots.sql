WITH parsed AS (
    SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS doc,
        try_strptime(regexp_extract(file_path, 'all_jobs_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S')
            - INTERVAL 7 HOUR AS saved_at
    FROM snapshot_files
), checked AS (
    SELECT *, json_extract(doc, '$[*]') AS elements, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'ARRAY' THEN 'broken'
        WHEN len(elements) = 0 THEN 'empty'
        WHEN list_distinct(json_type(doc, '$[*]')) = ['OBJECT'] THEN 'ok'
        ELSE 'broken' END AS status
    FROM parsed
), records AS (
    SELECT file_path, unnest(elements) AS record, generate_subscripts(elements, 1) - 1 AS pos FROM checked WHERE status = 'ok'
)
SELECT file_path, coalesce(pos, -1)::INT AS pos, status, sheet_id, saved_at,
    record ->> 'job_id' AS job_id, record ->> 'title' AS title, record ->> 'company' AS company,
    record ->> 'location' AS location, record ->> 'classification' AS classification,
    record ->> 'work_type' AS work_type, record ->> 'salary' AS salary,
    record ->> 'full_description' AS full_description, record ->> 'url' AS url, record ->> 'posted' AS posted,
    record ->> 'core_requirements' AS core_requirements
FROM checked LEFT JOIN records USING (file_path)
