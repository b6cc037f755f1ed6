WITH lost AS MATERIALIZED (
    SELECT l.*, s.sheet_id, s.started_at
    FROM {{search_listings}} l SEMI JOIN {{failed_details}} USING (search_id, page, pos) JOIN searches s USING (search_id)
), readable AS (
    FROM {{unwrapped_captures}} JOIN {{parsed_details}} USING (html)
    WHERE coalesce(title, company, location, work_type, classifications, full_description) IS NOT NULL
), recovered AS (
    SELECT search_id, page, pos, sheet_id, started_at, d.run_id AS source_run_id, captured_at AS source_at,
        if(d.title <> '', d.title, l.title) AS title,
        if(d.company <> '', d.company, l.company) AS company,
        if(d.location <> '', d.location, l.location) AS location,
        classifications AS classification, work_type, salary,
        if(d.full_description <> '', d.full_description, l.description) AS full_description, link AS url, posted
    FROM lost l JOIN readable d ON d.url = l.link
    QUALIFY row_number() OVER (PARTITION BY search_id, page, pos
        ORDER BY abs(epoch_us(captured_at) - epoch_us(started_at)), captured_at DESC, d.run_id DESC, body DESC) = 1
), numbered AS (
    SELECT next_row - 1 + row_number() OVER (PARTITION BY sheet_id ORDER BY started_at, search_id, page, pos) AS row_no,
        r.* EXCLUDE (sheet_id, started_at)
    FROM recovered r LEFT JOIN {{next_free_row}} USING (sheet_id)
)
SELECT * FROM (SELECT search_id, page, pos, job_id, sheet_id FROM lost) LEFT JOIN numbered USING (search_id, page, pos)
