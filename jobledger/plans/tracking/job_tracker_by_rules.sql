WITH described AS MATERIALIZED (SELECT * EXCLUDE (core_requirements) FROM {{enriched_jobs}}),
postings AS (
    SELECT *, coalesce(line, '') AS core_requirements, (started_at, search_id, page, pos) AS turn
    FROM described LEFT JOIN {{text_requirements}} USING (full_description)
)
SELECT * FROM {{uploaded_rows}}
