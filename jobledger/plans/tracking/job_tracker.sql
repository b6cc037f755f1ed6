WITH postings AS (SELECT *, (started_at, search_id, page, pos) AS turn FROM {{enriched_jobs}})
SELECT * FROM {{uploaded_rows}}
