WITH found AS (
    SELECT sheet_id, coalesce(query, 'machine-learning-jobs') AS query, search_id, link
    FROM searches LEFT JOIN {{search_listings}} USING (search_id)
), checked AS (
    SELECT *, count(DISTINCT query) OVER (PARTITION BY sheet_id, link) AS queries,
        EXISTS (FROM tracker t WHERE t.sheet_id = f.sheet_id AND t.url = f.link) AS tracked
    FROM found f
)
SELECT sheet_id, query, count(DISTINCT search_id) AS search_count, count(link) AS listings, count(DISTINCT link) AS jobs,
    count(DISTINCT link) FILTER (queries = 1) AS only_here, count(DISTINCT link) FILTER (NOT tracked) AS untracked
FROM checked
GROUP BY sheet_id, query
