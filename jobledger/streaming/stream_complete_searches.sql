-- Tries every moment of each search's wait at which anything can have changed.
WITH versions AS MATERIALIZED (
    SELECT run_id, url, captured_at, html IS NOT NULL AS fetched,
        list_transform(results, lambda listing: nullif(listing ->> '$.id', '')) AS ids
    FROM {{unwrapped_captures}} LEFT JOIN {{parsed_states}} USING (html)
    QUALIFY row_number() OVER (PARTITION BY run_id, url, captured_at ORDER BY body DESC NULLS LAST) = 1
), moments AS MATERIALIZED (
    SELECT search_id, unnest([started_at, started_at + INTERVAL 2 HOURS]) AS moment FROM searches
    UNION
    SELECT search_id, captured_at FROM searches JOIN versions USING (run_id)
    WHERE captured_at BETWEEN started_at AND started_at + INTERVAL 2 HOURS
), needed_pages AS MATERIALIZED (
    SELECT r.*, v.captured_at, ids
    FROM (FROM moments JOIN {{search_requests}} USING (search_id)) r
    ASOF LEFT JOIN versions v ON v.run_id = r.run_id AND v.url = r.url AND moment >= v.captured_at
    QUALIFY page <= coalesce(min(page) FILTER (coalesce(len(ids), 0) = 0) OVER (PARTITION BY search_id, moment), page)
), needed_ads AS MATERIALIZED (
    SELECT l.*, v.captured_at, fetched
    FROM (
        SELECT search_id, moment, run_id, page, generate_subscripts(ids, 1) AS pos, unnest(ids) AS job_id,
            'https://jobs.example.com/id/job/' || unnest(ids) AS url
        FROM needed_pages
    ) l ASOF LEFT JOIN versions v ON v.run_id = l.run_id AND v.url = l.url AND moment >= v.captured_at
), judged AS (
    SELECT search_id, moment, count(DISTINCT url) FILTER (captured_at IS NULL) AS missing,
        coalesce(list(job_id ORDER BY page, pos) FILTER (fetched), []) AS job_ids
    FROM (FROM moments UNION ALL BY NAME FROM needed_pages UNION ALL BY NAME FROM needed_ads)
    GROUP BY search_id, moment
)
SELECT search_id, if(missing = 0, 'complete', 'timed_out') AS status, moment AS closed_at, missing, job_ids,
    if(sheet_id IN (SELECT sheet_id FROM sheets), len(job_ids), 0) AS uploaded
FROM judged JOIN searches USING (search_id)
WHERE missing = 0 OR moment = started_at + INTERVAL 2 HOURS
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY moment) = 1
