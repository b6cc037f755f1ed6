-- Every requested search page with its status, state and listings.
WITH checked AS (
    SELECT search_id, page, run_id, url, state, results,
        CASE WHEN html IS NULL THEN 'fetch_failed'
             WHEN state_status <> 'ok' THEN state_status
             WHEN search_key IS NULL THEN 'no_search_key'
             WHEN len(results) > 0 THEN 'ok'
             ELSE 'no_jobs' END AS status
    FROM {{attach_pages}} LEFT JOIN {{parsed_states}} USING (html)
)
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY search_id ORDER BY page) AS accepted FROM checked
