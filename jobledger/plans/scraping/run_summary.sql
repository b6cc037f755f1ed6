WITH paged AS (
    SELECT search_id, count(*) FILTER (accepted) AS pages_accepted, arg_min(status, page) FILTER (status <> 'ok') AS stop_reason
    FROM {{page_status}}
    GROUP BY search_id
), counted AS (
    SELECT search_id, count(*) AS collected, count(*) FILTER (link IS NULL) AS no_id,
        count(link) FILTER (html IS NULL) AS failed, count(html) AS succeeded
    FROM {{search_listings}} l LEFT JOIN {{ingest_captures}} p ON p.run_id = l.run_id AND p.url = l.link
    GROUP BY search_id
)
SELECT search_id, run_id, coalesce(pages_accepted, 0)::INT AS pages_accepted, coalesce(stop_reason, 'max_pages') AS stop_reason,
    coalesce(collected, 0) AS collected, coalesce(no_id, 0) AS no_id,
    coalesce(failed, 0) AS failed, coalesce(succeeded, 0) AS succeeded
FROM searches LEFT JOIN paged USING (search_id) LEFT JOIN counted USING (search_id)
