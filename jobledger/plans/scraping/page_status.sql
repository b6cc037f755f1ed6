SELECT search_id, page, run_id, url, status, accepted, coalesce(len(results), 0)::INT AS listings
FROM {{checked_pages}}
