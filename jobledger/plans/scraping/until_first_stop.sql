SELECT search_id, page, run_id, url, min(page) FILTER (NOT accepted) OVER (PARTITION BY search_id) AS stop_page
FROM {{checked_pages}}
QUALIFY accepted
