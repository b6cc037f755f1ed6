SELECT search_id, page, run_id, count(*) AS listings, count(*) FILTER (link IS NULL) AS no_id
FROM {{search_listings}}
GROUP BY ALL
