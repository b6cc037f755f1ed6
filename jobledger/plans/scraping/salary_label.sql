SELECT search_id, page, pos, salary,
    CASE WHEN displayed IS NOT NULL THEN 'display' WHEN salary IS NOT NULL THEN 'bounds' ELSE 'absent' END AS origin
FROM {{all_listings}}
WHERE accepted
