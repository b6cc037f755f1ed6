SELECT search_id, page, pos, l.run_id, job_id, title, link, coalesce(p.error, 'not_captured') AS reason
FROM {{search_listings}} l LEFT JOIN {{ingest_captures}} p ON p.run_id = l.run_id AND p.url = l.link
WHERE job_id <> '' AND p.html IS NULL
