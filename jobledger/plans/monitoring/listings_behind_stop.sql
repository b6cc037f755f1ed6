WITH listed AS MATERIALIZED (FROM {{all_listings}}),
fetched AS MATERIALIZED (SELECT run_id, url FROM {{ingest_captures}} WHERE html IS NOT NULL)
SELECT search_id, page, pos, run_id, job_id, title, company,
    EXISTS (FROM listed o WHERE o.accepted AND o.run_id = l.run_id AND o.job_id = l.job_id) AS found_anyway,
    EXISTS (FROM fetched f WHERE f.run_id = l.run_id AND f.url = l.link) AS has_detail
FROM listed l
WHERE NOT accepted AND job_id <> ''
