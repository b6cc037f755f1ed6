WITH stops AS (
    FROM {{page_status}} WHERE status <> 'ok' QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY page) = 1
)
SELECT run_id, url, reason, count(*) AS waiting
FROM (
    SELECT run_id, url, 'search_page' AS reason FROM stops WHERE status <> 'no_jobs'
    UNION ALL
    SELECT run_id, link, 'detail_failed' FROM {{failed_details}}
    UNION ALL
    SELECT run_id, 'https://jobs.example.com/id/job/' || job_id, 'detail_blank' FROM {{join_details}}
    WHERE coalesce(title, company, location, work_type, classifications, full_description) IS NULL
)
GROUP BY ALL
