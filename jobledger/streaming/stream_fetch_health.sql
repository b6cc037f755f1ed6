SELECT date_trunc('hour', captured_at) AS hour_start,
    CASE WHEN starts_with(url, 'https://jobs.example.com/id/job/') THEN 'detail'
         WHEN contains(url, '?page=') THEN 'search' ELSE 'other' END AS page_kind,
    count(*) AS fetches, count(error) AS failed, count(html) FILTER (http_status >= 400) AS error_pages,
    count(error) / count(*) AS failure_rate
FROM (SELECT DISTINCT * FROM {{unwrapped_captures}})
GROUP BY ALL
