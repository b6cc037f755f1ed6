-- Every distinct captured detail page with its six fields.
WITH markers (tag, value, separator) AS (VALUES
    (NULL, 'job-detail-title', ' '), (NULL, 'advertiser-name', ' '), (NULL, 'job-detail-location', ' '),
    (NULL, 'job-detail-work-type', ' '), (NULL, 'job-detail-classifications', ' '), ('div', 'jobAdDetails', chr(10))
), wanted AS (
    SELECT html, 'data-automation' AS attribute, unnest((SELECT list(markers) FROM markers), recursive := true)
    FROM (SELECT DISTINCT html FROM {{unwrapped_captures}} WHERE url LIKE 'https://jobs.example.com/id/job/_%')
    WHERE html IS NOT NULL
)
SELECT html,
    max(text) FILTER (value = 'job-detail-title') AS title,
    max(text) FILTER (value = 'advertiser-name') AS company,
    max(text) FILTER (value = 'job-detail-location') AS location,
    max(text) FILTER (value = 'job-detail-work-type') AS work_type,
    max(text) FILTER (value = 'job-detail-classifications') AS classifications,
    max(text) FILTER (value = 'jobAdDetails') AS full_description
FROM {{html_texts}}
GROUP BY html
