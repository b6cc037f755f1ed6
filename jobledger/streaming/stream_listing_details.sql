WITH fetches AS MATERIALIZED (FROM {{unwrapped_captures}}),
sightings AS (
    SELECT DISTINCT run_id, unnest(results) ->> '$.id' AS job_id, captured_at AS listed_at
    FROM fetches JOIN {{parsed_states}} USING (html)
), detail_pages AS (
    SELECT run_id, url, captured_at, body, title FROM fetches JOIN {{parsed_details}} USING (html)
)
SELECT s.*, d.captured_at AS detail_at, d.title
FROM sightings s LEFT JOIN detail_pages d
    ON d.run_id = s.run_id AND d.url = 'https://jobs.example.com/id/job/' || s.job_id
    AND d.captured_at BETWEEN s.listed_at AND s.listed_at + INTERVAL 30 MINUTE
WHERE s.job_id <> ''
QUALIFY row_number() OVER (PARTITION BY s.run_id, s.job_id, s.listed_at ORDER BY d.captured_at, d.body DESC) = 1
