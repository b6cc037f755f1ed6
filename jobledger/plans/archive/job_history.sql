WITH compared AS (
    SELECT *, [title, company, location, salary, full_description] AS content,
        content IS DISTINCT FROM lag(content) OVER (PARTITION BY job_id ORDER BY saved_at, run_id, pos) AS changed
    FROM (SELECT DISTINCT * FROM saved_jobs)
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY job_id ORDER BY saved_at, run_id, pos)::INT AS version_no FROM compared
)
SELECT job_id, version_no, title, company, location, salary, full_description, min(saved_at) AS valid_from,
    lead(min(saved_at)) OVER (PARTITION BY job_id ORDER BY version_no) AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY job_id, version_no, title, company, location, salary, full_description
