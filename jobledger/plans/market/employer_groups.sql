WITH uses AS (SELECT DISTINCT company, job_id FROM saved_jobs WHERE company <> ''),
links AS (
    SELECT company AS node, 'job ' || job_id AS link FROM uses
    UNION
    SELECT company, 'name ' || nullif(regexp_replace(lower(company), '[^\pL\pN]', '', 'g'), '') FROM uses
), grouped AS (
    SELECT *, count(*) OVER (PARTITION BY company) AS name_jobs FROM uses JOIN {{least_linked}} ON node = company
)
SELECT DISTINCT company, first_value(company) OVER (same_group ORDER BY name_jobs DESC, company) AS employer,
    count(DISTINCT company) OVER same_group AS names, count(DISTINCT job_id) OVER same_group AS jobs
FROM grouped
WINDOW same_group AS (PARTITION BY root)
