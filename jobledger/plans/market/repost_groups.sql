WITH jobs AS MATERIALIZED (FROM {{latest_records}}),
links AS (
    SELECT job_id AS node, unnest([
        CASE WHEN company <> '' AND title <> '' AND location <> '' THEN [lower(company), lower(title), lower(location)] END,
        CASE WHEN company <> '' AND full_description <> '' THEN [lower(company), lower(full_description)] END]) AS link
    FROM jobs
)
SELECT job_id, root AS group_id, count(*) OVER (PARTITION BY root) AS group_size,
    min(first_saved_at) OVER (PARTITION BY root) AS first_seen
FROM jobs JOIN {{least_linked}} ON node = job_id
