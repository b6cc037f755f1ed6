WITH keyed AS (
    SELECT *, array_to_string(regexp_extract_all(lower(company), '[\pL\pN]+'), ' ') AS company_key FROM {{latest_records}}
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY company_key, classification) AS in_field FROM keyed WHERE company_key <> ''
)
SELECT company_key, count(*) AS jobs, count(DISTINCT nullif(location, '')) AS locations,
    first(classification ORDER BY in_field DESC, classification) FILTER (classification <> '') AS top_classification,
    min(first_saved_at) AS first_seen, max(saved_at) AS last_seen,
    avg(saved_at::DATE - first_saved_at::DATE + 1) AS mean_days_seen
FROM counted
GROUP BY company_key
