WITH firsts AS (
    SELECT (started_at + INTERVAL 7 HOUR)::DATE AS day, full_description, outcome, core_requirements,
        if(day < DATE '2026-03-08', 'reader-small', 'reader-medium') AS model,
        count(*) OVER (PARTITION BY day, full_description) AS listings
    FROM {{enriched_jobs}} WHERE full_description <> ''
    QUALIFY row_number() OVER (PARTITION BY day, full_description ORDER BY started_at, search_id, page, pos) = 1
), answers AS (
    FROM firsts WHERE outcome = 'answered' QUALIFY day = min(day) OVER (PARTITION BY model, full_description)
)
SELECT f.day, f.full_description, f.model, f.listings, if(a.day IS NULL, f.outcome, 'reused') AS outcome,
    if(a.day IS NULL, f.core_requirements, a.core_requirements) AS core_requirements,
    count(*) FILTER (a.day IS NULL) OVER (PARTITION BY f.model, f.full_description ORDER BY f.day) AS calls
FROM firsts f LEFT JOIN answers a ON a.model = f.model AND a.full_description = f.full_description AND a.day < f.day
