WITH scraped AS MATERIALIZED (SELECT j.*, started_at FROM {{merged_jobs}} j JOIN searches USING (search_id)),
stored AS (
    SELECT job_id, saved_at,
        struct_pack(title, company, location, classification, work_type, salary, full_description, url, posted) AS before
    FROM {{latest_records}}
), incoming AS (
    SELECT job_id, started_at,
        struct_pack(title, company, location, classification, work_type, salary, full_description, url, posted) AS offered
    FROM scraped
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY started_at DESC, search_id DESC, page DESC, pos DESC) = 1
), decided AS (
    SELECT *, CASE WHEN saved_at IS NULL THEN 'inserted'
        WHEN started_at IS NULL OR started_at < saved_at THEN 'kept'
        WHEN before IS NOT DISTINCT FROM offered THEN 'unchanged' ELSE 'updated' END AS action
    FROM stored FULL JOIN incoming USING (job_id)
), seen AS (
    SELECT job_id, min(saved_at) AS first_seen, max(saved_at) AS last_seen, count(*) AS sightings
    FROM (SELECT job_id, saved_at FROM (SELECT DISTINCT * FROM saved_jobs) UNION ALL SELECT job_id, started_at FROM scraped)
    GROUP BY job_id
)
SELECT job_id, unnest(if(action = 'kept', before, offered)), action, first_seen, last_seen, sightings
FROM decided JOIN seen USING (job_id)
