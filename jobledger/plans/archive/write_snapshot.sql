WITH runs AS (SELECT run_id, strftime(min(started_at), '%Y%m%d_%H%M%S') AS stamp FROM searches GROUP BY run_id)
SELECT search_id, page, pos, run_id, stamp, job_id, title, company, location, classification, work_type,
    salary, full_description, url, posted, core_requirements
FROM {{enriched_jobs}} JOIN runs USING (run_id)
