WITH scraped AS MATERIALIZED (FROM {{enriched_jobs}})
FROM saved_jobs ANTI JOIN scraped USING (run_id)
UNION ALL
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY started_at, search_id, page, pos) - 1)::INT,
    sheet_id, min(started_at) OVER (PARTITION BY run_id), job_id, title, company, location, classification, work_type,
    salary, full_description, url, posted, core_requirements
FROM scraped
UNION ALL
SELECT file_path, pos, sheet_id, saved_at, job_id, title, company, location, classification, work_type, salary,
    full_description, coalesce(nullif(url, ''), 'https://jobs.example.com/id/job/' || job_id), posted, core_requirements
FROM {{load_snapshots}}
WHERE job_id <> '' AND saved_at IS NOT NULL
