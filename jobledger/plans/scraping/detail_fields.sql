SELECT run_id, url[length('https://jobs.example.com/id/job/') + 1:] AS job_id,
    title, company, location, work_type, classifications, full_description
FROM {{ingest_captures}} JOIN {{parsed_details}} USING (html)
WHERE url LIKE 'https://jobs.example.com/id/job/_%'
