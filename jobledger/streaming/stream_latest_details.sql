SELECT url[length('https://jobs.example.com/id/job/') + 1:] AS job_id, run_id, captured_at,
    title, company, location, work_type, classifications, full_description
FROM {{unwrapped_captures}} JOIN {{parsed_details}} USING (html)
WHERE url LIKE 'https://jobs.example.com/id/job/_%'
    AND coalesce(title, company, location, work_type, classifications, full_description) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, run_id DESC, body DESC) = 1
