SELECT search_id, page, pos, run_id, job_id,
    if(d.title <> '', d.title, l.title) AS title,
    if(d.company <> '', d.company, l.company) AS company,
    if(d.location <> '', d.location, l.location) AS location,
    classifications AS classification, work_type, salary,
    if(d.full_description <> '', d.full_description, l.description) AS full_description,
    link AS url, posted
FROM {{search_listings}} l JOIN {{detail_fields}} d USING (run_id, job_id)
