SELECT search_id, page, pos, job_id,
    if(d.title <> '', d.title, l.title) AS title,
    if(d.title <> '', 'detail', 'listing') AS title_from,
    if(d.company <> '', d.company, l.company) AS company,
    if(d.company <> '', 'detail', 'listing') AS company_from,
    if(d.location <> '', d.location, l.location) AS location,
    if(d.location <> '', 'detail', 'listing') AS location_from,
    if(d.full_description <> '', d.full_description, l.description) AS full_description,
    if(d.full_description <> '', 'detail', 'listing') AS full_description_from
FROM {{search_listings}} l JOIN {{detail_fields}} d USING (run_id, job_id)
