WITH compared AS (
    SELECT search_id, page, pos, unnest(['title', 'company', 'location']) AS field_name, job_id,
        unnest([l.title, l.company, l.location]) AS listing_value, unnest([d.title, d.company, d.location]) AS detail_value
    FROM {{search_listings}} l JOIN {{detail_fields}} d USING (run_id, job_id)
)
SELECT *, if(regexp_extract_all(lower(listing_value), '[\pL\pN]') = regexp_extract_all(lower(detail_value), '[\pL\pN]'),
    'spelling', 'content') AS kind
FROM compared
WHERE listing_value <> '' AND detail_value <> '' AND listing_value <> detail_value
