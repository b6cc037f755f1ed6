SELECT search_id, page, pos, location_ref, coalesce(json_type(place) = 'OBJECT', false) AS resolved, location
FROM {{all_listings}}
WHERE accepted
