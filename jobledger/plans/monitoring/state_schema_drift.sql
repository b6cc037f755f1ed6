WITH RECURSIVE members AS (
    SELECT search_id, page, pos, []::VARCHAR[] AS path, element AS member FROM {{all_listings}} WHERE accepted
    UNION ALL
    SELECT search_id, page, pos, list_append(path, unnest(json_keys(member))), unnest(json_extract(member, '$.*'))
    FROM members
    WHERE json_type(member) = 'OBJECT'
)
SELECT array_to_string(path, '.') AS field_path,
    CASE WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         WHEN json_type(member) = 'VARCHAR' THEN 'string' ELSE coalesce(lower(json_type(member)), 'null') END AS json_type,
    count(DISTINCT (search_id, page, pos)) AS listings, min(started_at::DATE) AS first_day, max(started_at::DATE) AS last_day
FROM members JOIN searches USING (search_id)
WHERE len(path) > 0
GROUP BY ALL
