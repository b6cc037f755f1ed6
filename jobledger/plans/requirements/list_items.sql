-- The items of each distinct `core_requirements` in the caller's relation `lists`.
WITH pieces AS (
    SELECT core_requirements, generate_subscripts(regexp_split_to_array(core_requirements, '[,\n]'), 1) AS piece_no,
        unnest(regexp_split_to_array(core_requirements, '[,\n]'))
            .regexp_replace('^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            .regexp_replace('^([-*•]|\d+[.)]) ', '')
            .regexp_replace('\.$', '')
            .regexp_replace('^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS item
    FROM (SELECT DISTINCT core_requirements FROM lists)
)
SELECT core_requirements, lower(item) AS skill, arg_min(item, piece_no) AS spelling,
    row_number() OVER (PARTITION BY core_requirements ORDER BY min(piece_no))::INT AS mention_no
FROM pieces
WHERE item <> '' AND NOT ends_with(item, ':')
GROUP BY core_requirements, lower(item)
