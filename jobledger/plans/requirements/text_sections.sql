-- The chosen sections of each distinct `full_description` in the caller's relation `described`.
WITH lines AS (
    SELECT full_description, generate_subscripts(string_split(full_description, chr(10)), 1) AS line_no,
        regexp_replace(unnest(string_split(full_description, chr(10))), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS line
    FROM (SELECT DISTINCT full_description FROM described)
), marked AS (
    SELECT *, count(heading) OVER (PARTITION BY full_description ORDER BY line_no)::INT AS section_no
    FROM lines LEFT JOIN headings
        ON heading = lower(regexp_replace(line, '^[\s\v\x85\pZ:"\x27‘’“”]+|[\s\v\x85\pZ:"\x27‘’“”]+$', '', 'g'))
    WHERE line <> ''
), sections AS (
    SELECT full_description, section_no, max(heading) AS heading, max(kind) AS kind,
        coalesce(string_agg(line, ' ' ORDER BY line_no) FILTER (heading IS NULL), '') AS body
    FROM marked
    GROUP BY full_description, section_no
), chosen AS (
    FROM sections WHERE kind IN ('requirements', 'responsibilities')
    QUALIFY rank() OVER (PARTITION BY full_description ORDER BY kind <> 'requirements') = 1
)
FROM chosen
UNION ALL
SELECT full_description, 0, NULL, 'responsibilities', string_agg(line, ' ' ORDER BY line_no)
FROM marked ANTI JOIN chosen USING (full_description)
GROUP BY full_description
