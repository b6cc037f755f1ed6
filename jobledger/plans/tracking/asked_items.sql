-- Every item of every tracker row, and whether the sheet's owner has it.
WITH lists AS (FROM tracker),
owned AS (
    SELECT DISTINCT sheet_id, true AS has_it,
        lower(regexp_replace(unnest(skills), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS skill
    FROM sheets
)
SELECT sheet_id, row_no, skill, spelling, mention_no, has_it IS NOT NULL AS is_met
FROM tracker JOIN {{list_items}} USING (core_requirements) LEFT JOIN owned USING (sheet_id, skill)
