-- The listings of every good requested page, accepted or not, with their fields.
WITH elements AS (
    SELECT search_id, page, run_id, accepted, state,
        unnest(results) AS element, (generate_subscripts(results, 1) - 1)::INT AS pos
    FROM {{checked_pages}}
), members AS (
    SELECT *, element ->> '$.id' AS job_id, element ->> '$.location.__ref' AS location_ref,
        nullif(element ->> '$.salary.displayValue', '') AS displayed,
        list_transform(['$.salary.min', '$.salary.max'], lambda path:
            CASE WHEN json_type(element, path) = 'VARCHAR' THEN nullif(element ->> path, '')
                 ELSE regexp_replace(nullif(try_cast(element ->> path AS DECIMAL(38, 12)), 0)::VARCHAR, '\.?0+$', '')
            END) AS bounds
    FROM elements
), resolved AS (
    SELECT *, json_extract(state, '/' || replace(replace(location_ref, '~', '~0'), '/', '~1')) AS place FROM members
)
SELECT search_id, page, pos, run_id, accepted, element, job_id, location_ref, place, displayed,
    element ->> '$.title' AS title,
    element ->> '$.advertiser.name' AS company,
    place ->> '$.displayName.text' AS location,
    coalesce(displayed, bounds[1] || '-' || bounds[2] || ' ' || coalesce(element ->> '$.salary.currency', 'None')) AS salary,
    element ->> '$.abstract' AS description,
    element ->> '$.listedAt.dateTimeUtc' AS posted,
    'https://jobs.example.com/id/job/' || nullif(job_id, '') AS link
FROM resolved
