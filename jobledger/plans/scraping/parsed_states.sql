-- Every distinct captured page with its embedded state, search entry and listings.
WITH cut AS (
    SELECT html, nullif(regexp_extract(html, '(?s)window\.SEEK_APOLLO_DATA\s*=\s*(\{.*?\});\s*\n', 1), '') AS state_json
    FROM (SELECT DISTINCT html FROM {{unwrapped_captures}} WHERE html IS NOT NULL)
), parsed AS (
    SELECT *, CASE WHEN json_valid(state_json) THEN state_json::JSON END AS state FROM cut
), keyed AS (
    SELECT *, list_filter(json_keys(state, '$.ROOT_QUERY'), lambda k: starts_with(k, 'jobSearchV7('))[1] AS search_key
    FROM parsed
), entered AS (
    SELECT *, json_extract(state, '/ROOT_QUERY/' || replace(replace(search_key, '~', '~0'), '/', '~1')) AS entry
    FROM keyed
)
SELECT *, json_extract(entry, '$.results.jobs[*]') AS results,
    CASE WHEN state_json IS NULL THEN 'no_state' WHEN state IS NULL THEN 'bad_state' ELSE 'ok' END AS state_status
FROM entered
