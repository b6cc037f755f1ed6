SELECT run_id, url, state_status AS status, state_json, json_keys(state) AS entry_keys, search_key
FROM {{ingest_captures}} JOIN {{parsed_states}} USING (html)
