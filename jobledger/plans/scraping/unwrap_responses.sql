SELECT * EXCLUDE (body) FROM {{unwrapped_captures}}
