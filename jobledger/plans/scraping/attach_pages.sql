SELECT search_id, page, run_id, url, captured_at, html, error
FROM {{search_requests}} LEFT JOIN {{ingest_captures}} USING (run_id, url)
