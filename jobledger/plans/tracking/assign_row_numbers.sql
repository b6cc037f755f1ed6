SELECT search_id, page, pos, sheet_id,
    next_row - 1 + row_number() OVER (PARTITION BY sheet_id ORDER BY started_at, search_id, page, pos) AS row_no
FROM {{merged_jobs}} JOIN searches USING (search_id) JOIN {{next_free_row}} USING (sheet_id)
