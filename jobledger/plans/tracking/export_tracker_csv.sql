SELECT sheet_id, row_number() OVER (PARTITION BY sheet_id ORDER BY row_no) AS line_no,
    CASE apply WHEN true THEN 'TRUE' WHEN false THEN 'FALSE' ELSE '' END AS apply,
    regexp_replace(coalesce(COLUMNS(* EXCLUDE (sheet_id, row_no, run_id, apply)), ''), '^([-=+@])', chr(39) || '\1')
FROM tracker
