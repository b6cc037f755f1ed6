SELECT sheet_id, row_number() OVER (PARTITION BY sheet_id ORDER BY min(t.row_no)) AS row_no,
    min(t.row_no) AS first_row_no, count(*) AS copies, coalesce(bool_or(apply), false) AS apply,
    coalesce(arg_max(nullif(COLUMNS(* EXCLUDE (sheet_id, row_no, run_id, apply)), ''), t.row_no), '')
FROM tracker t
GROUP BY sheet_id, if(url <> '', 'url ' || url, 'row ' || t.row_no)
