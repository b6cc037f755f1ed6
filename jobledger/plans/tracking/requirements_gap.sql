SELECT sheet_id, row_no, count(skill)::INT AS asked, (count(*) FILTER (is_met))::INT AS met, met / nullif(asked, 0) AS fit,
    coalesce(string_agg(spelling, ', ' ORDER BY mention_no) FILTER (NOT is_met), '') AS requirements_gap
FROM tracker LEFT JOIN {{asked_items}} USING (sheet_id, row_no)
GROUP BY sheet_id, row_no
