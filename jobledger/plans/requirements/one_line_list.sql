WITH lists AS (SELECT DISTINCT run_id, pos, core_requirements FROM saved_jobs)
SELECT run_id, pos, coalesce(string_agg(spelling, ', ' ORDER BY mention_no), '') AS requirements,
    count(skill)::INT AS item_count, requirements <> coalesce(core_requirements, '') AS changed
FROM lists LEFT JOIN {{list_items}} USING (core_requirements)
GROUP BY run_id, pos, core_requirements
