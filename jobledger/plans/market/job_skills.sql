WITH lists AS (FROM {{latest_records}})
SELECT job_id, skill, mention_no FROM lists JOIN {{list_items}} USING (core_requirements)
