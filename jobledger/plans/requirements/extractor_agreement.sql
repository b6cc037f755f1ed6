WITH described AS (FROM {{latest_records}} WHERE core_requirements <> ''),
by_rules AS (
    SELECT DISTINCT job_id, lower(unnest(terms)) AS skill, true AS in_rules
    FROM described JOIN {{text_requirements}} USING (full_description)
), found AS (
    SELECT job_id, skill, mention_no IS NOT NULL AS in_model, in_rules IS NOT NULL AS in_rules
    FROM {{job_skills}} FULL JOIN by_rules USING (job_id, skill)
)
SELECT skill, count(*) FILTER (in_model AND in_rules) AS by_both,
    count(*) FILTER (NOT in_rules) AS model_only, count(*) FILTER (NOT in_model) AS rules_only,
    by_both / count(*) AS agreement,
    count(*) FILTER (in_model AND NOT contains(replace(lower(coalesce(full_description, '')), chr(10), ' '), skill))
        AS not_in_text
FROM found JOIN described USING (job_id)
GROUP BY skill
