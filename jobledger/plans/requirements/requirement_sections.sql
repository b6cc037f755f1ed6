WITH described AS (SELECT DISTINCT * FROM saved_jobs)
SELECT run_id, pos, section_no, heading, kind, body FROM described JOIN {{text_sections}} USING (full_description)
