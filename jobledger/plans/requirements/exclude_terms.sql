WITH described AS (SELECT DISTINCT * FROM saved_jobs)
SELECT run_id, pos, section_no, token_no, term, kind, reason FROM described JOIN {{text_mentions}} USING (full_description)
