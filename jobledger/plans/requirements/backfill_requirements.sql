WITH replies AS (
    SELECT full_description, core_requirements AS reply FROM saved_jobs WHERE core_requirements <> ''
    QUALIFY row_number() OVER (PARTITION BY full_description ORDER BY saved_at DESC, run_id DESC, pos DESC) = 1
), blanks AS (
    SELECT DISTINCT run_id, pos, full_description FROM saved_jobs
    WHERE coalesce(core_requirements, '') = '' AND full_description <> ''
)
SELECT run_id, pos, job_id, coalesce(reply, core_requirements) AS core_requirements,
    if(reply IS NULL, 'rules', 'reused') AS origin
FROM blanks JOIN {{extract_requirements}} USING (run_id, pos) LEFT JOIN replies USING (full_description)
