SELECT search_id, page, pos, run_id, job_id, outcome, core_requirements FROM {{enriched_jobs}}
