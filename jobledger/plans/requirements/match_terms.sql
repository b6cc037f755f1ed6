SELECT * EXCLUDE (reason) FROM {{exclude_terms}}
