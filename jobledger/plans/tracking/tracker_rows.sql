WITH postings AS (FROM {{enriched_jobs}})
SELECT search_id, page, pos, sheet_id, list_transform(
    coalesce(headers, ['Apply', 'Posted Date', 'Company', 'Role', 'City', 'Source', 'Send via', 'CV Version', 'Salary',
        'Salary Expectation', 'Core Requirements', 'Requirements Gap', 'Note', 'Age', 'URL', 'Priority']),
    lambda name: CASE name
        WHEN 'Apply' THEN 'FALSE' WHEN 'Posted Date' THEN posted_date WHEN 'Company' THEN company
        WHEN 'Role' THEN title WHEN 'City' THEN location WHEN 'Source' THEN 'JobBoard' WHEN 'Salary' THEN salary
        WHEN 'Core Requirements' THEN core_requirements WHEN 'URL' THEN url ELSE '' END) AS cells
FROM {{posting_times}} JOIN sheets USING (sheet_id)
