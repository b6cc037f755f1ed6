WITH wanted AS (
    SELECT page_id, html, NULL::VARCHAR AS tag, 'class' AS attribute, 'ad' AS value, ' ' AS separator FROM pages
)
SELECT page_id, text FROM {{html_texts}}
