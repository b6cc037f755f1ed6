WITH wanted AS (
    SELECT page_id, html, 'article' AS tag, NULL::VARCHAR AS attribute, NULL::VARCHAR AS value, chr(10) AS separator
    FROM pages
)
SELECT page_id, text FROM {{html_texts}}
