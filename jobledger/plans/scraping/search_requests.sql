WITH numbered AS (
    SELECT *, unnest(generate_series(1, coalesce(max_pages, 10)))::INT AS page FROM searches
), addressed AS (
    SELECT search_id, page, run_id,
        'https://jobs.example.com/' || coalesce(query, 'machine-learning-jobs')
            || '?page=' || page || '&daterange=' || coalesce(daterange, 1) AS url
    FROM numbered
)
SELECT *, EXISTS (FROM captures c WHERE c.run_id = a.run_id AND c.url = a.url) AS captured FROM addressed a
