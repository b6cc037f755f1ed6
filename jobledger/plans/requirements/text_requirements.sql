-- The kept terms of each description that has any, in order of first mention.
SELECT full_description, list(term ORDER BY first_at) AS terms, string_agg(term, ', ' ORDER BY first_at) AS line
FROM (
    SELECT full_description, term, min([section_no, token_no]) AS first_at
    FROM {{text_mentions}}
    WHERE reason IS NULL
    GROUP BY ALL
)
GROUP BY full_description
