WITH postings AS (SELECT search_id, page, pos, posted FROM {{search_listings}})
SELECT * FROM {{posting_times}}
