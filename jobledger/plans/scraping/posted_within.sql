WITH postings AS (FROM {{search_listings}})
SELECT search_id, page, pos, job_id, title, posted_at
FROM {{posting_times}} JOIN searches USING (search_id)
WHERE posted_at <= started_at AND epoch_us(started_at) - epoch_us(posted_at) < coalesce(daterange, 1)::HUGEINT * 86400000000
