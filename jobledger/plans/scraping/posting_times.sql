-- The rows of the caller's relation `postings`, with the label and the instant of `posted`.
WITH split AS (
    SELECT *, regexp_extract(posted,
        '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
        ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS part
    FROM postings
)
SELECT * EXCLUDE (part),
    coalesce(strftime(try_cast(part.day AS DATE), '%d/%m/%Y'), posted, '') AS posted_date,
    try_cast(part.day AS TIMESTAMP)
        + to_hours(('0' || part.h)::INT) + to_minutes(('0' || part.m)::INT) + to_seconds(('0' || part.s)::INT)
        + to_microseconds(rpad(part.fraction, 6, '0')::INT)
        - to_minutes((part.sign || '1')::INT * (('0' || part.zone_h)::INT * 60 + ('0' || part.zone_m)::INT)) AS posted_at
FROM split
