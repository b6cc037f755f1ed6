WITH logged AS (
    SELECT DISTINCT sheet_id, try_strptime(
        regexp_extract(log_line, '^[\s\v\x85\pZ]*Run at (\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) WIB[\s\v\x85\pZ]*$', 1),
        '%Y-%m-%d %H:%M:%S') AS written
    FROM run_log
), starts AS (
    SELECT sheet_id, written - INTERVAL 7 HOUR AS started_at, written::DATE AS local_day,
        written::DATE - lag(written::DATE) OVER (PARTITION BY sheet_id ORDER BY written) AS days_apart
    FROM logged
    WHERE written IS NOT NULL
), saved AS (
    SELECT s.sheet_id, started_at, count(*) AS records, max(saved_at) AS finished_at
    FROM (SELECT DISTINCT * FROM saved_jobs) j ASOF JOIN starts s ON j.sheet_id = s.sheet_id AND j.saved_at >= s.started_at
    WHERE saved_at <= started_at + INTERVAL 2 HOUR
    GROUP BY ALL
)
SELECT sheet_id, started_at, local_day, if(days_apart <= 1, 0, days_apart - 1)::INT AS missed_days,
    coalesce(records, 0) AS jobs_saved, date_sub('second', started_at, finished_at) AS seconds_taken
FROM starts LEFT JOIN saved USING (sheet_id, started_at)
