WITH numbers AS (
    SELECT job_id, salary, lower(salary) AS label, list_transform(
        regexp_extract_all(salary, '\d+(?:[.,]\d+)*'), lambda number: try_cast(array_to_string(list_transform(
            regexp_split_to_array(number, '[.,]'), lambda digits, n: if(n = 1 OR length(digits) = 3, digits, '.' || digits)
        ), '') AS DOUBLE)) AS amounts
    FROM {{latest_records}}
), checked AS (
    SELECT *, len(amounts) IN (1, 2) AND len(list_filter(amounts, lambda amount: amount > 0)) = len(amounts) AS parses,
        if(contains(label, 'jt'), 1000000, 1) AS unit, if(contains(label, 'per year'), 12, 1) AS months
    FROM numbers
)
SELECT job_id, salary,
    CASE WHEN parses AND regexp_matches(label, 'rp|idr') THEN 'IDR' WHEN parses AND contains(label, 'usd') THEN 'USD' END
        AS currency,
    CASE WHEN parses THEN list_min(amounts) * unit / months END AS low,
    CASE WHEN parses THEN list_max(amounts) * unit / months END AS high
FROM checked
