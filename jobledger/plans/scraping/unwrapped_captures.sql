-- Every capture with the page or the error in its envelope.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM captures
), opened AS (
    SELECT *, CASE WHEN (doc ->> '$.status') = 'ok' THEN doc ->> '$.solution.response' END AS html FROM parsed
)
SELECT run_id, url, captured_at, body, html,
    CASE WHEN html IS NOT NULL THEN NULL
         WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR (doc ->> '$.status') = 'ok' THEN 'bad_envelope'
         ELSE coalesce(doc ->> '$.message', 'unknown') END AS error,
    CASE WHEN json_type(doc, '$.solution.status') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (doc ->> '$.solution.status')::DOUBLE END AS http_status
FROM opened
