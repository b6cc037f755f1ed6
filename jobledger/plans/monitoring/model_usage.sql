WITH calls AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM (SELECT DISTINCT * FROM model_replies)
)
SELECT replied_at::DATE AS day, coalesce(doc ->> '$.model', 'unknown') AS model,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
         WHEN json_type(doc, '$.choices[0].message') = 'OBJECT' THEN 'answered'
         ELSE coalesce(doc ->> '$.error.type', 'no_choice') END AS outcome,
    count(*) AS calls, count(DISTINCT job_id) AS jobs,
    coalesce(sum(try_cast(doc ->> '$.usage.prompt_tokens' AS BIGINT)), 0)::BIGINT AS prompt_tokens,
    coalesce(sum(try_cast(doc ->> '$.usage.completion_tokens' AS BIGINT)), 0)::BIGINT AS completion_tokens
FROM calls
GROUP BY ALL
