-- The rows of the caller's relation `wanted` (html, tag, attribute, value, separator), with the `text`
-- of the first such element. Of the named entities only the common ones are decoded.
WITH tokenised AS (
    SELECT *, regexp_extract_all(html,
        '(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)|<style\b.*?(?:</style\s*>|$)'
        || '|</?[a-z](?:=\s*"[^"]*"|=\s*\x27[^\x27]*\x27|[^>])*>?|<[!?/][^>]*>?|(?:[^<]|<[^a-z!?/<]|<$)+|<') AS tokens
    FROM (SELECT DISTINCT html FROM wanted)
), tags AS MATERIALIZED (
    SELECT md5(html) AS page, generate_subscripts(tokens, 1) AS token_no, unnest(tokens) AS token FROM tokenised
), named AS MATERIALIZED (
    SELECT *, lower(regexp_extract(token, '^</?([a-zA-Z][^\s/>]*)', 1)) AS name, starts_with(token, '</') AS closes,
        regexp_matches(token, '(?i)/>$|^<(area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr)[\s/>]') AS is_empty
    FROM tags
    WHERE name NOT IN ('', 'script', 'style')
), targets AS (
    SELECT page, tag, attribute, value, min(token_no) AS start_no, arg_min(is_empty, token_no) AS is_empty
    FROM named JOIN (SELECT DISTINCT tag, attribute, value FROM wanted) ON NOT closes AND coalesce(tag, name) = name
    WHERE attribute IS NULL OR list_contains(list_transform(
        regexp_extract_all(token, '[^\s=]+\s*=\s*(?:"[^"]*"|\x27[^\x27]*\x27|[^\s>]*)'),
        lambda pair: [lower(regexp_extract(pair, '^[^\s=]+')), trim(regexp_replace(pair, '^[^=]*=\s*', ''), '"' || chr(39))]
    ), [attribute, value])
    GROUP BY ALL
), walks AS (
    -- The open elements are kept as text, innermost first, with * after the target: '<b><div>*<body>'.
    -- Once the target is closed the text is the number of the token that closed it.
    SELECT page, tag, attribute, value, start_no, t.is_empty, list_reduce(
        list(CASE WHEN closes THEN token_no || ' <' || name || '>' ELSE '<' || name || if(token_no = start_no, '>*', '>') END
            ORDER BY token_no) FILTER (closes OR NOT n.is_empty),
        lambda stack, step: CASE
            WHEN NOT starts_with(stack, '<') THEN stack
            WHEN starts_with(step, '<') THEN step || stack
            WHEN NOT contains(stack, split_part(step, ' ', 2)) THEN stack
            WHEN strpos(stack, '*') BETWEEN 1 AND strpos(stack, split_part(step, ' ', 2)) + length(split_part(step, ' ', 2))
                THEN split_part(step, ' ', 1)
            ELSE stack[strpos(stack, split_part(step, ' ', 2)) + length(split_part(step, ' ', 2)):] END,
        '<>') AS outcome
    FROM targets t JOIN named n USING (page)
    GROUP BY page, tag, attribute, value, start_no, t.is_empty
), pieces AS (
    SELECT page, tag, attribute, value, token_no, regexp_replace(array_to_string(list_transform(
        regexp_extract_all(token, '&#?\w+;|&(?:amp|lt|gt|quot|nbsp|copy)|[^&]+|&'), lambda part: CASE
            WHEN regexp_full_match(part, '&#\d+;') THEN chr(part[3:-2]::INT)
            WHEN regexp_full_match(part, '&#x[0-9a-fA-F]+;') THEN chr(('0' || part[3:-2])::INT)
            ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': chr(39), '&nbsp;': chr(160),
                '&copy;': '©', '&middot;': '·', '&ndash;': '–', '&rsquo;': '’', '&eacute;': 'é'}[rtrim(part, ';') || ';'], part) END
    ), ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS piece
    FROM walks JOIN tags USING (page)
    WHERE NOT is_empty AND token_no > start_no AND token_no < coalesce(try_cast(outcome AS BIGINT), token_no + 1)
        AND NOT regexp_matches(token, '^<[a-zA-Z!?/]')
), texts AS (
    SELECT page, [tag, attribute, value] AS selector, string_agg(nullif(piece, ''), chr(1) ORDER BY token_no) AS joined
    FROM (FROM pieces UNION ALL SELECT page, tag, attribute, value, start_no, '' FROM targets)
    GROUP BY ALL
)
SELECT w.*, CASE WHEN page IS NOT NULL THEN replace(coalesce(joined, ''), chr(1), separator) END AS text
FROM wanted w LEFT JOIN texts ON page = md5(html) AND selector IS NOT DISTINCT FROM [tag, attribute, value]
