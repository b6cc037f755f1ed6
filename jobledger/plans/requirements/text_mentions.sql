-- The lexicon terms in those sections, each with the reason to exclude it, if any.
WITH RECURSIVE sentences AS (
    SELECT full_description, section_no, heading, kind AS section_kind,
        generate_subscripts(regexp_split_to_array(body, '[.!?] '), 1) AS sentence_no,
        regexp_extract_all(lower(unnest(regexp_split_to_array(body, '[.!?] '))), '[\pL\pN+#&]+') AS words
    FROM {{text_sections}}
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS sentence_id,
        sum(len(words)) OVER (PARTITION BY full_description, section_no ORDER BY sentence_no) - len(words) AS words_before
    FROM sentences
), terms AS (
    SELECT *, regexp_extract_all(lower(term), '[\pL\pN+#&]+') AS phrase FROM lexicon
), longest AS MATERIALIZED (
    SELECT sentence_id, word_no, word_no + len(phrase) AS next_word, term, kind
    FROM (SELECT sentence_id, words, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM numbered)
    JOIN terms ON phrase[1] = word AND words[word_no:word_no + len(phrase) - 1] = phrase
    QUALIFY row_number() OVER (PARTITION BY sentence_id, word_no ORDER BY len(phrase) DESC, term) = 1
), chained AS MATERIALIZED (
    SELECT a.*, (SELECT min(b.word_no) FROM longest b WHERE b.sentence_id = a.sentence_id AND b.word_no >= a.next_word) AS then_no
    FROM longest a
), taken AS (
    SELECT sentence_id, min(word_no) AS word_no FROM longest GROUP BY sentence_id
    UNION ALL
    SELECT sentence_id, then_no FROM taken JOIN chained USING (sentence_id, word_no)
)
SELECT full_description, section_no, (words_before + word_no - 1)::INT AS token_no, term, kind,
    CASE WHEN kind = 'soft' THEN 'soft'
         WHEN list_has_any(words, ['degree', 'bachelor', 'master', 'diploma', 'phd']) THEN 'education'
         WHEN kind NOT IN ('tool', 'skill')
             AND (heading LIKE 'preferred%' OR list_position(words, 'preferably') < word_no) THEN 'preferred' END AS reason
FROM taken JOIN longest USING (sentence_id, word_no) JOIN numbered USING (sentence_id)
WHERE section_kind <> 'responsibilities' OR kind IN ('tool', 'skill')
