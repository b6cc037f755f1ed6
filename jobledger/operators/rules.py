"""Rule-based requirement extraction: select sections, match known terms and drop the non-core ones.

`documents` has one row per `key`. Every window and aggregate here is scoped to a single document, so
documents already partitioned by their key pass through all steps without another shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    flatten,
    floor,
    from_json,
    get,
    inline_outer,
    isnotnull,
    least,
    lit,
    lower,
    nullif,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
)

from jobledger.functions.columns import let, once
from jobledger.functions.items import join_items
from jobledger.functions.text import trim
from jobledger.operators.skew import fits_broadcast, lookup_join, adaptive_skew_join

REQUIREMENTS = "requirements"
RESPONSIBILITIES = "responsibilities"

# Term kinds that are kept even in responsibility sections or when marked as preferred.
TECHNICAL_KINDS = ("tool", "skill")
# Keywords that identify education sentences and preferred qualifications.
EDUCATION_WORDS = ("degree", "bachelor", "master", "diploma", "phd")
PREFERENCE_WORD = "preferably"
PREFERENCE_HEADING = "preferred"

# Maximum number of headings and terms to inline in the query plan. Longer lists use a join.
MAX_LISTED_HEADINGS = 1_000
MAX_LISTED_TERMS = 10_000

_HEADING_DECORATION = ":'\"‘’“”"
_TOKEN_PATTERN = r"[\p{L}\p{N}+#&]+"
_SENTENCE_END_PATTERN = r"[.!?] "
_TOKENS_PER_CHUNK = 64


def tokens(text: Column | str) -> Column:
    """Split text into lower-cased tokens. 'C++', 'C#' and 'R&D' are one token each, and 'Python/R' is two."""
    return transform(
        regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), lambda token: lower(token)
    )


def normalize_heading(line: Column | str) -> Column:
    """Normalize a line to the format used in the heading list."""
    return lower(trim(line, also=_HEADING_DECORATION))


def text_lines(text: Column | str) -> Column:
    """Split text into trimmed, non-empty lines."""
    return array_remove(transform(split(text, "\n"), lambda line: trim(line)), "")


def requirement_sections(
    documents: DataFrame,
    headings: DataFrame,
    key: Sequence[str],
    text: str = "full_description",
) -> DataFrame:
    """Return the sections to extract requirements from, with `section_no`, `heading`, `kind` and `body`.

    Requirement sections take precedence over responsibility sections. A text with neither is treated as
    one responsibility section, numbered 0. Inline tags split sentences across lines, so body lines are
    joined with spaces. If `headings` has a `written` column, it is used as the lookup key.
    """
    texts = _with_section_starts(
        documents.select(*key, once(text_lines(text)).alias("lines")), headings, key
    )
    lines = col("lines")
    section_starts = col("openings")
    selected_kind = col("chosen")
    kinds = (
        when(array_contains(section_starts["kind"], kind), kind)
        for kind in (REQUIREMENTS, RESPONSIBILITIES)
    )

    def build_section(
        section_no: Column, heading: Column, kind: Column, body: Column
    ) -> Column:
        fields = {
            "section_no": section_no,
            "heading": heading,
            "kind": kind,
            "body": array_join(body, " "),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def build_if_selected(start: Column, index: Column) -> Column:
        length = (
            coalesce(get(section_starts, index + 1)["line_no"], F.size(lines))
            - start["line_no"]
            - 1
        )
        section = build_section(
            index + 1,
            start["heading"],
            selected_kind,
            F.slice(lines, start["line_no"] + 2, length),
        )
        return when((start["kind"] == selected_kind) & (length >= 0), section)

    whole_text = array(
        build_section(lit(0), lit(None).cast("string"), lit(RESPONSIBILITIES), lines)
    )
    sections = when(
        selected_kind.isNotNull(), transform(section_starts, build_if_selected)
    ).when(F.size(lines) > 0, whole_text)
    exploded = texts.withColumn("chosen", coalesce(*kinds)).select(
        *key, inline_outer(sections)
    )
    return exploded.where(isnotnull("section_no"))


def _with_section_starts(
    texts: DataFrame, headings: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add `openings`, an array with the `line_no`, `kind` and `heading` of each heading in `lines`, in line order."""
    spelling = col("written" if "written" in headings.columns else "heading")
    headings = headings.select(spelling.alias("written"), "kind", "heading").dropna(
        subset=["written", "heading"]
    )
    heading_rows = headings.orderBy("kind", "heading").take(MAX_LISTED_HEADINGS + 1)
    if len(heading_rows) > MAX_LISTED_HEADINGS:
        texts = texts.withColumn("_text", struct(*key))
        lines = texts.select("_text", posexplode("lines").alias("line_no", "line"))
        matched = lookup_join(
            lines.withColumn("written", normalize_heading("line")),
            headings,
            ["written"],
        )
        sorted_starts = sort_array(collect_list(struct("line_no", "kind", "heading")))
        return texts.join(
            matched.groupBy("_text").agg(sorted_starts.alias("openings")),
            "_text",
            "left",
        ).drop("_text")

    headings_by_spelling: dict[str, list[dict]] = {}
    for written, kind, heading in heading_rows:
        headings_by_spelling.setdefault(written, []).append(
            {"kind": kind, "heading": heading}
        )
    heading_map = from_json(
        lit(json.dumps(headings_by_spelling)),
        "map<string, array<struct<kind:string, heading:string>>>",
    )

    def match_headings(line: Column, line_no: Column) -> Column:
        def build_start(entry: Column) -> Column:
            return struct(
                line_no.alias("line_no"),
                *(entry[name].alias(name) for name in ("kind", "heading")),
            )

        return when(
            line.isin(list(headings_by_spelling)),
            transform(try_element_at(heading_map, line), build_start),
        )

    starts_per_line = transform(
        transform("lines", lambda line: normalize_heading(line)), match_headings
    )
    return texts.withColumn("openings", once(flatten(array_compact(starts_per_line))))


def _split_sentences(sections: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per sentence with its `words`, its `start` token offset in the section, and its `context`."""
    # Sentence boundaries appear as '' tokens, so their positions give the number of preceding words.
    raw_tokens = regexp_extract_all(
        concat("body", lit(". ")), lit(f"({_TOKEN_PATTERN})|{_SENTENCE_END_PATTERN}"), 1
    )

    def split_at_boundaries(raw_tokens: Column) -> Column:
        def build_sentence(ends: Column, index: Column) -> Column:
            start = coalesce(get(ends, index - 1) + 1, lit(0))
            words = transform(
                F.slice(raw_tokens, start + 1, ends[index] - start),
                lambda token: lower(token),
            )
            return struct((start - index).alias("start"), words.alias("words"))

        boundaries = array_compact(
            transform(raw_tokens, lambda token, at: when(token == "", at))
        )
        return let(
            boundaries,
            lambda ends: transform(ends, lambda _, index: build_sentence(ends, index)),
        )

    sentences = sections.select("*", inline_outer(let(raw_tokens, split_at_boundaries)))
    preference_pos = nullif(array_position("words", PREFERENCE_WORD), lit(0)) + col(
        "start"
    )
    context = struct(
        col("kind").alias("section_kind"),
        arrays_overlap("words", lit(list(EDUCATION_WORDS))).alias("about_education"),
        when(col("heading").startswith(PREFERENCE_HEADING), 0)
        .otherwise(preference_pos)
        .alias("preferred_from"),
    )
    return sentences.select(
        *key, "section_no", "start", "words", once(context).alias("context")
    )


def _correct_spellings(sentences: DataFrame, spellings: DataFrame) -> DataFrame:
    sentence_cols = sentences.drop("words").columns
    words = sentences.select(*sentence_cols, posexplode("words").alias("at", "written"))
    joined = lookup_join(
        words, spellings.select("written", "read_as"), ["written"], "left"
    )
    corrected_words = sort_array(
        collect_list(struct("at", coalesce("read_as", "written").alias("word")))
    )
    return joined.groupBy(sentence_cols).agg(corrected_words["word"].alias("words"))


def find_phrases(
    texts: DataFrame, phrases: DataFrame, *context_cols: Column
) -> DataFrame:
    """Join each position `at` in the `words` of `texts` to the `phrase` arrays that start there.

    `context_cols` may reference `words`, which is dropped from the result. A dictionary that passes the
    size check is broadcast and probed by first word. A larger one is joined on full n-grams to avoid
    fan-out on common first words.
    """
    phrases = phrases.where(F.size("phrase") > 0)
    positions = texts.select("*", posexplode("words").alias("at", "_word")).select(
        "*", *context_cols
    )

    def get_ngram(length: Column) -> Column:
        return F.slice("words", col("at") + 1, length)

    if fits_broadcast(phrases):
        join_condition = (col("_word") == get("phrase", 0)) & (
            get_ngram(F.size("phrase")) == col("phrase")
        )
        return positions.join(broadcast(phrases), join_condition).drop("words", "_word")

    lengths = phrases.agg(collect_set(F.size("phrase"))).first()[0]
    ngrams = positions.withColumn("_length", explode(lit(lengths)))
    ngrams = ngrams.where(col("at") + col("_length") <= F.size("words"))
    ngrams = ngrams.withColumn("phrase", get_ngram(col("_length"))).drop(
        "words", "_word", "_length"
    )
    return adaptive_skew_join(ngrams, phrases, ["phrase"])


def _slice_by_index(items: Column | str, at: Column, length: Column) -> Column:
    """Return `length` items from index `at`, padded with nulls. Inside a lambda, `slice` would copy the whole array."""
    return transform(sequence(at, at + length - 1), lambda index: get(items, index))


def _longest_matches(phrases: Sequence[Row]) -> Column:
    """Return the longest phrase starting at each matching position in `words`. Ties go to the first in `phrases`.

    Spark map lookups are linear scans, so phrases are stored in an array of buckets, indexed by first-word hash.
    Terms are hex-encoded so that a term such as 'Python' is not mistaken for an operator in a printed query plan.
    """
    buckets: list[list[dict]] = [[] for _ in range(4 * len(phrases) + 1)]
    for term, kind, phrase, first_word_hash in sorted(
        phrases, key=lambda row: -len(row.phrase)
    ):
        buckets[first_word_hash % len(buckets)].append(
            {"term": term.encode().hex(), "kind": kind, "phrase": phrase}
        )
    entry_type = "struct<term:string, kind:string, phrase:array<string>>"
    hash_table = from_json(lit(json.dumps(buckets)), f"array<array<{entry_type}>>")

    def find_longest_match(word: Column, at: Column) -> Column:
        def is_match(entry: Column) -> Column:
            phrase = entry["phrase"]
            return (phrase[0] == word) & (
                _slice_by_index("words", at, F.size(phrase)) == phrase
            )

        def build_match(entry: Column) -> Column:
            token_no = col("start") + at
            span = token_no.alias("token_no"), (
                token_no + F.size(entry["phrase"])
            ).alias("end")
            return struct(
                *span,
                unhex(entry["term"]).cast("string").alias("term"),
                entry["kind"].alias("kind"),
            )

        bucket = get(hash_table, pmod(F.hash(word), lit(len(buckets))))
        return when(
            F.size(bucket) > 0,
            get(transform(F.filter(bucket, is_match), build_match), 0),
        )

    return array_compact(transform("words", find_longest_match))


def _select_greedily(candidates: Column) -> Column:
    """Greedily select non-overlapping matches from a small, sorted array of candidates."""

    def append_if_disjoint(acc: Column, candidate: Column) -> Column:
        is_disjoint = candidate["token_no"] >= element_at(acc, -1)["end"]
        return when(is_disjoint, array_append(acc, candidate)).otherwise(acc)

    return aggregate(candidates, F.slice(candidates, 1, 1), append_if_disjoint)


def _select_greedily_in_chunks(candidates: Column) -> Column:
    """Apply `_select_greedily` in chunks to handle any number of candidates.

    Each selection step copies the whole accumulator, so a first pass computes only the earliest token offset
    at which a match may start in each chunk. The chunks are then processed independently.
    """
    size = F.size(candidates)
    chunk_size = lit(_TOKENS_PER_CHUNK)
    chunk_starts = sequence(lit(0), size - 1, chunk_size)

    def get_chunk(start: Column) -> Column:
        return _slice_by_index(candidates, start, least(size - start, chunk_size))

    def advance_end(end: Column, candidate: Column) -> Column:
        return when(candidate["token_no"] >= end, candidate["end"]).otherwise(end)

    def append_next_offset(offsets: Column, start: Column) -> Column:
        return array_append(
            offsets, aggregate(get_chunk(start), element_at(offsets, -1), advance_end)
        )

    def process_chunks(offsets: Column) -> Column:
        def process_chunk(start: Column, index: Column) -> Column:
            return let(
                F.filter(
                    get_chunk(start),
                    lambda candidate: candidate["token_no"] >= offsets[index],
                ),
                _select_greedily,
            )

        return flatten(transform(chunk_starts, process_chunk))

    chunked_result = let(
        aggregate(chunk_starts, array(lit(0)), append_next_offset), process_chunks
    )
    return (
        when(size > chunk_size, chunked_result)
        .when(size > 1, _select_greedily(candidates))
        .otherwise(candidates)
    )


def _remove_overlaps(candidates: DataFrame, section_key: Sequence[str]) -> DataFrame:
    """Select candidates from left to right, longest first, skipping any that overlap the last one selected.

    Selection can restart at any position not covered by an earlier candidate, so very long sentences
    are split into small chunks at those positions.
    """
    token_no = col("token_no")
    priority = (token_no, (-col("end")).alias("longest_first"), col("term"))
    window = Window.partitionBy(*section_key).orderBy(token_no)
    is_overlapped = token_no < F.max("end").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    restart_pos = F.max(when(col("overlapped"), None).otherwise(token_no)).over(window)
    chunks = (
        candidates.withColumn("overlapped", is_overlapped)
        .withColumn("stretch", floor(restart_pos / _TOKENS_PER_CHUNK))
        .groupBy(*section_key, "context", "stretch")
        .agg(
            sort_array(collect_list(struct(*priority, "kind", "end"))).alias(
                "candidates"
            )
        )
    )
    return chunks.select(
        *section_key, "context", inline_outer(_select_greedily(col("candidates")))
    )


def _find_mentions(
    sentences: DataFrame, lexicon: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per mention. A small lexicon is inlined and matched per sentence to avoid intermediate rows."""
    phrases = lexicon.select("term", "kind", tokens("term").alias("phrase")).where(
        F.size("phrase") > 0
    )
    if fits_broadcast(phrases):
        hashed = phrases.withColumn("first_word_hash", F.hash(get("phrase", 0)))
        phrase_rows = hashed.orderBy("term", "kind").take(MAX_LISTED_TERMS + 1)
        if len(phrase_rows) <= MAX_LISTED_TERMS:
            selected = let(_longest_matches(phrase_rows), _select_greedily_in_chunks)
            return sentences.select("*", inline_outer(selected)).where(
                isnotnull("token_no")
            )

    token_no = col("start") + col("at")
    candidates = find_phrases(sentences, phrases).withColumns(
        {"token_no": token_no, "end": token_no + F.size("phrase")}
    )
    return _remove_overlaps(candidates, [*key, "section_no"])


def match_terms(
    sections: DataFrame,
    lexicon: DataFrame,
    key: Sequence[str],
    spellings: DataFrame | None = None,
) -> DataFrame:
    """Return one row per mention of a lexicon term, with `section_no`, `token_no`, `term`, `kind` and `context`.

    The longest match takes precedence, and mentions never overlap or cross a sentence boundary. Only tools
    and skills are kept in responsibility sections. `spellings` maps `written` words to `read_as` before matching.
    """
    sentences = _split_sentences(sections, key)
    if spellings is not None:
        sentences = _correct_spellings(sentences, spellings)
    is_eligible = (col("context.section_kind") != RESPONSIBILITIES) | col("kind").isin(
        *TECHNICAL_KINDS
    )
    matches = _find_mentions(sentences, lexicon, key).where(is_eligible)
    return matches.select(*key, "section_no", "token_no", "term", "kind", "context")


def exclude_terms(matches: DataFrame) -> DataFrame:
    """Add an exclusion `reason` to each mention: 'soft', 'education', 'preferred', or null for core requirements."""
    is_preferred = ~col("kind").isin(*TECHNICAL_KINDS) & (
        col("token_no") >= col("context.preferred_from")
    )
    reason = (
        when(col("kind") == "soft", "soft")
        .when(col("context.about_education"), "education")
        .when(is_preferred, "preferred")
    )
    return matches.withColumn("reason", reason).drop("context")


def aggregate_terms(matches: DataFrame, key: Sequence[str]) -> DataFrame:
    """For each document with a non-excluded mention, return its `terms` in first-mention order and joined as `line`."""
    mentions = sort_array(collect_list(struct("section_no", "token_no", "term")))
    core_terms = (
        matches.where(col("reason").isNull())
        .groupBy(*key)
        .agg(array_distinct(mentions["term"]).alias("terms"))
    )
    return core_terms.withColumn("line", join_items("terms"))


def extract_terms(
    documents: DataFrame,
    headings: DataFrame,
    lexicon: DataFrame,
    key: Sequence[str],
    text: str = "full_description",
) -> DataFrame:
    """Run the full rule-based pipeline on descriptions, from section selection to `aggregate_terms`."""
    sections = requirement_sections(documents, headings, key, text)
    return aggregate_terms(exclude_terms(match_terms(sections, lexicon, key)), key)
