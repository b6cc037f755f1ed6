"""Fuzzy matching of headings and terms, and requirement extraction that tolerates misspellings.

Both lookups are equi-joins on trigrams or deletion variants of the distinct spellings. This avoids comparing
each line or word with a whole reference list, and frequent values are looked up only once.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    min_by,
    overlay,
    regexp_extract_all,
    sequence,
    size,
    sqrt,
    struct,
    transform,
)

from jobledger.functions.columns import once
from jobledger.functions.text import digest, is_filled, null_to_blank
from jobledger.operators import rules
from jobledger.operators.skew import lookup_join, adaptive_skew_join
from jobledger.sources.scratch import materialize

LINE, TOKEN = "line", "token"


@dataclass(frozen=True)
class SpellingTolerance:
    """Fuzzy matching thresholds: the minimum line-to-heading similarity and the minimum token length."""

    min_similarity: float = 0.7
    min_token_length: int = 6

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1 or self.min_token_length < 1:
            raise ValueError(
                "The similarity must be above 0 and at most 1, and the token length positive"
            )


class TolerantExtractionResult(NamedTuple):
    """The input `rows` with their requirements, and the spelling corrections applied (`readings`).

    Each correction has a `unit` ('line' or 'token'), the original text (`written`), the corrected text
    (`read_as`) and the number of affected rows (`records`).
    """

    rows: DataFrame
    readings: DataFrame


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of `text`, including spaces."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def find_similar_headings(
    lines: DataFrame, headings: DataFrame, min_similarity: float
) -> DataFrame:
    """Fuzzy-match distinct `written` lines that have no exact match, adding the best `heading` and its `similarity`.

    Uses the cosine similarity of the `trigrams` sets; ties go to the heading that sorts first. Candidate
    pairs come from a join on shared trigrams. Other columns of `lines` are preserved.
    """
    line_size = col("_own")
    heading_size = col("_other")
    overlap = col("count")
    min_similarity_sq = Decimal(str(min_similarity)) ** 2

    def explode_trigrams(df: DataFrame, text_col: str, size_col: str) -> DataFrame:
        with_trigrams = df.withColumn("_trigrams", once(trigrams(text_col)))
        return with_trigrams.select(
            *df.columns,
            size("_trigrams").alias(size_col),
            explode("_trigrams").alias("_trigram"),
        )

    headings = headings.select("heading").distinct()
    unmatched_lines = lines.join(
        headings, col("written") == col("heading"), "left_anti"
    )
    candidates = lookup_join(
        explode_trigrams(unmatched_lines, "written", "_own"),
        explode_trigrams(headings, "heading", "_other"),
        ["_trigram"],
    )
    size_filter = least(line_size, heading_size) >= greatest(
        line_size, heading_size
    ) * lit(min_similarity_sq)
    pairs = (
        candidates.where(size_filter)
        .groupBy(*lines.columns, line_size, "heading", heading_size)
        .count()
    )
    # Compare squared counts: rounding in a square root could miss the threshold or break a tie.
    matches = pairs.where(
        overlap * overlap >= line_size * lit(min_similarity_sq) * heading_size
    )
    scored_heading = struct(
        "heading",
        (overlap / sqrt(line_size.cast("long") * heading_size)).alias("similarity"),
    )
    best_match = min_by(
        scored_heading, struct(-(overlap * overlap) / heading_size, "heading")
    ).alias("_best")
    return (
        matches.groupBy(lines.columns).agg(best_match).select(*lines.columns, "_best.*")
    )


def _deletion_variants(word: Column) -> Column:
    """Return the word and its single-character deletions. Words one edit apart share at least one variant."""
    positions = sequence(lit(1), length(word) + 1)
    return array_distinct(
        transform(positions, lambda pos: overlay(word, lit(""), pos, 1))
    )


def find_similar_words(
    words: DataFrame, vocabulary: DataFrame, min_length: int
) -> DataFrame:
    """Match distinct out-of-vocabulary `written` words to a `word` in `vocabulary` one edit away, as `read_as`.

    An edit is an insertion, deletion or substitution. Both words must have at least `min_length` characters;
    ties go to the vocabulary word that sorts first. Candidates come from a join on deletion variants, and
    Levenshtein distance then rules out transpositions. Other columns of `words` are preserved.
    """
    written, word = col("written"), col("word")
    vocabulary = vocabulary.select(word).where(length(word) >= min_length).distinct()
    max_length = vocabulary.agg(F.max(length(word))).first()[0] or 0
    unmatched_words = words.where(
        length(written).between(min_length, max_length + 1)
    ).join(vocabulary, written == word, "left_anti")
    deletion_index = vocabulary.withColumn("_rest", explode(_deletion_variants(word)))
    candidates = lookup_join(
        unmatched_words.withColumn("_rest", explode(_deletion_variants(written))),
        deletion_index,
        ["_rest"],
    )
    return (
        candidates.where(levenshtein(written, word) == 1)
        .groupBy(words.columns)
        .agg(F.min(word).alias("read_as"))
    )


def extract_tolerant_requirements(
    df: DataFrame,
    headings: DataFrame,
    lexicon: DataFrame,
    text: str = "full_description",
    output: str = "core_requirements",
    tolerance: SpellingTolerance = SpellingTolerance(),
) -> TolerantExtractionResult:
    """Extract requirements from the `text` column into `output` as one line, or '' if the rules find none.

    Applies the same rules as `extract_requirements_by_rules`, but also detects sections with
    `find_similar_headings` and matches terms with `find_similar_words`. Keywords that mark education or a
    nice-to-have still require an exact match.
    """
    keyed = df.withColumn("_text_id", digest(text))
    aggregations = first(text).alias("text"), count("*").alias("records")
    texts = materialize(
        keyed.where(is_filled(text)).groupBy("_text_id").agg(*aggregations)
    )
    key_cols = ["_text_id", "records"]

    lines = _filter_short_lines(texts, headings, tolerance.min_similarity)
    heading_matches = materialize(
        find_similar_headings(lines, headings, tolerance.min_similarity)
    )
    spellings = headings.select("heading", col("heading").alias("written")).union(
        heading_matches["heading", "written"]
    )
    heading_variants = materialize(spellings.join(headings, "heading"))
    sections = materialize(
        rules.requirement_sections(texts, heading_variants, key_cols, "text")
    )

    section_tokens = sections.select(
        *key_cols, explode(rules.tokens("body")).alias("written")
    )
    words = _sum_records_by_spelling(
        section_tokens.where(length("written") >= tolerance.min_token_length).distinct()
    )
    vocabulary = lexicon.select(explode(rules.tokens("term")).alias("word"))
    word_matches = materialize(
        find_similar_words(words, vocabulary, tolerance.min_token_length)
    )

    requirements = rules.aggregate_terms(
        rules.exclude_terms(
            rules.match_terms(sections, lexicon, key_cols, word_matches)
        ),
        key_cols,
    )
    joined = adaptive_skew_join(
        keyed,
        requirements.select("_text_id", col("line").alias("_line")),
        ["_text_id"],
        "left",
    )
    line_corrections = heading_matches.select(
        lit(LINE).alias("unit"), "written", col("heading").alias("read_as"), "records"
    )
    return TolerantExtractionResult(
        joined.withColumn(output, null_to_blank("_line")).drop("_text_id", "_line"),
        line_corrections.union(
            word_matches.select(lit(TOKEN), "written", "read_as", "records")
        ),
    )


def _filter_short_lines(
    texts: DataFrame, headings: DataFrame, min_similarity: float
) -> DataFrame:
    """Keep lines with few enough trigrams to match a heading. This drops most of the text before the shuffle."""
    max_trigrams = headings.agg(F.max(size(trigrams("heading")))).first()[0] or 0
    normalized_lines = array_distinct(
        transform(rules.text_lines("text"), lambda line: rules.normalize_heading(line))
    )
    lines = texts.select("records", explode(normalized_lines).alias("written"))
    return _sum_records_by_spelling(
        lines.where(size(trigrams("written")) <= max_trigrams / min_similarity**2 + 1)
    )


def _sum_records_by_spelling(spellings: DataFrame) -> DataFrame:
    return spellings.groupBy("written").agg(F.sum("records").alias("records"))
