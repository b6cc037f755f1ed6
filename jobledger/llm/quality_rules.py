"""Quality filters built only from DataFrame operations: base counts and a hashed n-gram likelihood ratio.

Two multinomials over hashed unigrams and bigrams are fitted, one to trusted documents and one to the
whole corpus (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). A
document's score is its log-likelihood ratio per n-gram. Text similar to the trusted corpus scores near 0,
while text made of n-grams found only in the raw corpus scores much lower.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    log,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    xxhash64,
)

from jobledger.functions.columns import let, once
from jobledger.llm.corpus import WORD_PATTERN, texts_by_id, words
from jobledger.sources.scratch import materialize

MAX_BUCKETS = 1 << 20

# A token is a run of ASCII punctuation or a run of any other non-whitespace characters.
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept. The model has `buckets` rows and is broadcast to every executor."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.2
    buckets: int = 1 << 14

    def __post_init__(self):
        if not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(f"There must be 1 to {MAX_BUCKETS} buckets")


def apply_quality_rules(
    docs: DataFrame, trusted_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the rules on `docs` (`doc_id`, `text`), using the `text` of `trusted_docs` as the reference.

    Returns `doc_id`, the `base_counts` columns, `base_failed` (too few words or too much repetition),
    `log_ratio` and `kept`. Text with no tokens, including null, has ratio 0 and fails the length check.
    The `min_log_ratio` threshold is inclusive. With no trusted text every ratio is 0, so only the base
    rules apply. Other columns are dropped, rows are deduplicated with `deduplicate_by_key`, and empty
    input produces empty output.
    """
    docs = texts_by_id(docs)
    ratios = broadcast(fit_log_ratios(docs, trusted_docs, rules.buckets))
    ngrams = _hashed_ngrams(docs, rules.buckets, "doc_id").join(ratios, "bucket")
    scores = ngrams.groupBy("doc_id").agg(
        (F.sum("micronats") / F.count("*") / 1e6).alias("log_ratio")
    )
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    scored_docs = (
        base_counts(docs)
        .withColumn("base_failed", too_short | too_repetitive)
        .join(scores, "doc_id", "left")
    )
    passes_rules = ~col("base_failed") & (col("log_ratio") >= rules.min_log_ratio)
    return scored_docs.fillna({"log_ratio": 0.0}).withColumn("kept", passes_rules)


def fit_log_ratios(
    raw_docs: DataFrame, trusted_docs: DataFrame, num_buckets: int
) -> DataFrame:
    """Compute log(trusted frequency / raw frequency) per `bucket`, in integer `micronats` so sums are exact.

    Trusted counts are smoothed towards the raw distribution by an average of one pseudo-count per bucket.
    """
    corpus_counts = [
        _hashed_ngrams(corpus, num_buckets)
        .groupBy("bucket")
        .agg(F.count("*").alias(name))
        for name, corpus in (("raw", raw_docs), ("trusted", trusted_docs))
    ]
    counts = materialize(
        corpus_counts[0].join(corpus_counts[1], "bucket", "full").fillna(0)
    )
    raw_total, trusted_total = (
        value or 0 for value in counts.agg(F.sum("raw"), F.sum("trusted")).first()
    )
    ratio = (col("trusted") / col("raw") * raw_total + num_buckets) / (
        trusted_total + num_buckets
    )
    micronats = F.round(log(ratio) * 1e6).cast("long")
    return counts.where(col("raw") > 0).select("bucket", micronats.alias("micronats"))


def _hashed_ngrams(
    docs: DataFrame, num_buckets: int, *passthrough_cols: str
) -> DataFrame:
    """Return the hash `bucket` of every unigram and bigram. The last token is paired with the end of the text."""
    tokens = regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    hashed = docs.select(
        *passthrough_cols,
        once(transform(tokens, lambda token: xxhash64(token))).alias("hashes"),
    )
    unigrams = hashed.select("*", posexplode("hashes").alias("at", "unigram"))
    bigram = xxhash64("unigram", get("hashes", col("at") + 1))
    ngrams = unigrams.select(
        *passthrough_cols, stack(lit(2), col("unigram"), bigram).alias("gram")
    )
    return ngrams.select(
        *passthrough_cols, pmod("gram", lit(num_buckets)).alias("bucket")
    )


def base_counts(docs: DataFrame) -> DataFrame:
    """Compute counts over the full text for each `doc_id`. All counts are 0 for null text.

    Returns `n_words`, `word_chars` (code points in words), `n_symbols` (characters in `#*$%&|<>`),
    `n_dup_lines` (lines that contain a word and duplicate an earlier line) and `n_repeat_words` (words
    covered by three-word windows that occur more than once in the text).
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": let(_repeated_windows(col("words")), _count_covered_words),
    }
    tokenized = docs.select("doc_id", "text", once(words(text)).alias("words"))
    return tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _repeated_windows(all_words: Column) -> Column:
    """Return the sorted start positions of word windows that occur more than once.

    Sorting integers is much cheaper than sorting strings, so each window is first packed into a long,
    with its hash in the high bits and its start in the low bits. Only windows with matching hashes are
    then compared word by word.
    """

    def get_window(word: Column, start: Column) -> list[Column]:
        return [
            word,
            *(get(all_words, start + offset) for offset in range(1, _REPEAT_WINDOW)),
        ]

    def find_duplicates(values: Column, key) -> Column:
        def keep_adjacent_matches(sorted_values: Column) -> Column:
            return F.filter(
                sorted_values,
                lambda value, idx: (key(value) == key(get(sorted_values, idx - 1)))
                | (key(value) == key(get(sorted_values, idx + 1))),
            )

        return let(sort_array(values), keep_adjacent_matches)

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_window(all_words[start], start)).alias("words"),
            start.alias("start"),
        )

    # Trailing windows are incomplete, so they never match another window.
    packed_windows = transform(
        all_words,
        lambda word, start: shiftleft(xxhash64(*get_window(word, start)), 32) + start,
    )
    candidates = find_duplicates(packed_windows, lambda packed: shiftright(packed, 32))
    duplicates = find_duplicates(
        transform(candidates, unpack_window), lambda candidate: candidate["words"]
    )
    return sort_array(duplicates["start"])


def _count_covered_words(starts: Column) -> Column:
    word_counts = transform(
        starts,
        lambda start, idx: least(get(starts, idx + 1) - start, lit(_REPEAT_WINDOW)),
    )
    return aggregate(word_counts, lit(0), lambda acc, count: acc + count)
