"""Near-duplicate text detection using MinHash LSH and Jaccard similarity over three-word shingles.

A text's MinHash signature holds its minimum shingle hash under many permutations, so the fraction of matching
positions in two signatures approximates their Jaccard similarity. Signatures are split into bands, and only
texts that share a band key (an LSH bucket) are compared. One match is enough, so each text is first compared
with one representative source per bucket. Only if that fails are the bucket's other sources searched, using
prefix filtering on their rarest shingles. This avoids pairwise comparison of thousands of reposts of one ad.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    col,
    count,
    desc_nulls_last,
    explode,
    greatest,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    transform,
    xxhash64,
)

from jobledger.functions.columns import let, once
from jobledger.operators.pruning import prefilter_by_bitmap
from jobledger.operators.rules import tokens
from jobledger.operators.skew import hint_shuffle_join, adaptive_skew_join
from jobledger.sources.scratch import materialize, materialize_all

# Probability of missing a pair right at the similarity threshold. It falls steeply above the threshold.
MAX_FALSE_NEGATIVE_RATE = 0.002

_BAND_MATCH_PROBABILITY = 0.16
_MAX_BAND_WIDTH = 16


def hash_word_shingles(text: Column | str) -> Column:
    """Return 64-bit hashes of the distinct three-token shingles, which may span lines and sentences."""

    def hash_shingles(words: Column) -> Column:
        start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
        return transform(
            start_words, lambda word, i: xxhash64(word, words[i + 1], words[i + 2])
        )

    return array_distinct(let(tokens(text), hash_shingles))


def choose_lsh_params(min_similarity: float) -> tuple[int, int]:
    """Return the band count and band width that keep false negatives within `MAX_FALSE_NEGATIVE_RATE`."""
    if not 0 < min_similarity <= 1:
        raise ValueError("The least similarity must be above 0 and at most 1")
    if min_similarity == 1:
        return 1, _MAX_BAND_WIDTH
    width = min(
        max(int(math.log(_BAND_MATCH_PROBABILITY, min_similarity)), 1), _MAX_BAND_WIDTH
    )
    return (
        math.ceil(math.log(MAX_FALSE_NEGATIVE_RATE, 1 - min_similarity**width)),
        width,
    )


def find_near_duplicates(
    texts: DataFrame, sources: DataFrame, min_similarity: float
) -> DataFrame:
    """Match each text to a `source_id` with a `similarity` of at least `min_similarity`, omitting unmatched texts.

    Both inputs have one row per `text_id` and a `text` column. Similarity is the exact Jaccard index over
    `hash_word_shingles`, so texts with fewer than three words never match. Source selection is deterministic.
    """
    lsh_params = choose_lsh_params(min_similarity)
    threshold = lit(Decimal(str(min_similarity)))
    texts, sources = materialize_all(
        _with_band_keys(texts, *lsh_params), _with_band_keys(sources, *lsh_params)
    )
    sources = sources.withColumnsRenamed(
        {"text_id": "source_id", "given_id": "given_source_id"}
    )
    source_bands = sources.select(
        "source_id", "given_source_id", explode("blocks").alias("block")
    )
    # Most buckets have one source, so partial aggregation before the shuffle would not help.
    hashed_sources = source_bands.select(
        "block", "source_id", xxhash64("given_source_id", "block").alias("lot")
    )
    bucket_aggs = min_by("source_id", "lot").alias("source_id"), count("*").alias(
        "sources"
    )
    representatives = (
        hashed_sources.repartition("block").groupBy("block").agg(*bucket_aggs)
    )
    text_bands = texts.select("text_id", explode("blocks").alias("block"))
    candidates = materialize(
        hint_shuffle_join(text_bands).join(representatives, "block")
    )

    def with_shingles(
        df: DataFrame, keys_df: DataFrame, key: str, output_col: str
    ) -> DataFrame:
        """Filter to the texts being compared before adding shingles, which are several times larger than the text."""
        filtered = prefilter_by_bitmap(df, keys_df, [key]).join(
            keys_df.select(key).distinct(), key, "left_semi"
        )
        return filtered.withColumn(output_col, once(hash_word_shingles("text"))).drop(
            "text", "blocks"
        )

    shingled = with_shingles(texts, candidates, "text_id", "triples"), with_shingles(
        sources, candidates, "source_id", "source_triples"
    )
    initial_matches = materialize(_best_of(candidates, *shingled, threshold))

    unmatched = materialize(
        candidates.where(col("sources") > 1).join(
            initial_matches, "text_id", "left_anti"
        )
    )
    prefiltered_bands = hint_shuffle_join(
        prefilter_by_bitmap(source_bands, unmatched, ["block"])
    )
    bucket_sources = adaptive_skew_join(
        prefiltered_bands, unmatched.select("block").distinct(), ["block"], "left_semi"
    )
    retry_texts, retry_sources = materialize_all(
        with_shingles(texts, unmatched, "text_id", "triples"),
        with_shingles(
            sources,
            materialize(bucket_sources.select("source_id").distinct()),
            "source_id",
            "source_triples",
        ),
    )
    matches = initial_matches.union(
        _best_of(
            _find_prefix_candidates(retry_texts, retry_sources, threshold),
            retry_texts,
            retry_sources,
            threshold,
        )
    )
    return matches.select("given_id", "similarity", "given_source_id").toDF(
        "text_id", "similarity", "source_id"
    )


def _with_band_keys(texts: DataFrame, num_bands: int, width: int) -> DataFrame:
    """Add `blocks`, an array with one LSH key per signature band, and drop texts without shingles.

    The ID is shuffled with every band, so `text_id` is replaced by a compact surrogate key and the original
    is kept as `given_id`. Surrogate keys are stable only after the result is materialized.
    """
    hash_params = np.random.default_rng(0).integers(
        2**64, size=(num_bands, width, 2), dtype=np.uint64
    ) | np.uint64(1)

    @arrow_udf("array<bigint>")
    def compute_band_keys(shingles: pa.Array) -> pa.Array:
        hashes = shingles.flatten().to_numpy().view(np.uint64)
        sizes = shingles.value_lengths().to_numpy()
        offsets = np.cumsum(sizes) - sizes
        keys = np.zeros((len(shingles), num_bands), np.uint64)
        for band, band_params in enumerate(hash_params):
            for multiplier, weight in band_params:
                keys[:, band] += (
                    np.minimum.reduceat(hashes * multiplier, offsets) * weight
                )
        return pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, num_bands), keys.ravel().view(np.int64)
        )

    shingled = texts.select(
        "text_id", "text", once(hash_word_shingles("text")).alias("triples")
    ).where(size("triples") > 0)
    banded = shingled.select(
        col("text_id").alias("given_id"),
        "text",
        compute_band_keys("triples").alias("blocks"),
    )
    return banded.withColumn("text_id", monotonically_increasing_id())


def _best_of(
    pairs: DataFrame, texts: DataFrame, sources: DataFrame, least: Column
) -> DataFrame:
    with_texts = adaptive_skew_join(
        pairs.select("text_id", "source_id").distinct(),
        hint_shuffle_join(texts),
        ["text_id"],
    )
    overlap = once(size(array_intersect("triples", "source_triples")))
    scored = adaptive_skew_join(
        with_texts, hint_shuffle_join(sources), ["source_id"]
    ).withColumn("shared", overlap)
    union_size = size("triples") + size("source_triples") - col("shared")
    best_match = F.max(
        struct((col("shared") / union_size).alias("similarity"), "given_source_id")
    ).alias("best")
    matches = scored.where(col("shared") >= union_size * least)
    return (
        matches.groupBy("text_id", "given_id")
        .agg(best_match)
        .select("text_id", "given_id", "best.*")
    )


def _find_prefix_candidates(
    texts: DataFrame, sources: DataFrame, least: Column
) -> DataFrame:
    """Find all pairs that could reach the similarity threshold `least`, using prefix and positional filtering.

    With shingles ordered rarest first, a pair's overlap is bounded by the number each text has from their first
    shared shingle onwards. The bound is checked once per distinct combination of shingle, size and position,
    so texts that share a template are pruned together.
    """
    frequencies = (
        sources.select(explode("source_triples").alias("triple"))
        .groupBy("triple")
        .count()
    )

    def get_prefixes(df: DataFrame, key: str, shingles_col: str) -> DataFrame:
        exploded = df.select(
            key, size(shingles_col).alias("size"), explode(shingles_col).alias("triple")
        )
        remaining = row_number().over(
            Window.partitionBy(key).orderBy(desc_nulls_last("count"), "triple")
        )
        ranked = adaptive_skew_join(
            exploded, hint_shuffle_join(frequencies), ["triple"], "left"
        ).withColumn("rest", remaining)
        return ranked.where(
            isnotnull("count") & (col("rest") >= col("size") * least)
        ).drop("count")

    text_prefixes = get_prefixes(texts, "text_id", "triples")
    source_prefixes = get_prefixes(sources, "source_id", "source_triples")
    text_prefixes, source_prefixes = materialize_all(
        text_prefixes,
        source_prefixes.withColumnsRenamed(
            {"size": "source_size", "rest": "source_rest"}
        ),
    )
    text_key = ["triple", "size", "rest"]
    source_key = ["triple", "source_size", "source_rest"]
    key_pairs = adaptive_skew_join(
        text_prefixes.select(text_key).distinct(),
        source_prefixes.select(source_key).distinct(),
        ["triple"],
    )
    max_overlap = F.least("rest", "source_rest")
    candidate_keys = key_pairs.where(
        max_overlap >= (col("size") + col("source_size") - max_overlap) * least
    )
    return adaptive_skew_join(
        adaptive_skew_join(text_prefixes, candidate_keys, text_key),
        source_prefixes,
        source_key,
    )
