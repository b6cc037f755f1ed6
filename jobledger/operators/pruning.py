"""Prune large tables to the rows a batch needs, using predicate pushdown, semi joins and bitmap filters."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from jobledger.operators.skew import fits_broadcast, adaptive_skew_join

MAX_LISTED_KEYS = 5_000
# Number of 64-bit words. Each takes 16 bytes including its index, so a full bitmap is 32 MB of rows.
BITMAP_WORDS = 1 << 21

Transform = Callable[[DataFrame], DataFrame]


def make_key_filter(keys_df: DataFrame, key: str) -> Transform:
    """Return a transform that keeps exactly the rows whose string or integer `key` appears in `keys_df`.

    Small key sets are pushed down to the scan, which can then skip whole files and row groups. Larger
    sets are broadcast. The table is shuffled only when the keys are too large to broadcast.
    """
    distinct_keys = keys_df.select(key).dropna().distinct()
    key_values = [row[key] for row in distinct_keys.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        return lambda df: df.where(_bulk_isin(key, key_values))
    if fits_broadcast(distinct_keys):
        return lambda df: df.join(broadcast(distinct_keys), key, "left_semi")
    return lambda df: adaptive_skew_join(df, distinct_keys, [key], "left_semi")


def split_possible_duplicates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a guaranteed unique `key` and possible duplicates, shuffling only key hashes.

    Each duplicate key sets one bit in a broadcast bitmap of at most `BITMAP_WORDS` words. Unique rows that
    collide with a set bit count as possible duplicates; these false positives add work but lose no rows.
    Each output scans `df`, so it should be read directly from storage.
    """
    duplicate_hashes = (
        df.groupBy(xxhash64(*key).alias("hash")).count().where(col("count") > 1)
    )
    bitmap, is_bit_set = _build_bitmap(duplicate_hashes, key)
    return df.join(bitmap, is_bit_set, "left_anti"), df.join(
        bitmap, is_bit_set, "left_semi"
    )


def prefilter_by_bitmap(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep all rows whose `key` is in `keys_df`, plus possible false positives, without shuffling `df`.

    Prunes wide rows before an exact join, using the same kind of bitmap as `split_possible_duplicates`.
    """
    return df.join(
        *_build_bitmap(keys_df.select(xxhash64(*key).alias("hash")), key), "left_semi"
    )


def _build_bitmap(hashes: DataFrame, key: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return a broadcast bitmap with a bit set per `hash`, and a join condition that tests the bit for `key`."""

    def word_index(hash_col: Column) -> Column:
        return pmod(shiftright(hash_col, 6), lit(BITMAP_WORDS))

    def bit_mask(hash_col: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), pmod(hash_col, lit(64)).cast("int")
        )

    probe_hash = xxhash64(*key)
    build_hash = col("hash")
    bitmap = broadcast(
        hashes.groupBy(word_index(build_hash).alias("_word")).agg(
            bit_or(bit_mask(build_hash)).alias("_bits")
        )
    )
    return bitmap, (word_index(probe_hash) == bitmap["_word"]) & (
        bit_mask(probe_hash).bitwiseAND(bitmap["_bits"]) != 0
    )


def _bulk_isin(name: str, values: Sequence[str | int]) -> Column:
    """Build an `isin` filter for thousands of values in one JVM call. Strings are hex-encoded to avoid escaping."""
    literals = (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
        for value in values
    )
    return expr(f"`{name}` IN ({', '.join(literals)})") if values else lit(False)
