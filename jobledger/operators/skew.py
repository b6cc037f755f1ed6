"""Skew-tolerant joins and rankings that stay parallel when one key holds a large share of the rows.

Skew comes from promoted jobs that appear on most pages and sheets, team sheets that are much larger
than the rest, and a few skills that appear in a large share of ads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from jobledger.functions.columns import all_of

HOT_KEY_ROWS = 50_000
MAX_SALTED_KEYS = 1_000
MAX_BROADCAST_BYTES = 32 << 20


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join a skewed `df` to a `lookup` with few rows per key, salting hot keys across all partitions.

    Hot keys are counted first, so `df` should be cheap to scan. Their rows are salted by the
    `spread_by` columns and their lookup rows are replicated per salt. Only the 1,000 most frequent keys
    are salted; any other key holds under 0.1% of the rows and is joined as usual.
    """
    how = _validate_join_type(how)
    key_hash = xxhash64(*(col(name).cast("string") for name in on))
    hot_key_counts = (
        df.groupBy(key_hash.alias("key")).count().where(col("count") > hot_key_rows)
    )
    hot_keys = [
        row["key"]
        for row in hot_key_counts.orderBy(desc("count")).take(MAX_SALTED_KEYS)
    ]
    if not hot_keys:
        return df.join(lookup, list(on), how)

    num_salts = when(key_hash.isin(hot_keys), get_shuffle_partitions(df)).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def adaptive_skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) splits hot keys. Use when `df` is too costly to count first.

    Spark splits a skewed partition only if both sides come directly from a shuffle and the next
    operator does not rely on their partitioning. A derived join key ensures both: an upstream or
    downstream aggregate on the same columns gets its own shuffle, preceded by partial aggregation.
    """
    join_key = when(all_of(isnotnull(name) for name in on), struct(*on))
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*on)
    return (
        df.withColumn("_key", join_key)
        .join(keyed_lookup, "_key", _validate_join_type(how))
        .drop("_key")
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the measured size of `lookup` allows it, otherwise use `adaptive_skew_join`."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), _validate_join_type(how))
    return adaptive_skew_join(df, lookup, on, how)


def _validate_join_type(how: str) -> str:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"Lookup rows are repeated when a key is split, so a {how} join is not possible"
        )
    return how


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for exploded rows, since the planner uses their pre-explode size estimate."""
    return df.hint("merge")


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the DataFrame and return whether it is small enough to broadcast."""
    return (
        df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate without running a Spark job. Use it to choose between two safe plans."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str = "place",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    Spark applies a limit on `row_number` in every task before the shuffle, so a skewed group shuffles at
    most `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(name, row_number).where(col(name) <= limit)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null `value_col` with the highest `count_col`, breaking ties by the smallest value."""
    return min_by(
        value_col, when(col(value_col).isNotNull(), struct(-col(count_col), value_col))
    )
