"""Document and word definitions shared by all corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    regexp_extract_all,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from jobledger.functions.columns import to_column
from jobledger.operators.pruning import split_possible_duplicates
from jobledger.operators.skew import get_shuffle_partitions

WHITESPACE = " \t\n\x0b\x0c\r"
# Java's \s matches exactly these six characters and is much faster than an explicit character class.
WORD_PATTERN = r"\S+"

# Up to this fraction of rows with duplicate keys, a second scan is cheaper than shuffling every row.
_LOW_DUPLICATE_RATIO = 0.1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace without normalizing it. Null text produces an empty array."""
    return regexp_extract_all(coalesce(to_column(text), lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of `words` as a bigint."""
    return size(words(text)).cast("long")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per `key`. Every operator applies this to its input.

    Rows with a null key cannot be referenced and are dropped. Among rows with the same key, the one with
    the greatest `content` is kept. Keys are scanned first: with no duplicates no content is shuffled, and
    with few duplicates only the content of the duplicate keys is shuffled.
    """
    df = df.where(col(key).isNotNull())
    count = col("count")
    num_rows, num_duplicates = (
        df.groupBy(key).count().agg(F.sum(count), F.sum(when(count > 1, count))).first()
    )
    if not num_duplicates:
        return df
    if num_duplicates > _LOW_DUPLICATE_RATIO * num_rows:
        return _max_row_per_key(df, key, content)
    unique_df, candidates_df = split_possible_duplicates(df, [key])
    return unique_df.union(_max_row_per_key(candidates_df, key, content))


def _max_row_per_key(df: DataFrame, key: str, content: str) -> DataFrame:
    row = struct("*")
    max_row = max_by(row, struct(content, to_json(row)))
    # Select the grouping column itself to preserve partitioning, so a later join on it avoids a shuffle.
    columns = (
        col(key) if name == key else col("row")[name].alias(name) for name in df.columns
    )
    return df.groupBy(key).agg(max_row.alias("row")).select(*columns)


def texts_by_id(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id` (as a bigint) and `text`, deduplicated by `doc_id`."""
    return deduplicate_by_key(
        docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return a deterministic sample of at most `limit` rows, based on a hash of `key`."""
    hash_fraction = pmod(xxhash64(key), lit(1 << 52)) / (1 << 52)
    # Prefilter to likely candidates so that fewer rows need sorting.
    return (
        df.where(hash_fraction * df.count() < 2 * limit + 50)
        .orderBy(hash_fraction, key)
        .limit(limit)
    )


def total(df: DataFrame, column: Column | str) -> int | float:
    """Return the sum of `column`, or 0 for an empty DataFrame."""
    return df.agg(F.sum(column)).first()[0] or 0


def estimate_num_partitions(
    df: DataFrame, total_size: float, partition_size: float
) -> int:
    """Return the number of partitions needed for `total_size`, with the shuffle partition count as a minimum."""
    return max(get_shuffle_partitions(df), math.ceil(total_size / partition_size))
