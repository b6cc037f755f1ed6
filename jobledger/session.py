"""Spark session tuning for these jobs. Results do not depend on it, so any session can be passed in."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A streaming query reuses the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Web pages compress 10x and are expensive to parse, so even a small partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    # Keep batches small because a single row can hold an entire web page.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
}

# Use RocksDB because streaming state retains every key and would outgrow the heap.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SPLITS_PER_CORE = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying any recommended settings that are not already configured.

    If `master` is omitted, it is taken from spark-submit.
    """
    builder = SparkSession.builder.appName("jobledger").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` without overriding values already set on the session."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def use_small_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily split scans into several tasks per core to keep all cores busy when there are few input files."""
    min_partitions = _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    return session_defaults(
        spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
    )


def use_stream_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply state store defaults to streaming queries started in this context, unless already configured.

    A query copies its settings at startup, and adaptive query execution never coalesces state partitions.
    """
    one_store_per_core = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return session_defaults(
        spark, {**_STREAM_SETTINGS, **(one_store_per_core if is_local(spark) else {})}
    )


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
