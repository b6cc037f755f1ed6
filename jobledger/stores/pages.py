"""The page table: one decoded page per run and URL, updated incrementally as capture files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    left,
    lit,
    md5,
    sequence,
    startswith,
    substring,
)

from jobledger.concurrency import run_concurrently
from jobledger.operators import pages
from jobledger.operators.pruning import make_key_filter
from jobledger.sources.schemas import PAGE_KEY
from jobledger.sources.scratch import materialize
from jobledger.sources.tables import Table, VersionedFolder

MAX_BUCKET_DIGITS = 4

_PAGE_SCHEMA = "run_id string, url string, captured_at timestamp_ntz, attempts bigint, html string, error string, bucket string"
_LOADED_FILES_TABLE = "loaded_capture_files"
_FILE_METADATA_SCHEMA = (
    "file_path string, file_size bigint, file_modification_time timestamp"
)


class EnvelopeQuarantine:
    """Quarantine table of distinct captures with an invalid response envelope, including the raw body."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(
            spark,
            path,
            f"{pages.CAPTURE_KEY_SCHEMA}, body string",
            key=pages.CAPTURE_KEY,
        )

    def take_from(self, captures: DataFrame) -> None:
        """Quarantine the rows of `captures` that have an invalid envelope. Idempotent."""
        self.add(pages.with_body_digest(pages.bad_envelopes(captures)))

    def add(self, invalid_captures: DataFrame) -> None:
        """Quarantine captures that the caller has identified as invalid. They must include `body_digest`."""
        self._table.add(invalid_captures.select(self._table.schema.names).distinct())

    def read(self) -> DataFrame:
        """Return all quarantined captures."""
        return self._table.read().drop("body_digest")


class PageStore:
    """Manages the `captured_pages`, `bad_envelopes` and `loaded_capture_files` tables in a folder.

    Pages are partitioned by the first `bucket_digits` hex digits of the `run_id` hash and sorted by run,
    so reading one run scans one partition. Each extra digit multiplies the partition count by 16.
    """

    def __init__(self, spark: SparkSession, folder: str, bucket_digits: int = 1):
        if not 1 <= bucket_digits <= MAX_BUCKET_DIGITS:
            raise ValueError(f"A bucket has 1 to {MAX_BUCKET_DIGITS} digits")
        self._spark = spark
        self._bucket_digits = bucket_digits
        layout = {"partition_by": ["bucket"], "cluster_by": ["bucket", *PAGE_KEY]}
        self._pages = Table(
            spark, f"{folder}/captured_pages", _PAGE_SCHEMA, key=PAGE_KEY, **layout
        )
        self._loaded = Table(
            spark, f"{folder}/{_LOADED_FILES_TABLE}", _FILE_METADATA_SCHEMA
        )
        self.quarantine = EnvelopeQuarantine(spark, f"{folder}/bad_envelopes")

    def load(self, captures: DataFrame) -> None:
        """Rebuild the pages of the runs that occur in new or changed files of `captures`.

        A run is rebuilt from all its captures, so the input must still include its earlier files. Files
        are marked as loaded last, so an interrupted load is retried from the start.
        """
        file_cols = self._loaded.schema.names
        run_files = captures.select(
            "run_id", *(f"_metadata.{name}" for name in file_cols)
        ).distinct()
        new_run_files = materialize(
            run_files.join(self._loaded.read(), file_cols, "left_anti")
        )
        if new_run_files.isEmpty():
            return
        affected = captures.transform(make_key_filter(new_run_files, "run_id"))
        rebuilt = (
            pages.latest_pages(affected)
            .join(pages.count_attempts(affected), list(PAGE_KEY))
            .withColumn("bucket", substring(md5("run_id"), 1, self._bucket_digits))
            .hint("rebalance", "bucket")
        )
        run_concurrently(
            self._spark,
            lambda: self._pages.add(rebuilt),
            lambda: self.quarantine.take_from(affected),
        )
        self._loaded.add(new_run_files.select(file_cols).distinct())

    def is_current(self, captures: DataFrame) -> bool:
        """Return whether the loaded files exactly match those of `captures`: none added, changed or removed."""
        file_cols = self._loaded.schema.names
        input_files = captures.select(
            *(f"_metadata.{name}" for name in file_cols)
        ).distinct()
        file_counts = (
            input_files.unionByName(self._loaded.read().distinct())
            .groupBy(file_cols)
            .count()
        )
        return file_counts.where(col("count") == 1).isEmpty()

    def read(self) -> DataFrame:
        """Return all pages."""
        return self._pages.read().drop("bucket")

    def read_run(self, run_id: str) -> DataFrame:
        """Return the pages of one run."""
        bucket_matches = startswith(md5(lit(run_id)), "bucket")
        return (
            self._pages.read()
            .where(bucket_matches & (col("run_id") == run_id))
            .drop("bucket")
        )

    def read_runs(self, runs: DataFrame) -> DataFrame:
        """Return the pages of every `run_id` in `runs`, scanning only their partitions.

        The candidate bucket values, fewer than 70,000 for any number of runs, are broadcast. Spark uses
        them for dynamic partition pruning, regardless of how many runs are requested.
        """
        digits = explode(sequence(lit(1), lit(MAX_BUCKET_DIGITS))).alias("digits")
        prefixes = (
            runs.select("run_id", digits)
            .select(left(md5("run_id"), "digits").alias("bucket"))
            .distinct()
        )
        # Keep this always-true filter: dynamic partition pruning requires a predicate on the broadcast side.
        buckets = broadcast(prefixes.where(col("bucket") > ""))
        run_filter = make_key_filter(runs, "run_id")
        return self._pages.read(
            lambda df: run_filter(df.join(buckets, "bucket", "left_semi"))
        ).drop("bucket")


def read_pages_if_current(
    captures: DataFrame, folder: str, runs: DataFrame | None = None
) -> DataFrame | None:
    """Return the page table in `folder`, or None if it is missing or out of sync with `captures`.

    If `runs` is given, only the pages of those runs are read.
    """
    spark = captures.sparkSession
    if not VersionedFolder(spark, f"{folder}/{_LOADED_FILES_TABLE}").exists():
        return None
    store = PageStore(spark, folder)
    if not store.is_current(captures):
        return None
    return store.read() if runs is None else store.read_runs(runs)
