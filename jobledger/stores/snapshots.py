"""JSON snapshots of each run's jobs.

One file per run would create millions of small files, so runs share JSON Lines files and an index table
maps each run to its files. The index is committed last, so unreferenced files, such as those left by
an interrupted write or a rewritten run, are never read.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
)

from jobledger.functions.dates import format_snapshot_timestamp
from jobledger.operators.pruning import make_key_filter
from jobledger.operators.skew import adaptive_skew_join
from jobledger.sources.schemas import (
    LISTING_KEY_SCHEMA,
    LISTING_ORDER,
    RECORD_FIELDS,
    string_columns_ddl,
)
from jobledger.sources.tables import Table

_RECORD_SCHEMA = (
    "run_id string, stamp string, sheet_id bigint, started_at timestamp_ntz, "
    f"{LISTING_KEY_SCHEMA}, {string_columns_ddl(RECORD_FIELDS)}"
)
_INDEX_SCHEMA = (
    "run_id string, stamp string, records bigint, batch string, files array<string>"
)
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json(rows: DataFrame, folder: str) -> None:
    """Write UTF-8 JSON Lines, preserving null fields and microsecond precision."""
    rows.write.option("timestampNTZFormat", _TIME_FORMAT).json(
        folder, encoding="UTF-8", ignoreNullFields=False
    )


class SnapshotStore:
    """Stores one snapshot per run, timestamped with the start of the run's first search."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._records = f"{folder}/records"
        self._index = Table(
            spark,
            f"{folder}/index",
            _INDEX_SCHEMA,
            key=["run_id"],
            cluster_by=["run_id"],
        )

    def exists(self) -> bool:
        """Return whether any snapshot has been written."""
        return self._index.exists()

    def index(self) -> DataFrame:
        """Return one row per committed snapshot, including empty ones: `run_id`, `stamp`, `records` and its files."""
        return self._index.read()

    def write(self, jobs: DataFrame, searches: DataFrame) -> None:
        """Overwrite the snapshots of the runs in `searches` with the enriched `jobs`. Other runs are unchanged."""
        self._commit(jobs, _get_snapshot_stamps(searches))

    def extend(self, jobs: DataFrame, searches: DataFrame) -> None:
        """Like `write`, but preserve each run's records from its other searches, which may be earlier."""
        if not self.exists():
            self.write(jobs, searches)
            return
        entries = self._index.read(make_key_filter(searches, "run_id"))
        retained = (
            self.read_entries(entries)
            .drop("stamp", "batch")
            .join(searches, "search_id", "left_anti")
        )
        timestamps = _get_snapshot_stamps(searches).unionByName(
            entries.select("run_id", "stamp")
        )
        self._commit(jobs.select(retained.columns).unionByName(retained), timestamps)

    def read(self) -> DataFrame:
        """Return the records of all snapshots. Only one batch ID per write is collected to the driver."""
        index = self.index()
        records = self._files(
            [
                f"batch={batch_id}"
                for (batch_id,) in index.select("batch").distinct().collect()
            ]
        )
        return adaptive_skew_join(
            records, index, ["run_id", "batch"], "left_semi"
        ).drop("batch")

    def read_entries(self, entries: DataFrame) -> DataFrame:
        """Return the records for the given index entries."""
        return adaptive_skew_join(
            self.read_files_of(entries), entries, ["run_id", "batch"], "left_semi"
        )

    def read_files_of(self, entries: DataFrame) -> DataFrame:
        """Read all records in the files of the index `entries`. Callers must filter on their `run_id` and `batch`.

        Only file names are collected to the driver, which lists them for any scan anyway.
        """
        batch_files = entries.select("batch", explode("files")).distinct().collect()
        return self._files(
            [f"batch={batch_id}/{name}" for batch_id, name in batch_files]
        )

    def read_run(self, run_id: str, timestamp: str | None = None) -> DataFrame:
        """Return one run's records in listing order. Raises LookupError if it has no matching committed snapshot."""
        entry = self.index().where(col("run_id") == run_id).first()
        if entry is None or timestamp not in (None, entry.stamp):
            raise LookupError(
                f"No snapshot of run {run_id!r}"
                + (f" with stamp {timestamp}" if timestamp else "")
            )
        records = self._files([f"batch={entry.batch}/{name}" for name in entry.files])
        return (
            records.where(col("run_id") == run_id).drop("batch").orderBy(*LISTING_ORDER)
        )

    def _commit(self, jobs: DataFrame, timestamps: DataFrame) -> None:
        batch_id = uuid4().hex
        runs = timestamps.groupBy("run_id").agg(F.min("stamp").alias("stamp"))
        # This join's shuffle also co-locates each run's records, so they span few files.
        timestamped_jobs = adaptive_skew_join(
            jobs, runs.hint("shuffle_hash"), ["run_id"]
        )
        records = timestamped_jobs.select(
            "run_id", "stamp", "sheet_id", *LISTING_ORDER, *RECORD_FIELDS
        )
        sorted_records = records.sortWithinPartitions("run_id", *LISTING_ORDER)
        write_json(sorted_records, f"{self._records}/batch={batch_id}")

        by_run = (
            self._files([f"batch={batch_id}"])
            .select("run_id", "_metadata.file_name")
            .groupBy("run_id")
        )
        run_stats = by_run.agg(
            count("*").alias("records"),
            sort_array(collect_set("file_name")).alias("files"),
        )
        entries = runs.join(run_stats, "run_id", "left").fillna({"records": 0})
        self._index.add(
            entries.withColumns(
                {"batch": lit(batch_id), "files": coalesce("files", array())}
            )
        )

    def _files(self, paths: list[str]) -> DataFrame:
        reader = self._spark.read.schema(f"{_RECORD_SCHEMA}, batch string").option(
            "basePath", self._records
        )
        return reader.json(
            [f"{self._records}/{path}" for path in paths], mode="FAILFAST"
        )


def _get_snapshot_stamps(searches: DataFrame) -> DataFrame:
    return searches.select(
        "run_id", format_snapshot_timestamp("started_at").alias("stamp")
    )
