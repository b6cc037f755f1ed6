"""The table of all saved job records, used by the reports and models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    row_number,
    size,
    struct,
    when,
)

from jobledger.functions.text import blank_to_null, is_filled
from jobledger.functions.urls import job_url
from jobledger.operators.ordering import OrderedGroups
from jobledger.operators.skew import adaptive_skew_join
from jobledger.settings import SITE, SiteProfile
from jobledger.sources.inputs import MAINTAINED_TABLE_KEYS
from jobledger.sources.schemas import INPUT_SCHEMAS, LISTING_KEY, LISTING_ORDER
from jobledger.sources.tables import Table
from jobledger.stores.snapshot_import import SnapshotImport
from jobledger.stores.snapshots import SnapshotStore

# `batch` identifies the snapshot write that a record came from, and `listing` its position in the crawl.
_LINEAGE_COLUMN_TYPES = {
    "batch": "string",
    "listing": "struct<search_id:bigint,page:int,pos:int>",
}


def _open_saved_jobs_table(spark: SparkSession, folder: str) -> Table:
    schema = ", ".join(
        [INPUT_SCHEMAS["saved_jobs"], *map(" ".join, _LINEAGE_COLUMN_TYPES.items())]
    )
    return Table(
        spark, f"{folder}/saved_jobs", schema, MAINTAINED_TABLE_KEYS["saved_jobs"]
    )


def _with_null_lineage(records: DataFrame) -> DataFrame:
    return records.withColumns(dict.fromkeys(_LINEAGE_COLUMN_TYPES, lit(None)))


def read_saved_search_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `search_id` of each search whose jobs have been ingested into `saved_jobs` in `folder`."""
    return (
        _open_saved_jobs_table(spark, folder)
        .read()
        .select("listing.search_id")
        .dropna()
        .distinct()
    )


class SavedJobs:
    """Manages the `saved_jobs` table in a folder, upserted by run. On first use, `initial` is imported."""

    def __init__(self, folder: str, initial: DataFrame):
        self._table = _open_saved_jobs_table(initial.sparkSession, folder)
        if not self._table.exists():
            self._table.replace(_with_null_lineage(initial), "import")

    def read(self) -> DataFrame:
        """Return all records, without the lineage columns."""
        return self._table.read_in_place().drop(*_LINEAGE_COLUMN_TYPES)

    def add_snapshots(self, snapshots: SnapshotStore) -> None:
        """Ingest the runs whose snapshot is new or has been extended.

        Records are immutable once stored. A run's `saved_at` is the start of its earliest search as of
        its first ingestion, and late-arriving listings are appended after the existing ones.
        """
        stored = self._table.read()
        loaded_batches = stored.select("run_id", "batch").distinct()
        new_entries = snapshots.index().join(
            loaded_batches, loaded_batches.columns, "left_anti"
        )
        batches = new_entries.select("run_id", "batch")
        existing = adaptive_skew_join(
            stored.where(isnotnull("listing")).drop("batch"), batches, ["run_id"]
        )
        records = snapshots.read_files_of(new_entries).withColumn(
            "listing", struct(*LISTING_KEY)
        )
        page_order = [name for name in LISTING_ORDER if name != "pos"]
        page_key = struct(*batches.columns, *page_order).alias("_page")

        # Compute position offsets per result page, so the records themselves are shuffled only once.
        current = adaptive_skew_join(records, batches, batches.columns, "left_semi")
        new_by_page = current.join(existing, "listing", "left_anti").groupBy(
            *batches.columns, *page_order
        )
        pages = OrderedGroups.of(
            new_by_page.agg(collect_list("pos").alias("new")), ["run_id"], page_order
        )
        stats = existing.groupBy("run_id").agg(
            F.max("pos").alias("last_pos"), F.min("saved_at").alias("saved_at")
        )
        runs = (
            pages.rows.groupBy("run_id")
            .agg(F.min("started_at").alias("first_start"))
            .join(stats, "run_id", "left")
        )
        offsets = adaptive_skew_join(
            pages.scan(totals={"counted": size("new")}).rows, runs, ["run_id"]
        ).select(
            page_key,
            "new",
            (coalesce("last_pos", lit(-1)) + col("counted") - size("new")).alias(
                "pos_before"
            ),
            coalesce("saved_at", "first_start").alias("saved_at"),
        )
        new_records = (
            records.select("*", page_key)
            .join(offsets, "_page")
            .where(array_contains("new", col("pos")))
        )
        rank_in_page = row_number().over(Window.partitionBy("_page").orderBy("pos"))
        appended = new_records.withColumn("pos", col("pos_before") + rank_in_page)
        self._table.add(existing.unionByName(appended.select(existing.columns)))

    def add_imported(
        self,
        imported: SnapshotImport,
        site: SiteProfile = SITE,
        undated: date | None = None,
    ) -> DataFrame:
        """Ingest imported files, using each path as `run_id`. `undated` is the default for a missing `saved_at`.

        Returns the rejected records with a `reason`: 'no_job_id', 'no_sheet' or 'no_time'.
        """
        saved_at = coalesce(
            "saved_at", lit(undated and undated.isoformat()).cast("timestamp_ntz")
        )
        derived_cols = {
            "run_id": col("file_path"),
            "url": coalesce(blank_to_null("url"), job_url("job_id", site)),
            "saved_at": saved_at,
            "reason": when(~is_filled("job_id"), "no_job_id")
            .when(isnull("sheet_id"), "no_sheet")
            .when(saved_at.isNull(), "no_time"),
        }
        records = (
            imported.records.read().where(col("pos") >= 0).withColumns(derived_cols)
        )
        existing_runs = self._table.read().select("run_id").distinct()
        valid_records = _with_null_lineage(records.where(isnull("reason")))
        self._table.add(
            adaptive_skew_join(valid_records, existing_runs, ["run_id"], "left_anti")
        )
        return records.join(self._table.read(), ["run_id", "pos"], "left_anti").drop(
            "run_id", "status"
        )
