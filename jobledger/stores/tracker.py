"""Tracker storage: all sheets in one table, updated atomically by uploads and merges."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from jobledger.concurrency import run_concurrently
from jobledger.operators import sheet_reads, tracker
from jobledger.operators.pruning import Transform, make_key_filter
from jobledger.operators.skew import adaptive_skew_join
from jobledger.sources import files
from jobledger.sources.inputs import read_input
from jobledger.sources.schemas import (
    CELL_COLUMNS,
    INPUT_SCHEMAS,
    LISTING_KEY_SCHEMA,
    ROW_KEY,
)
from jobledger.sources.scratch import materialize
from jobledger.sources.tables import Table, VersionName
from jobledger.stores.upload_index import UploadIndex

# Each stored row records the action that last wrote it and, if this pipeline scraped it, its source listing and
# whether that was `recovered`. `unseen` is true from upload until the row appears in a sheet read, `computed` holds
# derived cell values not entered by the owner, and `changed_cells` is a bitmask of the cells its last merge changed.
STORED_ROW_SCHEMA = (
    f"{INPUT_SCHEMAS['tracker']}, action string, old_row_no bigint, {LISTING_KEY_SCHEMA}, recovered boolean, "
    "unseen boolean, read_at timestamp_ntz, computed struct<requirements_gap:string,age:string>, changed_cells int"
)


class Upload(NamedTuple):
    """An upload plan: new rows with assigned row numbers, and the existing rows they would overwrite."""

    rows: DataFrame
    in_the_way: DataFrame


class TrackerStore:
    """Manages the `tracker`, `replaced_rows`, `tracker_imports` and `tracker_uploads` tables in `out_dir`.

    On first use, the `tracker` input in `data_dir` is imported. After that, any sheet that changed there
    is reconciled like a live sheet read, so owners' edits are applied before any upload.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str):
        self._spark = spark
        self._rows = Table(
            spark,
            f"{out_dir}/tracker",
            STORED_ROW_SCHEMA,
            key=ROW_KEY,
            cluster_by=ROW_KEY,
        )
        self._index = UploadIndex(spark, f"{out_dir}/tracker_uploads")
        self._replaced = Table(
            spark, f"{out_dir}/replaced_rows", STORED_ROW_SCHEMA, cluster_by=ROW_KEY
        )
        self._imports = Table(
            spark,
            f"{out_dir}/tracker_imports",
            "sheet_id bigint, fingerprint bigint",
            ["sheet_id"],
        )
        self._last_write: str | None = None
        input_rows = read_input(spark, data_dir, "tracker")
        if not self._rows.exists():
            rows = self._stored(input_rows, action=tracker.KEPT)
            commit_id = uuid4().hex
            run_concurrently(
                spark,
                lambda: self._rows.replace(rows, f"import{commit_id}"),
                lambda: self._index.rebuild(rows, commit_id),
                lambda: self._imports.add(_compute_sheet_fingerprints(input_rows)),
            )
        elif files.uri(spark, data_dir) != files.uri(spark, out_dir):
            self._import_changes(input_rows)

    def read(self) -> DataFrame:
        """Return all rows of all sheets."""
        return self._rows.read()

    def read_changes(self) -> DataFrame:
        """Like `read`, but `action` and `old_row_no` reflect only the last write made through this instance."""
        is_changed = col("version").eqNullSafe(self._last_write)
        change_cols = {
            "action": when(is_changed, col("action")).otherwise(tracker.KEPT),
            "old_row_no": when(is_changed, col("old_row_no")).otherwise(col("row_no")),
        }
        return self._rows.read_with_version().withColumns(change_cols).drop("version")

    def replaced_rows(self) -> DataFrame:
        """Return the rows overwritten by uploads and, with action 'removed', those deleted by owners."""
        return self._replaced.read().distinct()

    def plan_upload(
        self, rows: DataFrame, order_by: Sequence[str], *, scraped: bool = True
    ) -> Upload:
        """Number new rows (`sheet_id`, `run_id` and the cells) using the upload index, without writing them.

        Rows are sorted by `order_by` and placed after each sheet's last row with a company; `scraped` rows
        also go after all rows scraped by this pipeline. Previously uploaded listings (or runs, for non-scraped
        rows) are skipped, so an interrupted upload is safe to retry. Only sheets with potential row number
        conflicts are scanned.
        """
        self._repair_index()
        sheet_filter = make_key_filter(rows, "sheet_id")
        pending = self._index.not_uploaded(rows, sheet_filter, by_listing=scraped)
        row_bounds = self._index.ends(sheet_filter, below_scraped=scraped)
        numbered, conflict_filter = run_concurrently(
            self._spark,
            lambda: materialize(
                tracker.assign_row_numbers(
                    pending, row_bounds.drop("last_row"), order_by
                )
            ),
            lambda: make_key_filter(
                row_bounds.where(col("last_row") >= col("next_row")), "sheet_id"
            ),
        )
        return Upload(
            numbered,
            self._rows.read(conflict_filter).join(numbered, list(ROW_KEY), "left_semi"),
        )

    def upload(self, plan: Upload) -> None:
        """Archive the conflicting rows, then write the planned rows atomically."""
        if plan.rows.isEmpty():
            return
        self._repair_index()
        rows = self._stored(plan.rows, action=tracker.APPENDED, unseen=True)
        commit_id = uuid4().hex

        def archive_and_write() -> None:
            self._replaced.add(plan.in_the_way)
            self._write(rows, f"upload{commit_id}")

        run_concurrently(
            self._spark, archive_and_write, lambda: self._index.add(rows, commit_id)
        )

    def merge(self, rows: DataFrame, label: str = "merge") -> None:
        """Upsert jobs by URL in one commit, updating those already in a sheet and appending the rest."""
        merged = tracker.upsert_by_url(
            self.read(), materialize(tracker.deduplicate_by_url(rows))
        )
        self._write(
            merged.withColumn(
                "unseen", col("unseen") | (col("action") == tracker.INSERTED)
            ),
            label,
        )

    def writes_after(self, version: int, label: str) -> list[tuple[int, DataFrame]]:
        """Return the version number and rows of each commit with `label` after `version`, oldest first."""
        newer = takewhile(
            lambda name: int(name.number) > version,
            map(VersionName.of, self._rows.newest_first()),
        )
        matching = [name for name in newer if name.label == label]
        return [
            (int(name.number), self._rows.read_versions([".".join(name)]))
            for name in reversed(matching)
        ]

    def update(self, rows: DataFrame) -> None:
        """Write back modified rows obtained from `read`, in one commit."""
        self._write(self._stored(rows, action=tracker.UPDATED), "update")

    def sync(self, reads: DataFrame, saved_jobs: DataFrame) -> None:
        """Apply each sheet's latest read in one commit, unless it or a newer one has already been applied.

        Rows from runs saved after the read are preserved. So are uploaded rows not yet seen in any read,
        but only while `saved_jobs` cannot determine whether they predate the read.
        """
        processed_rows = self.read().unionByName(self._replaced.read())
        new_reads = materialize(
            sheet_reads.get_unprocessed_reads(reads, processed_rows)
        )
        if new_reads.isEmpty():
            return
        read_times = new_reads.select(
            "sheet_id", col("read_at").alias("now")
        ).distinct()
        runs = saved_jobs.groupBy("run_id").agg(F.max("saved_at").alias("saved_at"))
        stored = adaptive_skew_join(
            adaptive_skew_join(self.read(), read_times, ["sheet_id"]),
            runs,
            ["run_id"],
            "left",
        )
        stored = stored.withColumn(
            "unseen", col("unseen") & ~(col("saved_at") <= col("now")).eqNullSafe(True)
        )
        rows, old_rows = self._reconcile(
            stored, new_reads, (col("saved_at") > col("now")).eqNullSafe(True)
        )
        synced = adaptive_skew_join(
            rows.drop("now"), read_times, ["sheet_id"]
        ).withColumn("read_at", col("now"))
        self._write(synced, "sync", deleting=old_rows)

    def _repair_index(self) -> None:
        """Reindex the sheets changed since the index was written, or all sheets if the changes are unknown."""
        latest = self._rows.newest()
        if self._index.describes(latest):
            return
        commit_id = VersionName.of(latest).attempt
        changed_keys = self._rows.keys_changed_after(self._index.describes)
        if changed_keys is None:
            self._index.rebuild(self._ever_uploaded(lambda df: df), commit_id)
        else:
            sheet_filter = make_key_filter(changed_keys, "sheet_id")
            self._index.refresh(
                self._ever_uploaded(sheet_filter), sheet_filter, commit_id
            )

    def _ever_uploaded(self, sheet_filter: Transform) -> DataFrame:
        archived = self._replaced.read(sheet_filter).withColumn("row_no", lit(None))
        return self._rows.read(sheet_filter).unionByName(archived)

    def _import_changes(self, input_rows: DataFrame) -> None:
        changed_sheets = materialize(
            _compute_sheet_fingerprints(input_rows).exceptAll(self._imports.read())
        )
        if not changed_sheets.isEmpty():
            sheet_filter = make_key_filter(changed_sheets, "sheet_id")
            rows, old_rows = self._reconcile(
                self._rows.read(sheet_filter), sheet_filter(input_rows), lit(False)
            )
            runs = input_rows.select(*ROW_KEY, col("run_id").alias("given_run_id"))
            rows = rows.join(runs, list(ROW_KEY), "left").withColumn(
                "run_id", coalesce("given_run_id", "run_id")
            )
            self._rows.add(rows, "import", deleting=old_rows)
            self._imports.add(changed_sheets)

    def _reconcile(
        self, stored: DataFrame, reads: DataFrame, is_later: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Archive the deleted rows, and return the reconciled and the previous rows of these sheets."""
        stored = materialize(stored)
        result = sheet_reads.reconcile(
            stored,
            reads,
            is_later=is_later,
            may_be_later=col("unseen").eqNullSafe(True),
        )
        self._replaced.add(result.removed)
        return (
            result.shows.withColumn("unseen", lit(False)).unionByName(result.kept),
            stored,
        )

    def _write(
        self, rows: DataFrame, label: str, deleting: DataFrame | None = None
    ) -> None:
        self._rows.add(rows, label, deleting=deleting)
        self._last_write = self._rows.newest()

    def _stored(self, rows: DataFrame, **overrides: object) -> DataFrame:
        missing_cols = dict.fromkeys(
            name for name in self._rows.schema.names if name not in rows.columns
        )
        return rows.withColumns(
            {name: lit(value) for name, value in (missing_cols | overrides).items()}
        )


def is_merged_job() -> Column:
    """Return whether a stored row came from a listing and detail page that this pipeline scraped in the same run."""
    return isnotnull("search_id") & isnull("recovered")


def _compute_sheet_fingerprints(rows: DataFrame) -> DataFrame:
    row_hash = xxhash64(to_json(struct("row_no", *CELL_COLUMNS)))
    return rows.groupBy("sheet_id").agg(bit_xor(row_hash).alias("fingerprint"))
