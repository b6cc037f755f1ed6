"""Jobs that populate, merge, compact and export tracker sheets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from jobledger.concurrency import run_concurrently
from jobledger.operators import enrichment, tracker
from jobledger.operators.crawl import Crawl
from jobledger.settings import DEFAULTS, SITE, SearchDefaults, SiteProfile
from jobledger.sources.inputs import read_input, read_inputs
from jobledger.sources.schemas import (
    CELL_COLUMNS,
    LISTING_KEY,
    LISTING_ORDER,
    RECORD_ORDER,
    ROW_KEY,
)
from jobledger.sources.scratch import materialize, resolve_output_folder
from jobledger.sources.tables import VersionedFolder, publish
from jobledger.stores import tracker_csv
from jobledger.stores.outbox import SheetOutbox
from jobledger.stores.tracker import TrackerStore


def _load_enriched_jobs(
    spark: SparkSession, data_dir: str, site: SiteProfile, defaults: SearchDefaults
) -> DataFrame:
    extractor = enrichment.make_replay_extractor(
        read_input(spark, data_dir, "model_replies")
    )
    return enrichment.enrich_jobs(
        Crawl.read(spark, data_dir, site, defaults).jobs, extractor
    )


def tracker_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    mapping: Mapping[str, Column] | None = None,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Format each scraped job as text cells in the column order configured by the sheet's owner.

    `mapping` maps each header to a column expression and defaults to `operators.tracker.standard_mapping`.
    """
    jobs = _load_enriched_jobs(spark, data_dir, site, defaults)
    sheets = read_input(spark, data_dir, "sheets")
    formatted = tracker.apply_owner_layout(
        jobs, sheets, tracker.standard_mapping(site) if mapping is None else mapping
    )
    return formatted.select(*LISTING_KEY, "sheet_id", "cells")


def next_free_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start row of each sheet's next upload and the number of occupied rows it could overwrite."""
    return tracker.summarize_upload_positions(
        *read_inputs(spark, data_dir, "sheets", "tracker")
    )


def assign_row_numbers(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Dry-run an upload and return the sheet row number that each scraped job would be assigned."""
    sheets, existing_rows = read_inputs(spark, data_dir, "sheets", "tracker")
    jobs = tracker.filter_known_sheets(
        Crawl.read(spark, data_dir, site, defaults).jobs, sheets
    )
    next_rows = tracker.find_next_free_row(existing_rows, tracker.has_company())
    keys = materialize(jobs.select(*LISTING_ORDER, "sheet_id"))
    numbered = tracker.assign_row_numbers(keys, next_rows, LISTING_ORDER)
    return numbered.select(*LISTING_KEY, *ROW_KEY)


def append_tracker(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: SiteProfile = SITE,
) -> DataFrame:
    """Append saved runs that have not been uploaded to their sheet, and return the full tracker.

    `appended` flags the rows added by this call. Maintains `tracker` and `replaced_rows`, and writes runs
    that reference unknown sheets to `failed_uploads`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    saved_jobs, sheets = read_inputs(spark, data_dir, "saved_jobs", "sheets")
    store = TrackerStore(spark, data_dir, out_dir)
    formatted = tracker.build_tracker_rows(
        saved_jobs, sheets, site, order=("saved_at", "pos")
    )
    deduplicated = formatted.dropDuplicates(["sheet_id", *RECORD_ORDER])
    store.upload(store.plan_upload(deduplicated, RECORD_ORDER, scraped=False))

    runs = saved_jobs.groupBy("sheet_id", "run_id").agg(
        count_distinct("pos").alias("records")
    )
    publish(tracker.failed_uploads(runs, sheets), f"{out_dir}/failed_uploads")
    appended = (col("action") == tracker.APPENDED).alias("appended")
    return store.read_changes().select(*ROW_KEY, "run_id", appended, *CELL_COLUMNS)


def upsert_tracker(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Upsert jobs into their sheets: update existing jobs, preserve owners' edits and append new jobs.

    Merges into the stored `tracker` and returns the full table, with the `action` this call applied to each row.
    """
    store = TrackerStore(spark, data_dir, resolve_output_folder(spark, out_dir))
    sheets = read_input(spark, data_dir, "sheets")
    store.merge(
        tracker.build_tracker_rows(
            _load_enriched_jobs(spark, data_dir, site, defaults), sheets, site
        )
    )
    return store.read_changes().select(*ROW_KEY, "run_id", "action", *CELL_COLUMNS)


def sync_tracker(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Sync owners' checkbox changes, edits, inserts and deletes from live sheet snapshots into the tracker.

    Rows uploaded after a snapshot move below its rows, and deleted rows are archived in `replaced_rows`. Returns
    the full stored `tracker`, with each row's `old_row_no` and the `action` this call applied to it.
    """
    store = TrackerStore(spark, data_dir, resolve_output_folder(spark, out_dir))
    store.sync(*read_inputs(spark, data_dir, "sheet_reads", "saved_jobs"))
    return store.read_changes().select(
        *ROW_KEY, "run_id", "action", "old_row_no", *CELL_COLUMNS
    )


def publish_sheet_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Sync owners' edits, merge new jobs and queue incremental range writes for the live sheets.

    Maintains the merged `tracker` and `sheet_writes`, which a sender reads through `SheetOutbox`. Returns the
    writes stored by this call: one row per sheet row in each `cell_range`, with the `cells` to write.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    store = TrackerStore(spark, data_dir, out_dir)
    sheets = read_input(spark, data_dir, "sheets")
    incoming, _ = run_concurrently(
        spark,
        lambda: materialize(
            tracker.build_tracker_rows(
                _load_enriched_jobs(spark, data_dir, site, defaults), sheets, site
            )
        ),
        lambda: store.sync(*read_inputs(spark, data_dir, "sheet_reads", "saved_jobs")),
    )
    return (
        SheetOutbox(spark, out_dir)
        .merge_and_store(store, incoming)
        .select(*ROW_KEY, "cell_range", "cells")
    )


def dedupe_tracker(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate each sheet's jobs into `compacted_tracker`, preserving checked boxes and the latest edits."""
    compacted = tracker.compact_sheets(read_input(spark, data_dir, "tracker"))
    return publish(
        compacted, f"{resolve_output_folder(spark, out_dir)}/compacted_tracker"
    )


def export_tracker_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    lines_per_file: int = tracker_csv.LINES_PER_FILE,
) -> DataFrame:
    """Export the sheets as CSV, escaping scraped text to prevent formula injection.

    Writes a new version of `tracker_csv` and returns the contents of its files.
    """
    rows = read_input(spark, data_dir, "tracker")
    exports = VersionedFolder(
        spark, f"{resolve_output_folder(spark, out_dir)}/tracker_csv"
    )
    folder = exports.commit(
        lambda target: tracker_csv.write_sheets(rows, target, lines_per_file)
    )
    return tracker_csv.read_sheets(spark, folder, lines_per_file)
