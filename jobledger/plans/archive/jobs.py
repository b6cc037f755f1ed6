"""Batch jobs that write and import snapshots and maintain the job catalog and history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import enrichment
from jobledger.operators.crawl import Crawl
from jobledger.operators.pruning import make_key_filter
from jobledger.settings import DEFAULTS, SITE, SearchDefaults, SiteProfile
from jobledger.sources.inputs import read_input
from jobledger.sources.schemas import LISTING_KEY, RECORD_FIELDS
from jobledger.sources.scratch import resolve_output_folder
from jobledger.sources.tables import publish
from jobledger.stores.catalog import JobCatalog
from jobledger.stores.history import JobHistory
from jobledger.stores.saved_jobs import SavedJobs, read_saved_search_ids
from jobledger.stores.snapshot_import import SnapshotImport, read_snapshot_folder
from jobledger.stores.snapshots import SnapshotStore


def write_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Save each run's enriched jobs as a timestamped JSON snapshot under `snapshots`.

    Returns the contents of the snapshot store after the write.
    """
    crawl = Crawl.read(spark, data_dir, site, defaults)
    extractor = enrichment.make_replay_extractor(
        read_input(spark, data_dir, "model_replies")
    )
    store = SnapshotStore(spark, f"{resolve_output_folder(spark, out_dir)}/snapshots")
    store.write(enrichment.enrich_jobs(crawl.jobs, extractor), crawl.searches)
    return store.read().select(*LISTING_KEY, "run_id", "stamp", *RECORD_FIELDS)


def load_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    json_dir: str | None = None,
    sheet_id: int | None = None,
) -> DataFrame:
    """Import legacy JSON snapshot files into `snapshot_records`, quarantining malformed files in full.

    Reads the files under `json_dir`, which belong to `sheet_id`. If `json_dir` is not given, reads the
    `snapshot_files` table instead.
    """
    if json_dir:
        files = read_snapshot_folder(spark, json_dir, sheet_id)
    else:
        files = read_input(spark, data_dir, "snapshot_files")
    snapshot_import = SnapshotImport(spark, resolve_output_folder(spark, out_dir))
    snapshot_import.load(files)
    return snapshot_import.read()


def update_saved_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    undated: date | None = None,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Load new snapshots and imported files into the stored `saved_jobs` table used by reports.

    Reads the output of the daily job and `load_snapshots` under `out_dir`. If either is missing, it is
    first built from the input tables. Files with no timestamp in their name use `undated` as the save
    date. Rejected records are written to `unplaced_records` with a reason.
    Returns all saved records.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    snapshots = SnapshotStore(spark, f"{out_dir}/snapshots")
    snapshot_import = SnapshotImport(spark, out_dir)
    if not snapshots.exists():
        write_snapshot(spark, data_dir, out_dir=out_dir, site=site, defaults=defaults)
    if not snapshot_import.records.exists():
        load_snapshots(spark, data_dir, out_dir=out_dir)
    saved_jobs = SavedJobs(out_dir, read_input(spark, data_dir, "saved_jobs"))
    saved_jobs.add_snapshots(snapshots)
    publish(
        saved_jobs.add_imported(snapshot_import, site, undated),
        f"{out_dir}/unplaced_records",
    )
    return saved_jobs.read()


def upsert_job_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Upsert newly scraped jobs into `job_catalog`, keeping one current row per job.

    The catalog is bootstrapped from `saved_jobs`. Each search is counted once, whether it comes from the
    initial load or a merge. `action` records what this call did to each row.
    """
    saved_jobs = read_input(spark, data_dir, "saved_jobs")
    catalog = JobCatalog(
        resolve_output_folder(spark, out_dir),
        saved_jobs,
        read_saved_search_ids(spark, data_dir),
    )
    pending_searches = catalog.unmerged(read_input(spark, data_dir, "searches"))
    captures = read_input(spark, data_dir, "captures").transform(
        make_key_filter(pending_searches, "run_id")
    )
    catalog.merge(
        Crawl(pending_searches, captures, site, defaults).jobs, pending_searches
    )
    return catalog.read()


def job_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build or incrementally update `job_history`, which holds each job's versions and validity periods."""
    history = JobHistory(spark, resolve_output_folder(spark, out_dir))
    history.add(read_input(spark, data_dir, "saved_jobs"))
    return history.read()
