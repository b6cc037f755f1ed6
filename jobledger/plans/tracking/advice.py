"""Application and skill recommendations for sheet owners."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.functions.dates import local_day
from jobledger.operators import identity, owner_reports, recommendation
from jobledger.operators.records import latest_records, get_jobs_with_skills
from jobledger.sources.inputs import read_input, read_inputs
from jobledger.sources.schemas import CELL_COLUMNS, ROW_KEY
from jobledger.sources.scratch import resolve_output_folder
from jobledger.stores.tracker import TrackerStore

# Compute ages against a fixed date instead of the system clock so that reruns are deterministic.
REPORT_DAY = date(2026, 3, 2)


def tracker_ad_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tracked ads have closed, based on each ad's latest fetch across all owners' runs."""
    return owner_reports.ad_status(*read_inputs(spark, data_dir, "tracker", "captures"))


def requirements_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tracked job's Requirements Gap: the required skills that the sheet owner lacks."""
    gaps = owner_reports.requirements_gap(
        *read_inputs(spark, data_dir, "tracker", "sheets")
    )
    return gaps.select(*ROW_KEY, "asked", "met", "fit", "requirements_gap")


def fill_tracker_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Populate the stored tracker's Requirements Gap and Age cells, which uploads leave blank.

    Age is the number of days from posting to `as_of`, which defaults to the local date of the latest
    search. It stays blank if that date is unavailable or precedes the posting date. Manually entered
    values are never overwritten. Writes only changed rows and returns the full tracker.
    """
    as_of = (
        as_of
        or read_input(spark, data_dir, "searches")
        .agg(F.max(local_day("started_at")))
        .first()[0]
    )
    store = TrackerStore(spark, data_dir, resolve_output_folder(spark, out_dir))
    store.update(
        owner_reports.refresh_stale_cells(
            store.read(), read_input(spark, data_dir, "sheets"), as_of
        )
    )
    return store.read().select(*ROW_KEY, "run_id", *CELL_COLUMNS)


def repost_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tracked jobs that are reposts of a vacancy the owner has already applied to."""
    tracker, saved_jobs = read_inputs(spark, data_dir, "tracker", "saved_jobs")
    jobs = identity.repost_groups(saved_jobs).join(
        latest_records(saved_jobs, "url"), "job_id"
    )
    return owner_reports.repost_warnings(
        tracker, jobs.groupBy("url").agg(F.min("group_id").alias("group_id"))
    )


def tracker_shortlist(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DAY,
    max_age_days: int = 30,
    size: int = 10,
) -> DataFrame:
    """Return each owner's best-matching jobs that are recent relative to `as_of` and not checked off."""
    return owner_reports.build_shortlist(
        *read_inputs(spark, data_dir, "tracker", "sheets"), as_of, max_age_days, size
    )


def application_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sheet: tracked, checked-off and sent counts, and the most common channel and CV."""
    return owner_reports.application_summary(read_input(spark, data_dir, "tracker"))


def learning_plan(spark: SparkSession, data_dir: str, *, steps: int = 5) -> DataFrame:
    """Recommend skills for each owner to learn, ordered to qualify them for the most tracked jobs."""
    return owner_reports.build_learning_plan(
        *read_inputs(spark, data_dir, "tracker", "sheets"), steps
    )


def match_jobs_to_sheets(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """Recommend jobs from all runs that match an owner's skills and are not yet in their sheet."""
    saved_jobs, sheets, tracker = read_inputs(
        spark, data_dir, "saved_jobs", "sheets", "tracker"
    )
    return recommendation.match_jobs_to_sheets(
        get_jobs_with_skills(saved_jobs, "url"), sheets, tracker, size
    )
