"""Reports on past runs: outcomes, changes between runs and reconciliation with tracker sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import run_reports
from jobledger.sources.inputs import read_input, read_inputs
from jobledger.sources.scratch import resolve_output_folder
from jobledger.sources.tables import publish


def reconcile_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile snapshots with sheets, to find failed uploads and rows that were overwritten or cleared."""
    return run_reports.reconcile_tracker(
        *read_inputs(spark, data_dir, "saved_jobs", "tracker")
    )


def run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the sheet's previous run, to find added, retained and removed jobs."""
    return run_reports.run_changes(read_input(spark, data_dir, "saved_jobs"))


def run_log_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    max_run_hours: int = 2,
) -> DataFrame:
    """Match the run logs to snapshots, to find missed days and runs that saved nothing.

    Writes the lines that cannot be parsed to `unreadable_log_lines`.
    """
    run_log, saved_jobs = read_inputs(spark, data_dir, "run_log", "saved_jobs")
    publish(
        run_reports.unreadable_log_lines(run_log),
        f"{resolve_output_folder(spark, out_dir)}/unreadable_log_lines",
    )
    return run_reports.run_log_outcomes(run_log, saved_jobs, max_run_hours)
