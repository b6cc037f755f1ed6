"""Reports on past runs, built from their snapshots, sheets and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    struct,
    when,
)

from jobledger.functions.dates import (
    to_utc_date,
    local_to_utc,
    parse_log_local_time,
    seconds_between,
)
from jobledger.operators.ordering import OrderedGroups
from jobledger.operators.skew import adaptive_skew_join
from jobledger.sources.schemas import RECORD_KEY
from jobledger.sources.scratch import materialize

_RUN_KEY = ["sheet_id", "run_id"]


def reconcile_tracker(saved_jobs: DataFrame, tracker: DataFrame) -> DataFrame:
    """Reconcile saved records with uploaded rows by URL, returning counts and a status per sheet and run."""
    saved = col("saved")
    uploaded = col("uploaded")
    records = (
        saved_jobs.select(*_RUN_KEY, "url", "pos")
        .distinct()
        .select(*_RUN_KEY, "url", lit(True).alias("is_record"))
    )
    tracker_rows = tracker.where(col("run_id").isNotNull()).select(
        *_RUN_KEY, "url", lit(False).alias("is_record")
    )
    per_url = (
        records.unionByName(tracker_rows)
        .groupBy(*_RUN_KEY, "url")
        .agg(
            count_if("is_record").alias("saved"),
            count_if(~col("is_record")).alias("uploaded"),
        )
    )
    per_run = per_url.groupBy(*_RUN_KEY).agg(
        F.sum(saved).alias("saved"),
        F.sum(uploaded).alias("uploaded"),
        F.sum(greatest(saved - uploaded, lit(0))).alias("missing"),
        F.sum(greatest(uploaded - saved, lit(0))).alias("extra"),
    )
    status = (
        when(uploaded == 0, "not_uploaded")
        .when(saved == 0, "no_snapshot")
        .when(col("missing") + col("extra") == 0, "complete")
        .otherwise("differs")
    )
    return per_run.withColumn("status", status)


def run_changes(saved_jobs: DataFrame) -> DataFrame:
    """For each sheet and run, count the jobs retained, added and dropped since the sheet's previous run."""
    run_jobs = saved_jobs.select(*_RUN_KEY, "job_id").distinct()
    run_sizes = saved_jobs.groupBy(*_RUN_KEY).agg(
        F.min("saved_at").alias("saved_at"), count_distinct("job_id").alias("jobs")
    )
    runs = materialize(
        OrderedGroups.of(run_sizes, ["sheet_id"], ["saved_at", "run_id"])
        .scan(
            totals={"run_no": lit(1)},
            previous={"previous_run_id": col("run_id"), "jobs_before": col("jobs")},
        )
        .rows
    )
    occurrences = adaptive_skew_join(
        run_jobs, runs.select(*_RUN_KEY, "run_no"), _RUN_KEY
    ).drop("run_id")
    previous_occurrences = occurrences.withColumn("run_no", col("run_no") + 1)
    retained = occurrences.join(previous_occurrences, occurrences.columns, "left_semi")
    first_occurrences = occurrences.groupBy("sheet_id", "job_id").agg(
        F.min("run_no").alias("run_no")
    )
    counts = (
        retained.withColumn("stayed", lit(True))
        .unionByName(first_occurrences.withColumn("stayed", lit(False)))
        .groupBy("sheet_id", "run_no")
        .agg(
            count_if("stayed").alias("stayed"),
            count_if(~col("stayed")).alias("first_time"),
        )
    )
    run_stats = runs.join(counts, ["sheet_id", "run_no"], "left").fillna(
        0, ["stayed", "first_time", "jobs_before"]
    )
    return run_stats.select(
        *_RUN_KEY,
        "saved_at",
        "previous_run_id",
        "jobs",
        "stayed",
        (col("jobs") - col("stayed")).alias("added"),
        (col("jobs_before") - col("stayed")).alias("dropped"),
        "first_time",
    )


def unreadable_log_lines(run_log: DataFrame) -> DataFrame:
    """Return the log lines that have no parseable run start time."""
    return run_log.where(parse_log_local_time("log_line").isNull())


def run_log_outcomes(
    run_log: DataFrame, saved_jobs: DataFrame, max_run_hours: int = 2
) -> DataFrame:
    """For each logged run start, return the days missed before it, the records saved and the run duration.

    Starts and snapshots are merged into one timeline per sheet. Each snapshot is attributed to the
    preceding start, and missed days are computed from the gap between consecutive starts.
    """
    local_time = parse_log_local_time("log_line")
    event_at = col("at")
    prev_start = col("previous_start")
    starts = run_log.select(
        "sheet_id",
        local_to_utc(local_time).alias("at"),
        to_utc_date(local_time).alias("local_day"),
    )
    snapshots = saved_jobs.groupBy("sheet_id", col("saved_at").alias("at")).agg(
        count_distinct(*RECORD_KEY).alias("records")
    )
    events = (
        starts.where(event_at.isNotNull())
        .distinct()
        .unionByName(snapshots, allowMissingColumns=True)
    )

    # Start events have null `records`, so they sort before snapshots with the same timestamp.
    is_start = col("records").isNull()
    timeline = OrderedGroups.of(events, ["sheet_id"], ["at", "records"])
    timeline = timeline.scan(
        previous={"previous_start": when(is_start, struct("at", "local_day"))}
    ).rows
    elapsed = when(~is_start, seconds_between(prev_start["at"], event_at))
    days_apart = datediff("local_day", prev_start["local_day"])
    return (
        timeline.where(is_start | (elapsed <= max_run_hours * 3600))
        .groupBy(
            "sheet_id",
            when(is_start, event_at).otherwise(prev_start["at"]).alias("started_at"),
        )
        .agg(
            F.max("local_day").alias("local_day"),
            F.max(when(days_apart == 0, 0).otherwise(days_apart - 1)).alias(
                "missed_days"
            ),
            coalesce(F.sum("records"), lit(0)).alias("jobs_saved"),
            F.max(elapsed).cast("bigint").alias("seconds_taken"),
        )
    )
