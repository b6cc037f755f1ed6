"""Analyze each run's fetch timeline: sessions, failure streaks, and detail fetch latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lag,
    struct,
    when,
)

from jobledger.functions.dates import epoch_seconds, seconds_between
from jobledger.operators.ordering import OrderedGroups, number_rows
from jobledger.operators.skew import adaptive_skew_join


def crawl_sessions(fetches: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize each run's distinct fetches (`url`, `captured_at`, `failed`) at gaps longer than `gap_minutes`.

    Fetches in the same `gap_minutes`-wide time bucket always share a session, so only a run's buckets
    are sorted, regardless of how many fetches they contain.
    """
    gap_seconds = gap_minutes * 60
    bucketed = fetches.withColumn(
        "slot", floor(epoch_seconds("captured_at") / gap_seconds)
    )
    first_at = F.min("captured_at").alias("first_at")
    last_at = F.max("captured_at").alias("last_at")
    buckets = bucketed.groupBy("run_id", "slot").agg(first_at, last_at)

    run_window = Window.partitionBy("run_id").orderBy("slot")
    is_new_session = (
        seconds_between(lag("last_at").over(run_window), "first_at") > gap_seconds
    )
    sessions = buckets.withColumn("paused", is_new_session).select(
        "run_id", "slot", count_if("paused").over(run_window).alias("session")
    )
    return (
        adaptive_skew_join(bucketed, sessions, ["run_id", "slot"])
        .groupBy("run_id", "session")
        .agg(
            first_at,
            last_at,
            count("*").alias("fetches"),
            count_distinct("url").alias("urls"),
            count_if("failed").alias("failed"),
        )
        .drop("session")
    )


def failure_streaks(fetches: DataFrame, min_failures: int) -> DataFrame:
    """Find each run's streaks of at least `min_failures` consecutive failed fetches, with their recovery time.

    `fetches` must be distinct and have `captured_at`, `url`, `tiebreak` and `failed`. Rows are grouped by the
    number of preceding successes, which is the same for a streak's failures and the success that ends it.
    """
    failed = col("failed")
    captured_at = col("captured_at")
    succeeded = (~failed).cast("int")
    timeline = OrderedGroups.of(fetches, ["run_id"], ["captured_at", "url", "tiebreak"])
    streaks = (
        timeline.scan(totals={"successes": succeeded})
        .rows.groupBy(
            "run_id", (col("successes") - succeeded).alias("successes_before")
        )
        .agg(
            F.min(when(failed, captured_at)).alias("first_at"),
            F.max(when(failed, captured_at)).alias("last_at"),
            count_if(failed).alias("failures"),
            F.max(when(~failed, captured_at)).alias("recovered_at"),
        )
        .where(col("failures") >= min_failures)
    )
    numbered = number_rows(streaks, ["run_id"], ["successes_before"], "streak_no")
    return numbered.select(
        "run_id",
        col("streak_no").cast("int"),
        "first_at",
        "last_at",
        "failures",
        "recovered_at",
    )


def join_next_detail_fetch(
    listing_events: DataFrame, detail_fetches: DataFrame, wait_minutes: int
) -> DataFrame:
    """As-of join each listing event to the job's next detail fetch in the run within `wait_minutes`, if any.

    Both inputs have one row per `run_id`, `job_id` and `captured_at`; `detail_fetches` also has `title`.
    They are unioned into one timeline per job, so each listing event matches at most one page.
    """
    job_key = ["run_id", "job_id"]
    pages = detail_fetches.select(
        *job_key, "captured_at", struct("captured_at", "title").alias("page")
    )
    events = listing_events.select(*job_key, "captured_at").unionByName(
        pages, allowMissingColumns=True
    )
    # Listing events have a null `page`, so they sort before a detail fetch with the same timestamp.
    timeline = OrderedGroups.of(events, job_key, ["captured_at", "page"]).scan(
        following={"next": col("page")}
    )
    matched_fetch = when(
        seconds_between("captured_at", "next.captured_at") <= wait_minutes * 60,
        col("next"),
    )
    return timeline.rows.where(col("page").isNull()).select(
        *job_key,
        col("captured_at").alias("listed_at"),
        matched_fetch["captured_at"].alias("detail_at"),
        matched_fetch["title"].alias("title"),
    )
