"""Streams over incoming captures whose results depend on fetch order within a run.

A late capture can merge two sessions or split a streak, and a run can be too large for one state
entry. Each micro-batch is therefore parsed once into an event log, and the affected runs are recomputed
from their events with regular distributed operators. The log does not store bodies: the few needed to
break a tie are re-read from the source files.
"""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, struct

from jobledger.functions.text import is_filled
from jobledger.operators import details, fetch_timeline, pages, state
from jobledger.operators.pruning import make_key_filter
from jobledger.operators.skew import adaptive_skew_join
from jobledger.settings import SITE, SiteProfile
from jobledger.sources.tables import VERSION, Table
from jobledger.streaming.base import SOURCE_FILE, FileStream, Sink, with_source_file

_LOGGED_IN = "logged_in"


class TimelineStream(FileStream):
    """Maintains a table whose rows for each `scope` key are computed from that key's events.

    Alongside its results, each key has one pointer row per batch that logged events for it. Only those
    batches are re-read, and the pointers supersede earlier results even when the new result is empty.
    """

    source = "captures"
    scope: ClassVar[tuple[str, ...]] = ("run_id",)
    event_schema: ClassVar[str]
    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, out_dir: str | None):
        super().__init__(spark, out_dir)
        log_schema = f"{self.event_schema}, {SOURCE_FILE} string"
        self.log = Table(
            spark, f"{self.out_dir}/{self.name}_events", log_schema, compact=False
        )
        self.table = Table(
            spark,
            f"{self.out_dir}/{self.name}",
            f"{self.schema}, {_LOGGED_IN} string",
            key=self.scope,
        )

    @abstractmethod
    def events(self, captures: DataFrame) -> DataFrame:
        """Extract the events to log from a batch of unwrapped captures."""

    @abstractmethod
    def summarise(self, events: DataFrame) -> DataFrame:
        """Compute the result rows from deduplicated `events`."""

    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        return {self.name: (with_source_file(stream_df), self._take_in)}

    def result(self) -> DataFrame:
        return self.table.read().where(col(_LOGGED_IN).isNull()).drop(_LOGGED_IN)

    def _take_in(self, captures: DataFrame) -> None:
        events = self.events(pages.with_body_digest(pages.unwrap_responses(captures)))
        new_events = self.log.add(
            events.select(self.log.schema.names).sortWithinPartitions("run_id")
        )
        affected_keys = new_events.select(*self.scope).distinct()
        run_filter = make_key_filter(new_events, "run_id")
        existing_pointers = (
            run_filter(self.table.read())
            .select(*self.scope, _LOGGED_IN)
            .where(isnotnull(_LOGGED_IN))
        )
        pointers = existing_pointers.join(
            affected_keys, list(self.scope), "left_semi"
        ).unionByName(affected_keys.withColumn(_LOGGED_IN, lit(self.log.newest())))
        log_versions = [
            row[0] for row in pointers.select(_LOGGED_IN).distinct().collect()
        ]
        logged_events = run_filter(self.log.read_versions(log_versions)).drop(VERSION)
        distinct_events = logged_events.groupBy(
            logged_events.drop(SOURCE_FILE).columns
        ).agg(F.min(SOURCE_FILE).alias(SOURCE_FILE))
        results = self.summarise(
            adaptive_skew_join(distinct_events, affected_keys, self.scope, "left_semi")
        )
        self.table.add(results.unionByName(pointers, allowMissingColumns=True))


class CrawlSessions(TimelineStream):
    """Sessionizes each run's fetches by inactivity gap."""

    name = "crawl_sessions"
    event_schema = f"{pages.CAPTURE_KEY_SCHEMA}, failed boolean"
    schema = "run_id string, first_at timestamp_ntz, last_at timestamp_ntz, fetches bigint, urls bigint, failed bigint"

    def __init__(self, spark: SparkSession, out_dir: str | None, gap_minutes: int = 5):
        super().__init__(spark, out_dir)
        self.gap_minutes = gap_minutes

    def events(self, captures: DataFrame) -> DataFrame:
        return captures.withColumn("failed", col("html").isNull())

    def summarise(self, events: DataFrame) -> DataFrame:
        return fetch_timeline.crawl_sessions(events, self.gap_minutes)


class FailureStreaks(TimelineStream):
    """Detects streaks of consecutive failed fetches in each run."""

    name = "failure_streaks"
    event_schema = f"{pages.CAPTURE_KEY_SCHEMA}, failed boolean"
    schema = (
        "run_id string, streak_no int, first_at timestamp_ntz, last_at timestamp_ntz, "
        "failures bigint, recovered_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, out_dir: str | None, min_failures: int = 3):
        super().__init__(spark, out_dir)
        self.min_failures = min_failures

    def events(self, captures: DataFrame) -> DataFrame:
        return captures.withColumn("failed", col("html").isNull())

    def summarise(self, events: DataFrame) -> DataFrame:
        fetches = pages.with_tiebreak(events, self.reread, "failed")
        return fetch_timeline.failure_streaks(fetches, self.min_failures)


class ListingDetails(TimelineStream):
    """Joins each job listing on a search page to the next fetch of its detail page."""

    name = "listing_details"
    scope = ("run_id", "job_id")
    event_schema = (
        f"{pages.CAPTURE_KEY_SCHEMA}, job_id string, is_detail boolean, title string"
    )
    schema = "run_id string, job_id string, listed_at timestamp_ntz, detail_at timestamp_ntz, title string"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None,
        wait_minutes: int = 30,
        site: SiteProfile = SITE,
    ):
        super().__init__(spark, out_dir)
        self.wait_minutes = wait_minutes
        self.site = site

    def events(self, captures: DataFrame) -> DataFrame:
        listings = state.with_page_status(captures, self.site).select(
            "run_id",
            "captured_at",
            explode(col("results")["id"]).alias("job_id"),
            lit(False).alias("is_detail"),
        )
        detail_fetches = (
            details.detail_fields(captures, self.site)
            .where("fetched")
            .withColumn("is_detail", lit(True))
        )
        detail_fetches = detail_fetches.select(
            *pages.CAPTURE_KEY, "job_id", "is_detail", "detail.title", SOURCE_FILE
        )
        return detail_fetches.unionByName(
            listings.where(is_filled("job_id")), allowMissingColumns=True
        )

    def summarise(self, events: DataFrame) -> DataFrame:
        event_key = [*self.scope, "captured_at"]
        detail_fetches = pages.with_tiebreak(
            events.where("is_detail"), self.reread, "title"
        )
        titles = detail_fetches.groupBy(*event_key).agg(
            F.max(struct("tiebreak", "title"))["title"].alias("title")
        )
        listings = events.where(~col("is_detail")).select(*event_key).distinct()
        return fetch_timeline.join_next_detail_fetch(
            listings, titles, self.wait_minutes
        )


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    gap_minutes: int = 5,
) -> DataFrame:
    """Sessionize each run's fetches to monitor throughput, stalls and retries."""
    return CrawlSessions(spark, out_dir, gap_minutes).run(data_dir, landing_dir)


def stream_failure_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    min_failures: int = 3,
) -> DataFrame:
    """Record an alert for each streak of failed fetches in a run, which may indicate blocking or an outage."""
    return FailureStreaks(spark, out_dir, min_failures).run(data_dir, landing_dir)


def stream_listing_details(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    wait_minutes: int = 30,
    site: SiteProfile = SITE,
) -> DataFrame:
    """Join listings to their detail pages as both arrive, retaining unmatched listings."""
    return ListingDetails(spark, out_dir, wait_minutes, site).run(data_dir, landing_dir)
