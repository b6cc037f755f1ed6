"""The daily job over search and capture streams, buffering each search until its pages arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    make_dt_interval,
    max_by,
    struct,
)

from jobledger.concurrency import run_concurrently
from jobledger.operators import completion, pages
from jobledger.operators.enrichment import Extractor
from jobledger.operators.pacing import Pace
from jobledger.operators.pruning import make_key_filter, split_possible_duplicates
from jobledger.plans.tracking.daily_job import REPLIES, TrackerJob
from jobledger.settings import DEFAULTS, SITE, SearchDefaults, SiteProfile
from jobledger.sources import files
from jobledger.sources.inputs import read_input
from jobledger.sources.schemas import INPUT_SCHEMAS
from jobledger.sources.scratch import materialize
from jobledger.sources.tables import Table
from jobledger.streaming.base import (
    SOURCE_FILE,
    FileStream,
    Sink,
    split_into_deliveries,
    write_to_landing,
    with_source_file,
)

WAIT_MINUTES = 120

_SOURCES = ("searches", "captures")
_UNLIMITED_FILES = 2**31 - 1
_OUTCOME_SCHEMA = "search_id bigint, status string, closed_at timestamp_ntz, missing bigint, job_ids array<string>, uploaded bigint"


class CompleteSearches(FileStream):
    """Streams the `searches` and `captures` directories and runs the tracker job on each search as it closes.

    The watermark is the latest `captured_at` received, minus `lateness_minutes`. A search closes once the
    watermark passes the earliest time at which all its pages were present, or its timeout. It is scraped
    from the captures up to that time, so results are independent of batch boundaries and restarts. Searches
    may arrive arbitrarily late; a capture older than the watermark applies only to searches still open.

    With `silence_minutes`, searches also advance the watermark, using `started_at` minus that interval as
    their event time. Earlier searches then time out even if the fetcher is down and only searches arrive.

    `options` are forwarded to `TrackerJob`. Besides that job's outputs, the stream maintains `waiting_searches`,
    `closed_searches`, `missing_pages` for timed-out searches, and `search_events`, into which every capture
    is parsed once. A micro-batch reads only the events of pending runs. `waiting_searches` is written last,
    and all earlier steps are safe to retry.
    """

    name = "complete_searches"
    source = "captures"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        *,
        wait_minutes: int = WAIT_MINUTES,
        lateness_minutes: int = 0,
        silence_minutes: int | None = None,
        site: SiteProfile = SITE,
        defaults: SearchDefaults = DEFAULTS,
        **options,
    ):
        if min(wait_minutes, lateness_minutes, silence_minutes or 0) < 0:
            raise ValueError(
                "The wait, the lateness and the silence cannot be negative"
            )
        super().__init__(spark, out_dir)
        self._data_dir = data_dir
        self._site = site
        self._defaults = defaults
        self._wait_minutes = wait_minutes
        self._lateness_minutes = lateness_minutes
        self._silence = make_dt_interval(mins=lit(silence_minutes).cast("int"))
        self.job = TrackerJob(
            spark, data_dir, self.out_dir, site=site, defaults=defaults, **options
        )
        self.waiting = Table(
            spark, f"{self.out_dir}/waiting_searches", INPUT_SCHEMAS["searches"]
        )
        self.closed = Table(
            spark,
            f"{self.out_dir}/closed_searches",
            _OUTCOME_SCHEMA,
            cluster_by=["search_id"],
        )
        missing_schema = "search_id bigint, run_id string, url string"
        self.missing = Table(
            spark, f"{self.out_dir}/missing_pages", missing_schema, key=["search_id"]
        )
        self._clock = Table(
            spark, f"{self.out_dir}/capture_clock", "captured_at timestamp_ntz"
        )
        searches, captures = (
            spark.createDataFrame([], INPUT_SCHEMAS[source]) for source in _SOURCES
        )
        events = completion.parse_captures(
            _union_sources(searches, captures.withColumn(SOURCE_FILE, lit(""))), site
        )
        self._events = Table(
            spark,
            f"{self.out_dir}/search_events",
            events.schema,
            cluster_by=pages.INSTANT_KEY,
        )

    def arrivals(self, landing_dir: str, max_files: int) -> DataFrame:
        for source in _SOURCES:
            files.make_folder(self.spark, f"{landing_dir}/{source}")
        searches, captures = (
            self.follow(source, f"{landing_dir}/{source}", max_files)
            for source in _SOURCES
        )
        return _union_sources(searches, with_source_file(captures))

    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        return {self.name: (stream_df, self._take_in)}

    def result(self) -> DataFrame:
        return self.closed.read()

    def run(self, data_dir: str, landing_dir: str | None) -> DataFrame:
        if landing_dir:
            return super().run(data_dir, landing_dir)
        landing_dir = f"{self.out_dir}/landing/{self.name}"
        for delivery in split_into_deliveries(
            {source: read_input(self.spark, data_dir, source) for source in _SOURCES}
        ):
            for source, df in delivery.items():
                write_to_landing(df, f"{landing_dir}/{source}")
            # Files within a delivery are not ordered by event time, so they must share one micro-batch.
            self.catch_up(landing_dir, _UNLIMITED_FILES)
        self.finish()
        return self.result()

    def finish(self, until: datetime | None = None) -> None:
        """Close searches assuming no more captures will arrive, or none earlier than `until` (UTC).

        Use this at the end of a backfill or after a fetcher failure. Call it while the stream is stopped.
        """
        self._close(
            self._still_open(self.waiting.read()),
            lit(True) if until is None else _closes_before_watermark(until),
        )

    def _take_in(self, batch_df: DataFrame) -> None:
        new_events = self._events.add(completion.parse_captures(batch_df, self._site))
        new_searches = new_events.where(isnotnull("search_id")).select(
            self.waiting.schema.names
        )
        event_times = new_events.select(
            coalesce("captured_at", col("started_at") - self._silence)
        )
        max_time_df = (
            self._clock.read()
            .union(event_times)
            .agg(F.max("captured_at").alias("captured_at"))
        )
        open_searches, max_event_time = run_concurrently(
            self.spark,
            lambda: self._still_open(new_searches.union(self.waiting.read())),
            lambda: self._clock.replace(max_time_df).first().captured_at,
        )
        if max_event_time is None:
            self.waiting.replace(open_searches)
        else:
            self._close(
                open_searches,
                _closes_before_watermark(max_event_time, self._lateness_minutes),
            )

    def _still_open(self, searches: DataFrame) -> DataFrame:
        closed_searches = self.closed.read(make_key_filter(searches, "search_id"))
        return materialize(
            searches.dropDuplicates(["search_id"]).join(
                closed_searches, "search_id", "left_anti"
            )
        )

    def _close(self, searches: DataFrame, should_close: Column) -> None:
        if not searches.isEmpty():
            search_completion = completion.SearchCompletion(
                searches,
                self._versions(searches),
                self._wait_minutes,
                self._site,
                self._defaults,
            )
            searches_to_close = materialize(
                search_completion.closings().where(should_close)
            )
            if not searches_to_close.isEmpty():
                self._upload(search_completion, searches_to_close)
            searches = searches.join(searches_to_close, "search_id", "left_anti")
        self.waiting.replace(searches)

    def _upload(
        self,
        search_completion: completion.SearchCompletion,
        searches_to_close: DataFrame,
    ) -> None:
        scraped, _ = run_concurrently(
            self.spark,
            lambda: search_completion.scraped(searches_to_close),
            lambda: self.job.tracker,
        )
        outcomes, *_ = run_concurrently(
            self.spark,
            lambda: materialize(
                completion.summarize_search_outcomes(
                    scraped, read_input(self.spark, self._data_dir, "sheets")
                )
            ),
            lambda: self.job.process_scraped(scraped),
            lambda: self.missing.add(completion.missing_pages(scraped)),
        )
        self.closed.add(outcomes)

    def _versions(self, searches: DataFrame) -> DataFrame:
        """Return deduplicated captures for these searches' runs, breaking timestamp ties by the greatest body."""
        events = self._events.read(make_key_filter(searches, "run_id")).where(
            isnotnull("url")
        )
        unique_events, possible_duplicates = split_possible_duplicates(
            events, pages.INSTANT_KEY
        )
        ranked = pages.with_tiebreak(
            materialize(possible_duplicates.dropDuplicates(list(pages.CAPTURE_KEY))),
            self.reread,
            "body_digest",
        )
        top_ranked_content = max_by(
            struct(*completion.PAGE_CONTENT_COLUMNS), "tiebreak"
        ).alias("winner")
        deduplicated = (
            ranked.groupBy(*pages.INSTANT_KEY)
            .agg(top_ranked_content)
            .select(*pages.INSTANT_KEY, "winner.*")
        )
        return materialize(
            unique_events.select(deduplicated.columns).union(deduplicated)
        )


def _union_sources(searches: DataFrame, captures: DataFrame) -> DataFrame:
    return searches.unionByName(captures, allowMissingColumns=True)


def _closes_before_watermark(event_time: datetime, lateness_minutes: int = 0) -> Column:
    return col("closed_at") < lit(event_time.isoformat()).cast(
        "timestamp_ntz"
    ) - make_dt_interval(mins=lit(lateness_minutes))


def stream_complete_searches(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    wait_minutes: int = WAIT_MINUTES,
    lateness_minutes: int = 0,
    silence_minutes: int | None = None,
    finish: bool = False,
    extractor: str | Extractor = REPLIES,
    pace: Pace = Pace(),
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Buffer each search until all its pages arrive or it times out, then snapshot and upload it once.

    `landing_dir` contains the `searches` and `captures` directories. Pending searches carry over to the
    next call, unless `finish` signals the end of input. Returns every closed search with its `status`,
    `closed_at`, the number of `missing` pages, its `job_ids` and how many of them were `uploaded`.
    """
    timing_options = {
        "wait_minutes": wait_minutes,
        "lateness_minutes": lateness_minutes,
        "silence_minutes": silence_minutes,
    }
    job_options = {
        "extractor": extractor,
        "pace": pace,
        "site": site,
        "defaults": defaults,
    }
    stream = CompleteSearches(spark, data_dir, out_dir, **timing_options, **job_options)
    stream.run(data_dir, landing_dir)
    if finish:
        stream.finish()
    return stream.result()
