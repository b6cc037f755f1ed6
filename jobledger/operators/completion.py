"""Determine when each search completes and compute its results as of that time.

The required pages change as captures arrive: a valid page requires the next page and its own ads, an invalid
one ends the search, and a refetch can turn one into the other. Captures are joined to searches on URL, so a
large run is distributed across all tasks. Only the few page state changes are collected per search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    make_dt_interval,
    overlay,
    repeat,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from jobledger.functions.dates import epoch_seconds
from jobledger.functions.urls import is_job_url, is_search_url, job_url
from jobledger.operators import details, listings, pages, state
from jobledger.operators.crawl import CrawlResult, validate_pages
from jobledger.operators.ordering import OrderedGroups
from jobledger.operators.pages import INSTANT_KEY
from jobledger.operators.skew import adaptive_skew_join
from jobledger.settings import DEFAULTS, SITE, SearchDefaults, SiteProfile
from jobledger.sources.schemas import PAGE_KEY
from jobledger.sources.scratch import materialize

COMPLETE, TIMED_OUT = "complete", "timed_out"
PAGE_CONTENT_COLUMNS = ("status", "results", "fetched", "error", "detail")

# One-character page state codes: the page or one of its ads is pending, all are captured, or the page ends the search.
_AWAITED, _THERE, _END = "a", "t", "e"
_COMPLETE_PATTERN = f"^{_THERE}*({_END}|$)"


def parse_captures(captures: DataFrame, site: SiteProfile = SITE) -> DataFrame:
    """Parse search and detail page captures, replacing `body` with `body_digest` and `PAGE_CONTENT_COLUMNS`."""
    unwrapped = pages.with_body_digest(pages.unwrap_responses(captures))
    detail_cols = {
        "fetched": isnotnull("html"),
        "detail": details.extract_fields(
            when(is_job_url("url", site), col("html")), site
        ),
        "html": when(is_search_url("url"), col("html")),
    }
    parsed = state.with_page_status(unwrapped.withColumns(detail_cols), site)
    return parsed.select(
        *captures.drop("body").columns, "body_digest", *PAGE_CONTENT_COLUMNS
    )


def join_captures_as_of(
    lookups: DataFrame, versions: DataFrame, as_of_col: str
) -> DataFrame:
    """As-of join on run and URL: add the `captured_at` of the latest version at or before `as_of_col`, if any.

    Lookups and versions are unioned into one timeline per URL. This avoids a many-to-many join between
    listings and fetches when a run lists and fetches the same ad many times.
    """
    lookup_keys = lookups.select(
        *PAGE_KEY, as_of_col, lit(True).alias("is_lookup")
    ).distinct()
    timeline = lookup_keys.union(versions.select(*INSTANT_KEY, lit(False)))
    forward_fill_cols = {"captured_at": when(~col("is_lookup"), col(as_of_col))}
    filled = (
        OrderedGroups.of(timeline, PAGE_KEY, [as_of_col, "is_lookup"])
        .scan(previous=forward_fill_cols)
        .rows
    )
    return adaptive_skew_join(
        lookups,
        filled.where("is_lookup").drop("is_lookup"),
        [*PAGE_KEY, as_of_col],
        "left",
    )


class SearchCompletion:
    """Track completion of distinct `searches` from their runs' page `versions`, timing out after `wait_minutes`.

    `versions` is the materialized output of `parse_captures`, with one row per run, URL and capture time.
    """

    def __init__(
        self,
        searches: DataFrame,
        versions: DataFrame,
        wait_minutes: int,
        site: SiteProfile = SITE,
        defaults: SearchDefaults = DEFAULTS,
    ):
        deadline = col("started_at") + make_dt_interval(mins=lit(wait_minutes))
        self._searches = pages.with_defaults(searches, defaults).withColumn(
            "deadline", deadline
        )
        self._versions = versions
        self._wait_minutes = wait_minutes
        self._site = site
        self._seen = materialize(self._pages_seen())

    def closings(self) -> DataFrame:
        """Return each search with its `outcome` and `closed_at`: when it first became complete, or its deadline.

        The result is final once the versions include every capture up to `closed_at`.
        """
        changes = (
            self._changes()
            .groupBy("search_id")
            .agg(sort_array(collect_list("change")).alias("changes"))
        )
        initial = struct(
            repeat(lit(_AWAITED), col("max_pages")).alias("pages"),
            col("started_at").alias("at"),
        )

        def apply_change(acc: Column, change: Column) -> Column:
            # Changes with the same timestamp apply atomically, so check completion only when the timestamp advances.
            has_closed = (change["at"] > acc["at"]) & acc["pages"].rlike(
                _COMPLETE_PATTERN
            )
            page_states = overlay(acc["pages"], change["letter"], change["page"]).alias(
                "pages"
            )
            return when(has_closed, acc).otherwise(
                struct(page_states, change["at"].alias("at"))
            )

        final_state = aggregate(coalesce("changes", array()), initial, apply_change)
        is_complete = col("last.pages").rlike(_COMPLETE_PATTERN)
        return (
            self._searches.join(changes, "search_id", "left")
            .withColumn("last", final_state)
            .select(
                *self._searches.drop("deadline").columns,
                when(is_complete, COMPLETE).otherwise(TIMED_OUT).alias("outcome"),
                when(is_complete, col("last.at"))
                .otherwise(col("deadline"))
                .alias("closed_at"),
            )
        )

    def scraped(self, closed: DataFrame) -> CrawlResult:
        """Build the crawl result for a subset of `closings`, using page versions as of each search's `closed_at`."""
        eligible = self._seen.join(
            closed.select("search_id", "closed_at"), "search_id"
        ).where("since <= closed_at")
        latest_captures = eligible.groupBy("search_id", "page").agg(
            F.max("captured_at").alias("captured_at")
        )
        requests = pages.search_requests(closed, self._site).join(
            latest_captures, ["search_id", "page"], "left"
        )
        search_pages = materialize(
            validate_pages(self._with_content(requests, "status", "results"))
        )

        listings_df = listings.with_listing_fields(
            listings.explode_results(listings.filter_accepted_pages(search_pages)),
            self._site,
        )
        links = (
            listings.filter_listings_with_id(listings_df)
            .withColumn("url", col("link"))
            .drop("captured_at", "result")
        )
        looked_up = self._with_content(
            join_captures_as_of(links, self._versions, "closed_at"),
            "fetched",
            "error",
            "detail",
        )
        return CrawlResult(closed, search_pages, materialize(looked_up))

    def _with_content(self, df: DataFrame, *content_cols: str) -> DataFrame:
        return adaptive_skew_join(
            df, self._versions.select(*INSTANT_KEY, *content_cols), INSTANT_KEY, "left"
        )

    def _pages_seen(self) -> DataFrame:
        """Return each requested page version that is current during the wait window, effective from `since`."""

        def time_bucket(timestamp_col: str) -> Column:
            return floor(epoch_seconds(timestamp_col) / (60 * self._wait_minutes + 1))

        requests = pages.search_requests(self._searches, self._site)
        version_keys = self._versions.where(is_search_url("url")).select(*INSTANT_KEY)
        at_start = join_captures_as_of(requests, version_keys, "started_at").where(
            isnotnull("captured_at")
        )
        # Bucketed range join: a wait window spans at most two buckets, so a search never joins to distant captures.
        bucketed = requests.withColumn(
            "slot",
            explode(sequence(time_bucket("started_at"), time_bucket("deadline"))),
        )
        candidates = adaptive_skew_join(
            bucketed,
            version_keys.withColumn("slot", time_bucket("captured_at")),
            [*PAGE_KEY, "slot"],
        )
        versions = at_start.unionByName(
            candidates.where(
                "started_at < captured_at AND captured_at <= deadline"
            ).drop("slot")
        )
        effective_from = greatest("started_at", "captured_at").alias("since")
        return versions.select(
            "search_id", "page", *INSTANT_KEY, effective_from, "deadline"
        )

    def _readiness(self) -> DataFrame:
        """Return each search page version with its `status`, and `ready_at` if all its ads have been captured."""
        first_captures = self._versions.groupBy("run_id", col("url").alias("link")).agg(
            F.min("captured_at").alias("first")
        )
        links = transform(
            col("results")["id"], lambda job_id: job_url(job_id, self._site)
        )
        page_links = self._versions.where(is_search_url("url")).withColumn(
            "link", explode_outer(links)
        )
        ready_at = when(
            count("link") == count("first"),
            greatest(F.max("first"), col("captured_at")),
        )
        joined = adaptive_skew_join(
            page_links, first_captures, ["run_id", "link"], "left"
        )
        return joined.groupBy(*INSTANT_KEY, "status").agg(ready_at.alias("ready_at"))

    def _changes(self) -> DataFrame:
        """Return one `change` struct per page state transition. The structs sort in the order they apply."""

        def make_change(timestamp: Column, state_code: Column) -> Column:
            return struct(timestamp.alias("at"), "page", state_code.alias("letter"))

        replaced_at = lead("captured_at").over(
            Window.partitionBy("search_id", "page").orderBy("captured_at")
        )
        versions = adaptive_skew_join(
            self._seen, self._readiness(), INSTANT_KEY
        ).withColumn("replaced_at", replaced_at)
        is_ok = col("status") == state.OK
        completed_at = greatest("since", "ready_at")
        is_ready_in_time = (col("ready_at") <= col("deadline")) & ~(
            completed_at >= col("replaced_at")
        ).eqNullSafe(True)
        arrival_change = make_change(
            col("since"), when(is_ok, _AWAITED).otherwise(_END)
        )
        ready_change = when(
            is_ok & is_ready_in_time, make_change(completed_at, lit(_THERE))
        )
        return versions.select(
            "search_id", explode(array(arrival_change, ready_change)).alias("change")
        )


def missing_pages(crawl_result: CrawlResult) -> DataFrame:
    """Return the distinct pages (`search_id`, `run_id`, `url`) that closed searches required but had no capture of."""
    candidates = (
        crawl_result.search_pages.where(col("page") == col("stop_page")),
        crawl_result.looked_up,
    )
    missing_search, missing_detail = (
        df.where(isnull("captured_at")).select("search_id", *PAGE_KEY)
        for df in candidates
    )
    return missing_search.union(missing_detail).distinct()


def summarize_search_outcomes(
    crawl_result: CrawlResult, sheets: DataFrame
) -> DataFrame:
    """Return each closed search's `status`, `closed_at`, `missing` page count, `job_ids` and `uploaded` job count."""
    missing_counts = (
        missing_pages(crawl_result)
        .groupBy("search_id")
        .agg(count("*").alias("missing"))
    )
    sorted_job_ids = sort_array(collect_list(struct("page", "pos", "job_id")))["job_id"]
    search_jobs = crawl_result.jobs.groupBy("search_id").agg(
        sorted_job_ids.alias("job_ids")
    )
    known_sheets = sheets.select("sheet_id", lit(True).alias("has_sheet")).distinct()
    searches = adaptive_skew_join(
        crawl_result.searches, known_sheets, ["sheet_id"], "left"
    )
    return (
        searches.join(missing_counts, "search_id", "left")
        .join(search_jobs, "search_id", "left")
        .select(
            "search_id",
            col("outcome").alias("status"),
            "closed_at",
            coalesce("missing", lit(0)).alias("missing"),
            coalesce("job_ids", array()).alias("job_ids"),
            coalesce(when(col("has_sheet"), array_size("job_ids")), lit(0))
            .cast("long")
            .alias("uploaded"),
        )
    )
