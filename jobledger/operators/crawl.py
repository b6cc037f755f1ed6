"""The scraping pipeline, from searches and captures to merged jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from jobledger.functions.text import is_filled
from jobledger.functions.urls import is_job_url, is_search_url
from jobledger.operators import details, listings, pages, state
from jobledger.settings import DEFAULTS, SITE, SearchDefaults, SiteProfile
from jobledger.sources.inputs import read_inputs
from jobledger.sources.scratch import materialize

REACHED_MAX_PAGES = "max_pages"

StoredStage = Literal["search_pages", "details"]


class CrawlResult(NamedTuple):
    """Results for a set of searches. Fields correspond to the `Crawl` stages of the same name."""

    searches: DataFrame
    search_pages: DataFrame
    looked_up: DataFrame

    @property
    def jobs(self) -> DataFrame:
        """One merged job per listing whose detail page was fetched."""
        return details.merge_fields(details.join_details(self.looked_up))


@dataclass(frozen=True)
class Crawl:
    """Scraping pipeline over any number of searches and runs. Each property exposes one stage as a DataFrame.

    Stages are lazy. A job that reads `search_pages` or `details` more than once should list them in
    `stored` to materialize them. If `unwrapped` provides the already unwrapped latest pages of
    `captures`, the stages start from it, and no response body is parsed or shuffled.
    """

    searches: DataFrame
    captures: DataFrame
    site: SiteProfile = SITE
    defaults: SearchDefaults = DEFAULTS
    stored: Sequence[StoredStage] = ()
    unwrapped: DataFrame | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        site: SiteProfile = SITE,
        defaults: SearchDefaults = DEFAULTS,
        stored: Sequence[StoredStage] = (),
    ) -> Crawl:
        """Create a crawl from the `searches` and `captures` tables in `data_dir`."""
        return cls(
            *read_inputs(spark, data_dir, "searches", "captures"),
            site,
            defaults,
            stored,
        )

    @cached_property
    def requests(self) -> DataFrame:
        """Every page that a search may request."""
        return pages.search_requests(self.searches, self.site, self.defaults)

    @cached_property
    def search_captures(self) -> DataFrame:
        """All search page captures, whether requested or not."""
        return self.captures.where(is_search_url("url"))

    def search_pages_with(self, *extra_cols: Column) -> DataFrame:
        """Return `search_pages` plus `extra_cols`, evaluated on the parsed output of `state.with_page_status`."""
        parsed = state.with_page_status(
            self._latest_pages(is_search_url("url")), self.site
        )
        requested_pages = pages.join_pages(
            self.requests,
            parsed.select("run_id", "url", "status", "results", *extra_cols),
        )
        return validate_pages(requested_pages)

    @cached_property
    def search_pages(self) -> DataFrame:
        """Every request with its page's `status`, `results`, `listings` count and `accepted` flag."""
        return self._stage("search_pages", self.search_pages_with())

    @cached_property
    def stops(self) -> DataFrame:
        """The stop page of each search that ended early."""
        return find_early_stops(self.search_pages)

    @cached_property
    def listings(self) -> DataFrame:
        """The listings on accepted pages, including duplicates and those without an id."""
        results = listings.with_listing_ordinal(
            listings.filter_accepted_pages(self.search_pages)
        )
        return listings.with_listing_fields(results, self.site)

    @cached_property
    def raw_listings(self) -> DataFrame:
        """The same rows as `listings`, each as a variant `result` with every field the site returned."""
        accepted_pages = listings.filter_accepted_pages(
            self.search_pages_with(state.raw_results().alias("raw"))
        )
        return listings.explode_results(
            accepted_pages.drop("results").withColumnRenamed("raw", "results")
        )

    @cached_property
    def details(self) -> DataFrame:
        """The latest capture of every detail page, with its extracted fields."""
        latest = self._latest_pages(is_job_url("url", self.site))
        return self._stage("details", details.detail_fields(latest, self.site))

    @cached_property
    def looked_up(self) -> DataFrame:
        """The listings that have an id, each with the outcome of its detail fetch."""
        return details.look_up_details(self.listings, self.details)

    @cached_property
    def jobs(self) -> DataFrame:
        """One merged job per listing whose detail page was fetched."""
        return details.merge_fields(details.join_details(self.looked_up))

    def _latest_pages(self, predicate: Column) -> DataFrame:
        if self.unwrapped is None:
            return pages.latest_pages(self.captures.where(predicate))
        return self.unwrapped.where(predicate)

    def _stage(self, name: StoredStage, df: DataFrame) -> DataFrame:
        return materialize(df) if name in self.stored else df


def validate_pages(requested_pages: DataFrame) -> DataFrame:
    """Default a missing page's `status` to `FETCH_FAILED`, count `listings` and mark each search's stop page."""
    derived_cols = {
        "status": coalesce("status", lit(state.FETCH_FAILED)),
        "listings": coalesce(array_size("results"), lit(0)),
    }
    return listings.mark_first_stop(requested_pages.withColumns(derived_cols))


def find_early_stops(search_pages: DataFrame) -> DataFrame:
    """Return the stop page of each search that ended early. Running out of jobs is not an early stop."""
    return search_pages.where(
        (col("page") == col("stop_page")) & (col("status") != state.NO_JOBS)
    )


def run_summary(
    searches: DataFrame, search_pages: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Summarize each search's accepted pages, stop reason and listing counts by outcome."""
    success_counts = jobs.groupBy("search_id").agg(count("*").alias("succeeded"))
    paging_stats = summarize_paging(searches, search_pages)
    summary = paging_stats.join(success_counts, "search_id", "left").fillna(
        {"succeeded": 0}
    )
    failed_count = col("collected") - col("no_id") - col("succeeded")
    return summary.select(
        *paging_stats.columns, failed_count.alias("failed"), "succeeded"
    )


def summarize_paging(searches: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Summarize accepted pages, stop reason and listing counts per search, including searches with no requests."""
    is_accepted = col("accepted")
    missing_id_count = size(
        F.filter(col("results")["id"], lambda job_id: ~is_filled(job_id))
    )
    paging_stats = search_pages.groupBy("search_id").agg(
        count_if(is_accepted).cast("int").alias("pages_accepted"),
        F.max(when(col("page") == col("stop_page"), col("status"))).alias(
            "stop_reason"
        ),
        F.sum(when(is_accepted, col("listings"))).alias("collected"),
        F.sum(when(is_accepted, missing_id_count)).alias("no_id"),
    )
    fill_values = {
        "pages_accepted": 0,
        "stop_reason": REACHED_MAX_PAGES,
        "collected": 0,
        "no_id": 0,
    }
    return (
        searches.select("search_id", "run_id")
        .join(paging_stats, "search_id", "left")
        .fillna(fill_values)
    )
