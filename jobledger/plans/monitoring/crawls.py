"""Reports on recent crawls: recoverable failures, redundant work and site changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import crawl_reports, details
from jobledger.operators.crawl import Crawl
from jobledger.settings import DEFAULTS, SITE, SearchDefaults, SiteProfile
from jobledger.sources.inputs import read_input
from jobledger.sources.scratch import resolve_output_folder
from jobledger.sources.tables import publish


def refetch_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Overwrite `refetch_queue` with the pages needed to complete interrupted searches and recover missing jobs."""
    crawl = Crawl.read(spark, data_dir, site, defaults, stored=["search_pages"])
    return publish(
        crawl_reports.refetch_queue(crawl),
        f"{resolve_output_folder(spark, out_dir)}/refetch_queue",
    )


def listings_behind_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Recover the listings on valid pages that were discarded only because an earlier page failed."""
    return crawl_reports.listings_behind_stop(
        Crawl.read(spark, data_dir, site, defaults, stored=["search_pages"])
    )


def listing_detail_conflicts(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Show where the merge replaced a listing's title, company or location with a different value."""
    return details.find_merge_conflicts(
        details.join_details(Crawl.read(spark, data_dir, site, defaults).looked_up)
    )


def query_yield(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Report which of an owner's saved searches return jobs not found by any other search or earlier run."""
    crawl = Crawl.read(spark, data_dir, site, defaults)
    return crawl_reports.query_yield(crawl, read_input(spark, data_dir, "tracker"))


def marker_coverage(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = SITE
) -> DataFrame:
    """Report the daily share of detail pages on which each field is found, to detect layout changes."""
    return crawl_reports.marker_coverage(
        details.latest_details(read_input(spark, data_dir, "captures"), site)
    )


def state_schema_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Profile the fields and JSON types of raw listings over time, to detect schema drift."""
    return crawl_reports.state_schema_drift(
        Crawl.read(spark, data_dir, site, defaults).raw_listings
    )


def repeated_fetches(
    spark: SparkSession, data_dir: str, *, recent_hours: int = 24
) -> DataFrame:
    """Count the fetches per day that returned a page unchanged since a recent fetch by any run."""
    return crawl_reports.repeated_fetches(
        read_input(spark, data_dir, "captures"), recent_hours
    )


def model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hosted model's daily calls, failures and token use."""
    return crawl_reports.model_usage(read_input(spark, data_dir, "model_replies"))
