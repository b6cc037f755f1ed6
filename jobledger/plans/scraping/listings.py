"""Jobs that process listings from accepted search pages. Rows are keyed by search, page and position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from jobledger.concurrency import run_concurrently
from jobledger.functions import dates, salaries
from jobledger.operators import listings
from jobledger.operators.crawl import Crawl, summarize_paging
from jobledger.settings import DEFAULTS, SITE, SearchDefaults, SiteProfile
from jobledger.sources.inputs import read_inputs
from jobledger.sources.schemas import LISTING_KEY
from jobledger.sources.scratch import resolve_output_folder
from jobledger.sources.tables import publish
from jobledger.stores.pages import read_pages_if_current


def search_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Flatten each search's captured result pages into sequentially numbered listings.

    Writes each search's stop reason to `search_stops` and the listing count per page to `page_counts`.
    Uses the page table in `out_dir` if it is up to date.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    searches, captures = read_inputs(spark, data_dir, "searches", "captures")
    crawl = Crawl(
        searches,
        captures,
        site,
        defaults,
        ["search_pages"],
        read_pages_if_current(captures, out_dir, searches),
    )
    paging_summary = summarize_paging(searches, crawl.search_pages)
    run_concurrently(
        spark,
        lambda: publish(paging_summary, f"{out_dir}/search_stops"),
        lambda: publish(listings.page_counts(crawl.listings), f"{out_dir}/page_counts"),
    )
    return crawl.listings.select(
        *LISTING_KEY, "run_id", "ordinal", *listings.LISTING_FIELDS
    )


def unnest_results(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Return each listing's raw JSON, including fields the pipeline does not recognize."""
    raw_listings = Crawl.read(spark, data_dir, site, defaults).raw_listings
    return raw_listings.select(
        *LISTING_KEY, "run_id", to_json("result").alias("listing_json")
    )


def resolve_refs(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Look up each listing's location reference within its page and flag whether it resolved."""
    result = col("result")
    return Crawl.read(spark, data_dir, site, defaults).listings.select(
        *LISTING_KEY,
        result["location"]["__ref"].alias("location_ref"),
        result["place"].isNotNull().alias("resolved"),
        "location",
    )


def listing_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Flatten each listing to its eight fields, without writing any report."""
    return Crawl.read(spark, data_dir, site, defaults).listings.select(
        *LISTING_KEY, *listings.LISTING_FIELDS
    )


def listing_order(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Assign zero-based ordinals to each search's listings across pages, including those without a job ID."""
    return Crawl.read(spark, data_dir, site, defaults).listings.select(
        *LISTING_KEY, "ordinal", "job_id"
    )


def with_job_id(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Return the listings that have a job ID. Detail pages are only looked up for these."""
    listings_with_id = listings.filter_listings_with_id(
        Crawl.read(spark, data_dir, site, defaults).listings
    )
    return listings_with_id.select(*LISTING_KEY, "run_id", "job_id", "title")


def job_url(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Return each listing's detail page URL, or null if it has no job ID."""
    return Crawl.read(spark, data_dir, site, defaults).listings.select(
        *LISTING_KEY, "job_id", "link"
    )


def salary_label(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Format each listing's salary object as a tracker label and report the label's source."""
    origin = salaries.salary_origin(col("result.salary"))
    return Crawl.read(spark, data_dir, site, defaults).listings.select(
        *LISTING_KEY, "salary", origin.alias("origin")
    )


def posted_date_label(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Convert each listing's posting time to a tracker date label and a UTC timestamp."""
    return Crawl.read(spark, data_dir, site, defaults).listings.select(
        *LISTING_KEY,
        "posted",
        dates.posted_date_label("posted").alias("posted_date"),
        dates.parse_posted_timestamp("posted").alias("posted_at"),
    )


def posted_within(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Filter to listings posted within their search's date range."""
    recent = listings.posted_within(
        Crawl.read(spark, data_dir, site, defaults).listings, "daterange", "started_at"
    )
    return recent.select(*LISTING_KEY, "job_id", "title", "posted_at")


def page_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Count total listings and listings without a job ID for each accepted page."""
    return listings.page_counts(Crawl.read(spark, data_dir, site, defaults).listings)
