"""Page-level jobs that ingest captures, join them to searches and validate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, json_object_keys, lit, to_json, when

from jobledger.operators import listings, pages, state
from jobledger.operators.crawl import Crawl
from jobledger.settings import DEFAULTS, SITE, SearchDefaults, SiteProfile
from jobledger.sources.inputs import read_input
from jobledger.sources.schemas import PAGE_KEY
from jobledger.sources.scratch import materialize, resolve_output_folder
from jobledger.sources.tables import publish
from jobledger.stores.pages import PageStore

_REQUEST_COLUMNS = ("search_id", "page", *PAGE_KEY)


def ingest_captures(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    bucket_digits: int = 1,
) -> DataFrame:
    """Unwrap the fetch proxy's raw responses and keep the latest page per run and URL.

    Maintains `captured_pages`, which `PageStore.read_run` reads by run, and `bad_envelopes`, which retains
    the raw bodies of malformed responses. Reloading an already ingested file is a no-op.
    """
    store = PageStore(spark, resolve_output_folder(spark, out_dir), bucket_digits)
    store.load(read_input(spark, data_dir, "captures"))
    return store.read()


def unwrap_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTML or error for every capture, with the site's HTTP status."""
    return pages.unwrap_responses(read_input(spark, data_dir, "captures")).drop("body")


def search_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Expand saved searches into the page URLs to fetch, and flag those already attempted."""
    crawl = Crawl.read(spark, data_dir, site, defaults)
    attempted = crawl.search_captures.select(
        *PAGE_KEY, lit(True).alias("captured")
    ).distinct()
    return (
        pages.join_pages(crawl.requests, attempted)
        .fillna({"captured": False})
        .select(*_REQUEST_COLUMNS, "captured")
    )


def attach_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Join each search page request to its latest capture, with nulls for unmatched requests."""
    crawl = Crawl.read(spark, data_dir, site, defaults)
    joined = pages.join_pages(crawl.requests, pages.latest_pages(crawl.search_captures))
    return joined.select(*_REQUEST_COLUMNS, "captured_at", "html", "error")


def _load_page_states(
    spark: SparkSession, data_dir: str, site: SiteProfile
) -> DataFrame:
    fetched = pages.latest_pages(read_input(spark, data_dir, "captures")).where(
        col("html").isNotNull()
    )
    return state.extract_search_entries(fetched, site)


def embedded_state(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = SITE
) -> DataFrame:
    """Extract and validate the JSON state in each page's script, and list its keys and search entry key."""
    status = col("state_status")
    return _load_page_states(spark, data_dir, site).select(
        *PAGE_KEY,
        status.alias("status"),
        "state_json",
        when(status == state.OK, json_object_keys("state_json")).alias("entry_keys"),
        col("entry.key").alias("search_key"),
    )


def entry_by_prefix(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = SITE
) -> DataFrame:
    """Return the search entry's key and JSON value for each page that has one."""
    entries = _load_page_states(spark, data_dir, site).where(col("entry").isNotNull())
    entry_json = coalesce("entry.text", to_json("entry.value")).alias("entry_json")
    return entries.select(*PAGE_KEY, col("entry.key").alias("search_key"), entry_json)


def page_status(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Validate every requested search page and determine where pagination stops for each search.

    Quarantines pages with invalid state in `bad_states`, along with the raw state.
    """
    is_bad_state = col("status") == state.BAD_STATE
    crawl = Crawl.read(spark, data_dir, site, defaults)
    validated = crawl.search_pages_with(
        when(is_bad_state, col("state_json")).alias("state_json")
    )
    validated = materialize(
        validated.select(
            *_REQUEST_COLUMNS, "status", "accepted", "listings", "state_json"
        )
    )
    quarantined = (
        validated.where(is_bad_state).select(*PAGE_KEY, "state_json").distinct()
    )
    publish(quarantined, f"{resolve_output_folder(spark, out_dir)}/bad_states")
    return validated.drop("state_json")


def until_first_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Return each search's accepted pages and the page where pagination stopped, if any."""
    accepted = listings.filter_accepted_pages(
        Crawl.read(spark, data_dir, site, defaults).search_pages
    )
    return accepted.select(*_REQUEST_COLUMNS, "stop_page")
