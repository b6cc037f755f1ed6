"""Jobs that parse detail pages and merge them with listings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from jobledger.functions import html
from jobledger.functions.text import is_filled
from jobledger.operators import crawl as crawling
from jobledger.operators import details
from jobledger.operators.crawl import Crawl
from jobledger.settings import DEFAULTS, SITE, SearchDefaults, SiteProfile
from jobledger.sources.inputs import read_input, read_inputs
from jobledger.sources.schemas import JOB_FIELDS, LISTING_KEY
from jobledger.sources.scratch import resolve_output_folder
from jobledger.sources.tables import VersionedFolder, publish
from jobledger.stores.pages import read_pages_if_current
from jobledger.stores.snapshots import write_json


def element_text(
    spark: SparkSession, data_dir: str, *, attribute: str = "class", value: str = "ad"
) -> DataFrame:
    """Extract the text of the first element with a given attribute value from any site's pages."""
    text = html.extract_element_text("html", attribute, value)
    return read_input(spark, data_dir, "pages").select("page_id", text.alias("text"))


def block_text(
    spark: SparkSession,
    data_dir: str,
    *,
    tag: str = "article",
    attribute: str | None = None,
    value: str | None = None,
) -> DataFrame:
    """Extract the main text block from any site's pages, one text node per line."""
    text = html.extract_block_text("html", tag, attribute, value)
    return read_input(spark, data_dir, "pages").select("page_id", text.alias("text"))


def detail_fields(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = SITE
) -> DataFrame:
    """Extract the six text fields of a job from the latest capture of every fetched detail page."""
    parsed = details.latest_details(read_input(spark, data_dir, "captures"), site)
    return parsed.where("fetched").select("run_id", "job_id", "detail.*")


def join_details(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Join each listing to its detail page fields from the same run, without merging them."""
    joined = details.join_details(Crawl.read(spark, data_dir, site, defaults).looked_up)
    return joined.select(*LISTING_KEY, "run_id", "job_id", "detail.*")


def failed_details(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Return the jobs dropped from a run because their detail fetch failed, with the failure reason."""
    return details.failed_details(Crawl.read(spark, data_dir, site, defaults).looked_up)


def merge_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Return the merged value and source of each field shared by the listing and its detail page."""

    def field_source(name: str) -> Column:
        return (
            when(is_filled(col("detail")[name]), "detail")
            .otherwise("listing")
            .alias(f"{name}_from")
        )

    joined = details.join_details(Crawl.read(spark, data_dir, site, defaults).looked_up)
    fields = (
        column
        for name in details.FALLBACK_FIELDS
        for column in (details.merged_field(name), field_source(name))
    )
    return joined.select(*LISTING_KEY, "job_id", *fields)


def merged_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Parse captured pages into ten-field job records, without model enrichment or tracker upload.

    Writes the records as JSON Lines to a new version of `merged_jobs`, and the collected and completed
    counts per search to `merged_jobs_summary`. Returns the records read back from the output. Uses the
    page table in `out_dir` if it is up to date.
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
    jobs = crawl.jobs.select(*LISTING_KEY, "run_id", *JOB_FIELDS)
    version_dir = VersionedFolder(spark, f"{out_dir}/merged_jobs").commit(
        partial(write_json, jobs)
    )
    written_jobs = spark.read.schema(jobs.schema).json(version_dir, mode="FAILFAST")
    publish(
        crawling.run_summary(crawl.searches, crawl.search_pages, written_jobs),
        f"{out_dir}/merged_jobs_summary",
    )
    return written_jobs


def run_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Report each search's accepted page count, stop reason, and collected and completed job counts."""
    crawl = Crawl.read(spark, data_dir, site, defaults, stored=["search_pages"])
    return crawling.run_summary(crawl.searches, crawl.search_pages, crawl.jobs)
