"""Handle search pagination and flatten the results into listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    size,
    when,
)

from jobledger.functions.columns import to_column, once
from jobledger.functions.dates import parse_posted_timestamp, seconds_between
from jobledger.functions.salaries import salary_label
from jobledger.functions.text import is_filled
from jobledger.functions.urls import job_url
from jobledger.operators.state import OK
from jobledger.settings import SITE, SiteProfile

LISTING_FIELDS = (
    "job_id",
    "title",
    "company",
    "location",
    "salary",
    "description",
    "posted",
    "link",
)

_SECONDS_PER_DAY = 86_400


def mark_first_stop(pages: DataFrame) -> DataFrame:
    """Add `stop_page`, the search's first page whose `status` is not 'ok', and an `accepted` flag.

    Only pages before the stop page are accepted. Each window partition has one row per requested page of a search.
    """
    stop_page = F.min(when(col("status") != OK, col("page"))).over(
        Window.partitionBy("search_id")
    )
    is_accepted = col("stop_page").isNull() | (col("page") < col("stop_page"))
    return pages.withColumn("stop_page", stop_page).withColumn("accepted", is_accepted)


def filter_accepted_pages(marked_pages: DataFrame) -> DataFrame:
    """Keep only accepted pages. Valid pages after the stop page are also dropped."""
    return marked_pages.where("accepted")


def explode_results(pages: DataFrame) -> DataFrame:
    """Explode `results` into one row per `result`, with its zero-based `pos` on the page."""
    return pages.select("*", posexplode("results").alias("pos", "result")).drop(
        "results"
    )


def with_listing_ordinal(pages: DataFrame) -> DataFrame:
    """Apply `explode_results` and add `ordinal`, each result's zero-based index across its search's pages."""
    prior_pages_window = (
        Window.partitionBy("search_id")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    page_offset = coalesce(F.sum(size("results")).over(prior_pages_window), lit(0))
    results = explode_results(pages.withColumn("ordinal", page_offset))
    return results.withColumn("ordinal", (col("ordinal") + col("pos")).cast("int"))


def with_listing_fields(results: DataFrame, site: SiteProfile = SITE) -> DataFrame:
    """Add the eight `LISTING_FIELDS` from each `result`. A field is null if any part of its path is missing."""
    result = col("result")
    return results.withColumns(
        {
            "job_id": result["id"],
            "title": result["title"],
            "company": result["advertiser"]["name"],
            "location": result["place"]["displayName"]["text"],
            "salary": salary_label(result["salary"]),
            "description": result["abstract"],
            "posted": result["listedAt"]["dateTimeUtc"],
            "link": job_url(result["id"], site),
        }
    )


def filter_listings_with_id(listings: DataFrame) -> DataFrame:
    """Keep listings that have a job id, and therefore a detail page."""
    return listings.where(is_filled("job_id"))


def posted_within(
    listings: DataFrame, days: Column | str, as_of: Column | str
) -> DataFrame:
    """Keep listings posted in the `days` * 24 hours up to `as_of`, and add `posted_at`."""
    age_seconds = seconds_between("posted_at", as_of)
    is_recent = (age_seconds >= 0) & (
        age_seconds < to_column(days).cast("bigint") * _SECONDS_PER_DAY
    )
    return listings.withColumn(
        "posted_at", once(parse_posted_timestamp("posted"))
    ).where(is_recent)


def page_counts(listings: DataFrame) -> DataFrame:
    """Count the listings on each page and how many have no job id."""
    return listings.groupBy("search_id", "page", "run_id").agg(
        count("*").alias("listings"), count_if(~is_filled("job_id")).alias("no_id")
    )
