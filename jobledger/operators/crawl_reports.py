"""Crawl reports covering pages to refetch, dropped listings, and site drift."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    first,
    inline,
    inline_outer,
    lit,
    octet_length,
    pandas_udf,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from jobledger.functions.dates import to_utc_date, seconds_between
from jobledger.functions.envelopes import model_reply
from jobledger.functions.text import digest
from jobledger.operators import details, listings, pages, state
from jobledger.operators.crawl import Crawl
from jobledger.operators.ordering import OrderedGroups
from jobledger.operators.skew import adaptive_skew_join
from jobledger.sources.schemas import DETAIL_FIELDS, LISTING_KEY
from jobledger.sources.scratch import materialize


def refetch_queue(crawl: Crawl) -> DataFrame:
    """Return the pages to refetch, with the number of searches or listings blocked on each as `waiting`."""
    stop_pages = crawl.stops.select("run_id", "url", lit("search_page").alias("reason"))
    reason = when(~col("fetched").eqNullSafe(True), "detail_failed").when(
        details.has_no_markers(col("detail")), "detail_blank"
    )
    detail_pages = crawl.looked_up.select(
        "run_id", col("link").alias("url"), reason.alias("reason")
    )
    to_refetch = stop_pages.unionByName(detail_pages.where(col("reason").isNotNull()))
    return to_refetch.groupBy("run_id", "url", "reason").agg(
        count("*").alias("waiting")
    )


def listings_behind_stop(crawl: Crawl) -> DataFrame:
    """Return listings on valid pages after a stop page, flagging whether the run has the job or its detail page."""
    discarded = crawl.search_pages.where((col("status") == state.OK) & ~col("accepted"))
    skipped = listings.filter_listings_with_id(
        listings.with_listing_fields(listings.explode_results(discarded), crawl.site)
    )
    job_key = ["run_id", "job_id"]
    known_jobs = crawl.listings.select(*job_key, lit(True).alias("listed")).unionByName(
        crawl.details.where("fetched").select(*job_key, lit(False).alias("listed"))
    )
    flags = known_jobs.groupBy(*job_key).agg(
        F.max("listed").alias("found_anyway"), (~F.min("listed")).alias("has_detail")
    )
    flagged = adaptive_skew_join(skipped, flags, job_key, "left").fillna(
        {"found_anyway": False, "has_detail": False}
    )
    return flagged.select(
        *LISTING_KEY, *job_key, "title", "company", "found_anyway", "has_detail"
    )


def query_yield(crawl: Crawl, tracker: DataFrame) -> DataFrame:
    """Count listings, jobs, jobs unique to the query, and untracked jobs per sheet and query."""
    query_key = ["sheet_id", "query"]
    query_hits = materialize(
        listings.filter_listings_with_id(crawl.listings)
        .groupBy(*query_key, col("link").alias("url"))
        .agg(count("*").alias("hits"))
    )
    tracked = tracker.select("sheet_id", "url", lit(True).alias("tracked")).distinct()
    queries_per_job = query_hits.groupBy("sheet_id", "url").agg(
        count("*").alias("queries")
    )
    totals = (
        adaptive_skew_join(
            query_hits,
            queries_per_job.join(tracked, ["sheet_id", "url"], "left"),
            ["sheet_id", "url"],
        )
        .groupBy(*query_key)
        .agg(
            F.sum("hits").alias("listings"),
            count("*").alias("jobs"),
            count_if(col("queries") == 1).alias("only_here"),
            count_if(col("tracked").isNull()).alias("untracked"),
        )
    )
    searches = pages.with_defaults(crawl.searches, crawl.defaults)
    return (
        searches.groupBy(*query_key)
        .agg(count("*").alias("search_count"))
        .join(totals, query_key, "left")
        .fillna(0)
    )


def marker_coverage(detail_pages: DataFrame) -> DataFrame:
    """Count absent, blank and filled values on fetched pages per day and field, with daily and prior fill rates."""

    def count_field_values(name: str) -> Column:
        value = col("detail")[name]
        return struct(
            lit(name).alias("field_name"),
            count_if(value.isNull()).alias("absent"),
            count_if(value == "").alias("blank"),
            count_if(value != "").alias("filled"),
        )

    daily = detail_pages.where("fetched").groupBy(
        to_utc_date("captured_at").alias("day")
    )
    counts = daily.agg(
        array(*map(count_field_values, DETAIL_FIELDS)).alias("tallies")
    ).select("day", inline_outer("tallies"))
    total = col("absent") + col("blank") + col("filled")
    prior_days_window = (
        Window.partitionBy("field_name")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return counts.withColumns(
        {
            "filled_share": col("filled") / total,
            "earlier_share": F.sum("filled").over(prior_days_window)
            / F.sum(total).over(prior_days_window),
        }
    )


def _extract_typed_paths(json_col: Column) -> Column:
    """Return the distinct `struct(field_path, json_type)` values for a JSON object's members at any depth."""
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }

    def collect_paths(text: str) -> list[dict[str, str]]:
        paths, stack = set(), [("", json.loads(text))]
        while stack:
            prefix, value = stack.pop()
            for name, member in value.items() if isinstance(value, dict) else ():
                paths.add((prefix + name, json_types.get(type(member), "number")))
                stack.append((f"{prefix}{name}.", member))
        return [
            {"field_path": path, "json_type": json_type} for path, json_type in paths
        ]

    @pandas_udf("array<struct<field_path:string, json_type:string>>")
    def typed_paths_udf(texts: pd.Series) -> pd.Series:
        return texts.map(collect_paths, na_action="ignore")

    return typed_paths_udf(json_col)


def state_schema_drift(raw_listings: DataFrame) -> DataFrame:
    """Count raw listings per field path and JSON type, with the first and last day each was seen.

    Listings are grouped by schema first, so only one example per schema is traversed.
    """
    schema_counts = raw_listings.groupBy(schema_of_variant("result")).agg(
        first(to_json("result")).alias("example"),
        count("*").alias("listings"),
        F.min(to_utc_date("started_at")).alias("first_day"),
        F.max(to_utc_date("started_at")).alias("last_day"),
    )
    fields = schema_counts.select("*", inline(_extract_typed_paths(col("example"))))
    return fields.groupBy("field_path", "json_type").agg(
        F.sum("listings").alias("listings"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def repeated_fetches(captures: DataFrame, recent_hours: int = 24) -> DataFrame:
    """Count fetches per day, including redundant ones whose content matches the URL's last recent successful fetch."""
    html = col("html")
    unwrapped = pages.with_body_digest(pages.unwrap_responses(captures))
    fetches = materialize(
        unwrapped.select(
            *pages.CAPTURE_KEY,
            digest(html).alias("page"),
            octet_length(html).alias("bytes"),
        ).distinct()
    )
    succeeded = col("page").isNotNull()
    previous_fetch = col("before")
    fetches = pages.with_tiebreak(fetches, captures, "page")
    timeline = OrderedGroups.of(fetches, ["url"], ["captured_at", "run_id", "tiebreak"])
    with_previous = timeline.scan(
        previous={"before": when(succeeded, struct("captured_at", "page"))}
    ).rows
    is_recent = succeeded & (
        seconds_between(previous_fetch["captured_at"], "captured_at")
        <= recent_hours * 3600
    )
    is_redundant = is_recent & (previous_fetch["page"] == col("page"))
    return with_previous.groupBy(to_utc_date("captured_at").alias("day")).agg(
        count("*").alias("fetches"),
        count_if(succeeded).alias("succeeded"),
        count_if(is_recent).alias("recent"),
        count_if(is_redundant).alias("redundant"),
        F.sum(when(is_redundant, col("bytes")).otherwise(0)).alias("redundant_bytes"),
    )


def model_usage(model_replies: DataFrame) -> DataFrame:
    """Aggregate distinct calls, jobs and token usage per day, model and outcome."""
    parsed = model_replies.select(
        "run_id",
        "job_id",
        "replied_at",
        digest("body"),
        model_reply("body").alias("reply"),
    )
    calls = parsed.withColumn("reply", col("reply").dropFields("content")).distinct()
    outcome = coalesce("reply.error", lit("answered"))
    return calls.groupBy(
        to_utc_date("replied_at").alias("day"), "reply.model", outcome.alias("outcome")
    ).agg(
        count("*").alias("calls"),
        count_distinct("job_id").alias("jobs"),
        F.sum("reply.prompt_tokens").alias("prompt_tokens"),
        F.sum("reply.completion_tokens").alias("completion_tokens"),
    )
