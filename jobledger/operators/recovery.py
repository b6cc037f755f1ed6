"""Backfill listings whose detail fetch failed, using another capture of the same ad."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from jobledger.operators import details, pages
from jobledger.operators.ordering import OrderedGroups
from jobledger.operators.pruning import make_key_filter
from jobledger.operators.skew import adaptive_skew_join
from jobledger.settings import SITE, SiteProfile
from jobledger.sources.schemas import LISTING_KEY
from jobledger.sources.scratch import materialize


def recovered_jobs(
    failed_listings: DataFrame, captures: DataFrame, site: SiteProfile = SITE
) -> DataFrame:
    """Return the merged job for each failed listing whose ad has a readable capture in any run.

    The source, identified by `source_run_id` and `source_at`, is the capture closest to the start of the
    listing's search. Ties go to the last capture ordered by time, run and body.
    """
    readable = details.extract_readable_details(
        pages.unwrap_responses(
            captures.transform(
                make_key_filter(failed_listings.select(col("link").alias("url")), "url")
            )
        ),
        site,
    )
    grouped = readable.groupBy(
        col("url").alias("link"), col("captured_at").alias("source_at")
    )
    deduplicated = grouped.agg(F.max(struct("run_id", "body", "detail")).alias("last"))
    sources = materialize(
        deduplicated.select(
            "link",
            "source_at",
            col("last.run_id").alias("source_run_id"),
            "last.detail",
        )
    )
    matched = adaptive_skew_join(
        failed_listings.drop("detail"),
        _find_nearest_capture_times(failed_listings, sources),
        ["link", "started_at"],
    )
    backfilled = materialize(
        adaptive_skew_join(matched, sources, ["link", "source_at"])
    )
    provenance = backfilled.select(*LISTING_KEY, "source_run_id", "source_at")
    return details.merge_fields(backfilled).join(provenance, list(LISTING_KEY))


def _find_nearest_capture_times(
    failed_listings: DataFrame, sources: DataFrame
) -> DataFrame:
    """Find each search's nearest capture time, comparing only the previous and next capture in the ad's timeline."""
    searches = failed_listings.select(
        "link", col("started_at").alias("at"), lit(None).alias("captured")
    ).distinct()
    timeline = OrderedGroups.of(
        searches.union(sources.select("link", "source_at", "source_at")),
        ["link"],
        ["at", "captured"],
    )
    event_at, prev_at, next_at, captured_at = map(
        col, ("at", "before", "after", "captured")
    )
    nearest_at = when(
        next_at.isNull() | (event_at - prev_at < next_at - event_at), prev_at
    ).otherwise(next_at)
    scanned = timeline.scan(
        previous={"before": captured_at}, following={"after": captured_at}
    ).rows
    return scanned.where(captured_at.isNull()).select(
        "link", event_at.alias("started_at"), nearest_at.alias("source_at")
    )
