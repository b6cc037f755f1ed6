"""Turn saved searches and fetch proxy responses into one page per run and URL."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    struct,
)

from jobledger.functions.columns import once
from jobledger.functions.envelopes import BAD_ENVELOPE, fetch_result
from jobledger.functions.text import digest
from jobledger.functions.urls import search_url
from jobledger.operators.pruning import split_possible_duplicates
from jobledger.operators.skew import (
    estimate_size_bytes,
    fits_broadcast,
    adaptive_skew_join,
)
from jobledger.settings import DEFAULTS, SITE, SearchDefaults, SiteProfile
from jobledger.sources.schemas import PAGE_KEY
from jobledger.sources.scratch import materialize

INSTANT_KEY = (*PAGE_KEY, "captured_at")
CAPTURE_KEY = (*INSTANT_KEY, "body_digest")
CAPTURE_KEY_SCHEMA = (
    "run_id string, url string, captured_at timestamp_ntz, body_digest binary"
)
SMALL_TABLE_BYTES = 64 << 20


def with_defaults(
    searches: DataFrame, defaults: SearchDefaults = DEFAULTS
) -> DataFrame:
    """Fill null search settings with their defaults."""
    return searches.fillna(asdict(defaults))


def search_requests(
    searches: DataFrame, site: SiteProfile = SITE, defaults: SearchDefaults = DEFAULTS
) -> DataFrame:
    """Explode each search into one row per `page` from 1 to `max_pages`, and add the page's `url`."""
    return (
        with_defaults(searches, defaults)
        .where(col("max_pages") >= 1)
        .withColumn("page", explode(sequence(lit(1), "max_pages")))
        .withColumn("url", search_url("query", "page", "daterange", site))
    )


def unwrap_responses(captures: DataFrame) -> DataFrame:
    """Add `html`, `error` and `http_status` columns parsed from each capture's `body`."""
    return captures.withColumn("_fetch", once(fetch_result("body"))).select(
        *captures.columns, "_fetch.*"
    )


def with_body_digest(captures: DataFrame) -> DataFrame:
    """Add a non-null `body_digest` so that captures can be deduplicated on `CAPTURE_KEY`."""
    return captures.withColumn("body_digest", coalesce(digest("body"), lit(b"")))


def latest_pages(captures: DataFrame) -> DataFrame:
    """Return the parsed latest capture for each run and URL, even if the fetch failed.

    Ties are broken by the greatest body, and parsing happens after deduplication. Most pages are fetched once
    and need no shuffle; only possible duplicates are shuffled. Tables up to `SMALL_TABLE_BYTES` are shuffled
    in full, which is faster than detecting duplicates first and gives the same result.
    """
    captures = captures.select(*INSTANT_KEY, "body")
    if estimate_size_bytes(captures) <= SMALL_TABLE_BYTES:
        latest_captures = _get_latest_captures(captures)
    else:
        unique_captures, possible_duplicates = split_possible_duplicates(
            captures, PAGE_KEY
        )
        latest_captures = unique_captures.unionByName(
            _get_latest_captures(possible_duplicates)
        )
    return unwrap_responses(latest_captures).drop("body")


def _get_latest_captures(captures: DataFrame) -> DataFrame:
    """Keep the latest capture per page. Unlike a window, an aggregate combines duplicates before the shuffle."""
    latest_captures = captures.groupBy(*PAGE_KEY).agg(
        F.max(struct("captured_at", "body")).alias("winner")
    )
    return latest_captures.select(*PAGE_KEY, "winner.*")


def count_attempts(captures: DataFrame) -> DataFrame:
    """Count distinct captures per run and URL as `attempts`."""
    attempt_count = count_distinct("captured_at", "body_digest")
    return (
        with_body_digest(captures)
        .groupBy(*PAGE_KEY)
        .agg(attempt_count.alias("attempts"))
    )


def bad_envelopes(captures: DataFrame) -> DataFrame:
    """Return captures with a malformed response envelope, as opposed to a reported fetch failure."""
    return captures.where(fetch_result("body")["error"].eqNullSafe(BAD_ENVELOPE))


def join_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Left join requests to pages on run and URL. Page columns are null for unmatched requests."""
    return adaptive_skew_join(requests, pages, PAGE_KEY, "left")


def with_tiebreak(
    fetches: DataFrame,
    captures: DataFrame | Callable[[DataFrame], DataFrame],
    outcome: str,
) -> DataFrame:
    """Add a `tiebreak` sort key that orders fetches with the same run, URL and timestamp by body.

    `fetches` has one row per `CAPTURE_KEY` and no bodies. Bodies are read from `captures` only when
    tied fetches differ in `outcome`; otherwise any deterministic order gives the same result. `captures`
    may also be a function that returns the captures for the tied fetches.
    """
    has_conflict = F.min(struct(outcome)) != F.max(struct(outcome))
    tied_keys = materialize(
        fetches.groupBy(*INSTANT_KEY)
        .agg(has_conflict.alias("differ"))
        .where("differ")
        .drop("differ")
    )
    tied_fetches = adaptive_skew_join(fetches, tied_keys, INSTANT_KEY, "left_semi")
    if not isinstance(captures, DataFrame):
        captures = captures(tied_fetches)
    key = list(CAPTURE_KEY)
    if fits_broadcast(tied_keys):
        bodies = with_body_digest(
            captures.join(broadcast(tied_keys), list(INSTANT_KEY), "left_semi")
        ).dropDuplicates(key)
    else:
        # All bodies have to be shuffled, so deduplicate before the join.
        bodies = (
            with_body_digest(captures)
            .dropDuplicates(key)
            .join(tied_fetches, key, "left_semi")
        )
    joined = fetches.join(bodies.select(*key, "body"), key, "left")
    return joined.withColumn("tiebreak", struct("body", "body_digest")).drop("body")
