"""Job change tracking: one current row per job, and each job's version history (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    greatest,
    least,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from jobledger.functions.text import digest
from jobledger.operators.ordering import OrderedGroups
from jobledger.operators.skew import adaptive_skew_join
from jobledger.sources.schemas import JOB_ATTRIBUTES, RECORD_ORDER

VERSIONED_FIELDS = ("title", "company", "location", "salary", "full_description")


def build_catalog_entries(sightings: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return each job's latest attributes, with `first_seen`, `last_seen` and its `sightings` count.

    `order` must start with the timestamp and uniquely identify a sighting, so duplicates are counted once.
    """
    timestamp_col = order[0]
    latest = sightings.groupBy("job_id").agg(
        max_by(struct(*JOB_ATTRIBUTES), struct(*order)).alias("latest")
    )
    stats = sightings.groupBy("job_id").agg(
        F.min(timestamp_col).alias("first_seen"),
        F.max(timestamp_col).alias("last_seen"),
        count_distinct(*order).alias("sightings"),
    )
    return latest.select("job_id", "latest.*").join(stats, "job_id")


def merge_entries(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the merged catalog entry and `action` for each incoming job. Stale records never overwrite attributes."""
    existing = col("old")
    is_stale = col("last_seen") < existing["last_seen"]
    is_unchanged = array(*JOB_ATTRIBUTES) == array(
        *(existing[name] for name in JOB_ATTRIBUTES)
    )
    action = (
        when(existing.isNull(), "inserted")
        .when(is_stale, "kept")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return incoming.join(
        stored.select("job_id", struct("*").alias("old")), "job_id", "left"
    ).select(
        "job_id",
        *(
            when(is_stale, existing[name]).otherwise(col(name)).alias(name)
            for name in JOB_ATTRIBUTES
        ),
        action.alias("action"),
        least("first_seen", existing["first_seen"]).alias("first_seen"),
        greatest("last_seen", existing["last_seen"]).alias("last_seen"),
        (col("sightings") + coalesce(existing["sightings"], lit(0))).alias("sightings"),
    )


def with_content_id(records: DataFrame) -> DataFrame:
    """Add `content_id`, a hash of all `VERSIONED_FIELDS` that treats null as a distinct value."""
    return records.withColumn("content_id", digest(to_json(array(*VERSIONED_FIELDS))))


def extract_sightings(records: DataFrame) -> DataFrame:
    """Select and deduplicate the columns needed for versioning: `job_id`, `RECORD_ORDER` and `content_id`."""
    return (
        with_content_id(records)
        .select("job_id", *RECORD_ORDER, "content_id")
        .distinct()
    )


def build_job_versions(sightings: DataFrame, contents: DataFrame) -> DataFrame:
    """Collapse a job's consecutive sightings with the same content into one version with a validity period.

    Only content hashes are sorted. The text fields are joined back at the end from `contents`, which can be
    any DataFrame with `job_id` and the `VERSIONED_FIELDS`.
    """
    numbered_sightings = OrderedGroups.of(sightings, ["job_id"], RECORD_ORDER).scan(
        totals={"sighting_no": lit(1)},
        overall={"all_sightings": lit(1)},
        previous={"content_before": col("content_id")},
    )
    version_starts = numbered_sightings.where(
        ~col("content_id").eqNullSafe(col("content_before"))
    ).scan(
        totals={"version_no": lit(1)},
        following={"valid_to": col("saved_at"), "next_start_no": col("sighting_no")},
    )
    distinct_contents = with_content_id(
        contents.select("job_id", *VERSIONED_FIELDS)
    ).dropDuplicates(["job_id", "content_id"])
    return adaptive_skew_join(
        version_starts.rows, distinct_contents, ["job_id", "content_id"]
    ).select(
        "job_id",
        col("version_no").cast("int"),
        *VERSIONED_FIELDS,
        col("saved_at").alias("valid_from"),
        "valid_to",
        (
            coalesce("next_start_no", col("all_sightings") + 1) - col("sighting_no")
        ).alias("sightings"),
    )
