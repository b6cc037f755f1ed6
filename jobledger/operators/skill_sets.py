"""Deduplicate jobs by skill set so that matching runs once per distinct set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    monotonically_increasing_id,
    size,
    sort_array,
)

from jobledger.functions.items import join_items
from jobledger.functions.text import digest
from jobledger.operators.skew import lookup_join
from jobledger.sources.scratch import materialize


def with_set_key(jobs: DataFrame) -> DataFrame:
    """Add `set_key`, an order-independent hash of `skills`."""
    return jobs.withColumn("set_key", digest(join_items(sort_array("skills"))))


def _with_monotonic_id(df: DataFrame, order: Sequence[str], id_col: str) -> DataFrame:
    """Add IDs that increase, with gaps, in `order`. They depend on partitioning, so the result is materialized."""
    return materialize(
        df.orderBy(*order).withColumn(id_col, monotonically_increasing_id())
    )


def with_set_id(sets: DataFrame) -> DataFrame:
    """Assign each distinct `set_key` a numeric `set_id` that preserves sort order and is much cheaper to shuffle."""
    return _with_monotonic_id(sets, ["set_key"], "set_id")


def rank_skills_by_rarity(df: DataFrame) -> DataFrame:
    """Return each distinct `skill` in the `skills` column with a unique `rank`. Rarer skills have lower ranks."""
    counts = df.select(explode("skills").alias("skill")).groupBy("skill").count()
    return _with_monotonic_id(counts, ["count", "skill"], "rank").drop("count")


def sort_skills_by_rarity(
    sets: DataFrame, ranks: DataFrame, key: str = "set_id"
) -> DataFrame:
    """For each `key`, return the `size` of its `skills` and their sorted ranks as `ranked`, omitting unranked skills.

    `ranks` comes from `rank_skills_by_rarity`. Sets with high overlap share a skill early in this order,
    which keeps the few very common skills out of the joins.
    """
    mentions = sets.select(
        key, size("skills").alias("size"), explode("skills").alias("skill")
    )
    sorted_ranks = sort_array(collect_list("rank"))
    return (
        lookup_join(mentions, ranks, ["skill"])
        .groupBy(key, "size")
        .agg(sorted_ranks.alias("ranked"))
    )
