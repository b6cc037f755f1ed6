"""Skill demand reports: weekly trends, top skills, co-occurring pairs and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from jobledger.functions.dates import week_start
from jobledger.functions.items import join_items
from jobledger.functions.text import digest, or_unknown
from jobledger.operators.records import get_jobs_with_skills
from jobledger.operators.skew import adaptive_skew_join, top_per_group
from jobledger.sources.scratch import materialize


def _count_skill_demand(
    jobs: DataFrame, segment_col: str
) -> tuple[DataFrame, DataFrame]:
    """Count `jobs` per segment and skill, and `all_jobs` per segment, in a single pass over the jobs."""
    mentions = jobs.select(segment_col, posexplode("skills").alias("at", "skill"))
    counts = materialize(
        mentions.groupBy(segment_col, "skill").agg(
            count("*").alias("jobs"), count_if(col("at") == 0).alias("firsts")
        )
    )
    return counts.drop("firsts"), counts.groupBy(segment_col).agg(
        F.sum("firsts").alias("all_jobs")
    )


def skill_demand_weekly(saved_jobs: DataFrame) -> DataFrame:
    """Return each skill's share of the jobs first seen in a week, and its week-over-week change."""
    counts, weekly_totals = _count_skill_demand(
        get_jobs_with_skills(saved_jobs).withColumn(
            "week_start", week_start("first_seen")
        ),
        "week_start",
    )
    next_week = date_add("week_start", 7).alias("week_start")
    # `weekly_totals` has one row per calendar week, so it is small enough to broadcast.
    shares = counts.join(broadcast(weekly_totals), "week_start").withColumn(
        "share", col("jobs") / col("all_jobs")
    )
    previous_shares = shares.select(
        next_week, "skill", col("share").alias("share_before")
    )
    comparable_weeks = weekly_totals.select(
        next_week, lit(0.0).alias("share_if_absent")
    )
    share_change = col("share") - coalesce("share_before", "share_if_absent")
    return (
        shares.join(previous_shares, ["week_start", "skill"], "left")
        .join(broadcast(comparable_weeks), "week_start", "left")
        .select(
            "week_start", "skill", "jobs", "share", share_change.alias("share_change")
        )
    )


def top_skills(saved_jobs: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` most requested skills per classification, with their share of its jobs."""
    jobs = get_jobs_with_skills(saved_jobs, "classification").withColumn(
        "classification", or_unknown("classification")
    )
    counts, totals = _count_skill_demand(jobs, "classification")
    ranked_skills = top_per_group(
        counts, ["classification"], [desc("jobs"), "skill"], top_n
    ).join(totals, "classification")
    share = col("jobs") / col("all_jobs")
    return ranked_skills.select(
        "classification", "place", "skill", "jobs", share.alias("share")
    )


def _build_baskets(saved_jobs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct sorted skill sets (`rest`) with their `jobs` counts, and the total job count."""
    skill_sets = (
        get_jobs_with_skills(saved_jobs)
        .groupBy(sort_array("skills").alias("rest"))
        .agg(count("*").alias("jobs"))
    )
    baskets = materialize(skill_sets).withColumn(
        "bundle", array().cast("array<string>")
    )
    return baskets, baskets.agg(F.sum("jobs")).first()[0] or 0


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Emit one row per skill in `rest`, appending it to `bundle` and keeping only the later skills in `rest`."""
    return itemsets.select("*", posexplode("rest").alias("at", "skill")).select(
        array_append("bundle", col("skill")).alias("bundle"),
        F.slice("rest", col("at") + 2, size("rest")).alias("rest"),
        "jobs",
    )


def _find_frequent_itemsets(itemsets: DataFrame, min_jobs: int) -> DataFrame:
    return (
        itemsets.groupBy("bundle")
        .agg(F.sum("jobs").alias("jobs"))
        .where(col("jobs") >= min_jobs)
    )


def _prune_rare_skills(baskets: DataFrame, frequent_skills: DataFrame) -> DataFrame:
    """Restrict baskets to `frequent_skills`. Long skill lists mostly hold made-up skills that occur only once."""
    mentions = baskets.select(
        digest(join_items("rest")).alias("basket"),
        "jobs",
        explode("rest").alias("skill"),
    )
    frequent_mentions = adaptive_skew_join(
        mentions,
        frequent_skills.select(col("bundle")[0].alias("skill")),
        ["skill"],
        "left_semi",
    )
    pruned = frequent_mentions.groupBy("basket", "jobs").agg(
        sort_array(collect_list("skill")).alias("rest")
    )
    return pruned.select("rest", "jobs", array().cast("array<string>").alias("bundle"))


def skill_pairs(saved_jobs: DataFrame, min_jobs: int) -> DataFrame:
    """Return skill pairs that co-occur in at least `min_jobs` jobs, with confidence in both directions and lift."""
    baskets, total_jobs = _build_baskets(saved_jobs)
    frequent_skills = _find_frequent_itemsets(_extend_itemsets(baskets), min_jobs)
    pairs = _find_frequent_itemsets(
        _extend_itemsets(
            _extend_itemsets(_prune_rare_skills(baskets, frequent_skills))
        ),
        min_jobs,
    )
    pairs = pairs.select(
        col("bundle")[0].alias("skill_a"), col("bundle")[1].alias("skill_b"), "jobs"
    )
    for side in "ab":
        skill_counts = frequent_skills.select(
            col("bundle")[0].alias(f"skill_{side}"),
            col("jobs").cast("double").alias(side),
        )
        pairs = adaptive_skew_join(pairs, skill_counts, [f"skill_{side}"])
    pair_count = col("jobs")
    count_a = col("a")
    count_b = col("b")
    return pairs.select(
        "skill_a",
        "skill_b",
        "jobs",
        (pair_count / count_a).alias("b_given_a"),
        (pair_count / count_b).alias("a_given_b"),
        (pair_count * float(total_jobs) / (count_a * count_b)).alias("lift"),
    )


def skill_bundles(
    saved_jobs: DataFrame, max_skills: int, min_jobs: int, min_support: float
) -> DataFrame:
    """Mine frequent itemsets of two to `max_skills` skills with a level-wise, Apriori-style search.

    Only frequent itemsets are extended. FP-growth cannot limit itemset size, so it would enumerate every
    subset of a long model reply for a job that was reposted a few times.
    """
    if max_skills < 2:
        raise ValueError("A bundle has at least two skills")
    baskets, total_jobs = _build_baskets(saved_jobs)
    min_count = max(min_jobs, math.ceil(Fraction(str(min_support)) * total_jobs))
    prefixes = _extend_itemsets(
        materialize(
            _prune_rare_skills(
                baskets, _find_frequent_itemsets(_extend_itemsets(baskets), min_count)
            )
        )
    )
    levels = []
    for _ in range(2, max_skills + 1):
        candidates = _extend_itemsets(prefixes)
        levels.append(materialize(_find_frequent_itemsets(candidates, min_count)))
        prefixes = adaptive_skew_join(candidates, levels[-1], ["bundle"], "left_semi")
    return reduce(DataFrame.unionByName, levels).select(
        join_items("bundle").alias("bundle"),
        size("bundle").alias("skill_count"),
        "jobs",
        try_divide("jobs", lit(total_jobs)).alias("support"),
    )
