"""The jobs that best fit each sheet's owner. The result is exact.

A job needs two of the owner's skills, so owners and skill sets meet on a pair of skills. Each entry
of that index knows the best fit it can still lead to. A first look at the most promising entries per
pair gives every sheet a fit to beat, and a second look reads all the entries that could beat it.
Candidates are scored where they meet, so no list of skills is shuffled once per candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
)

from jobledger.concurrency import run_concurrently
from jobledger.functions.columns import once
from jobledger.functions.items import normalize_skills
from jobledger.operators.ordering import OrderedGroups
from jobledger.operators.skew import (
    hint_shuffle_join,
    adaptive_skew_join,
    top_per_group,
)
from jobledger.operators.skill_sets import (
    sort_skills_by_rarity,
    rank_skills_by_rarity,
    with_set_id,
    with_set_key,
)
from jobledger.sources.scratch import materialize, materialize_all

_SKILL_PAIR_KEY = ["skill_a", "skill_b"]
_CANDIDATE_KEY = ["sheet_id", "set_id"]


def match_jobs_to_sheets(
    jobs: DataFrame, sheets: DataFrame, tracker: DataFrame, size: int = 10
) -> DataFrame:
    """Per sheet: up to `size` of the `jobs` (`job_id`, `url`, `skills`) that it does not track yet.

    `met` counts the job's skills that the owner has, at least two, and `fit` is their share.
    """
    jobs = with_set_key(jobs).select("set_key", "job_id", "url", "skills")
    by_set = OrderedGroups.of(jobs, ["set_key"], ["job_id"])
    typed = sheets.select("sheet_id", normalize_skills("skills").alias("skills"))
    tracked = tracker.select("sheet_id", "url").distinct()
    distinct, ranks, taken = run_concurrently(
        jobs.sparkSession,
        lambda: with_set_id(
            by_set.rows.select("set_key", "skills").dropDuplicates(["set_key"])
        ),
        lambda: rank_skills_by_rarity(typed),
        lambda: materialize(_count_tracked_members(by_set.rows, tracked)),
    )
    owners, sets = materialize_all(
        sort_skills_by_rarity(typed, ranks, "sheet_id").select(
            "sheet_id", col("ranked").alias("skills")
        ),
        sort_skills_by_rarity(distinct, ranks),
    )
    keys = distinct.select("set_id", "set_key")
    exhausted = adaptive_skew_join(
        taken.where(col("taken") == col("members")), keys, ["set_key"]
    )
    best_sets = adaptive_skew_join(
        _select_top_skill_sets(sets, owners, exhausted, size), keys, ["set_id"]
    )

    # Among a set's first `size + taken` members there are enough that the sheet does not have.
    needed = sequence(lit(1).cast("bigint"), coalesce("taken", lit(0)) + size)
    slots = best_sets.join(taken, ["sheet_id", "set_key"], "left").withColumn(
        "member_no", explode(needed)
    )
    members = by_set.scan(totals={"member_no": lit(1)}).rows
    offers = adaptive_skew_join(slots, members, ["set_key", "member_no"]).join(
        tracked, ["sheet_id", "url"], "left_anti"
    )
    best = top_per_group(offers, ["sheet_id"], [desc("fit"), "job_id"], size)
    return best.select("sheet_id", "job_id", "place", "met", "fit")


def _count_tracked_members(jobs: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per sheet and skill set: how many of the set's `members` the sheet has `taken` already."""
    per_url = jobs.groupBy("url", "set_key").count()
    taken = (
        adaptive_skew_join(tracked.distinct(), per_url, ["url"])
        .groupBy("sheet_id", "set_key")
        .agg(F.sum("count").alias("taken"))
    )
    return adaptive_skew_join(
        taken, jobs.groupBy("set_key").agg(count("*").alias("members")), ["set_key"]
    )


def _explode_skill_pairs(rows: DataFrame, skills: str) -> DataFrame:
    """One row per two of a row's skills, with `after`, the number of skills that follow the second."""
    seconds = rows.select("*", posexplode(skills).alias("at", "second"))
    pairs = seconds.withColumn("first", explode(F.slice(skills, 1, col("at"))))
    added = {
        "skill_a": least("first", "second"),
        "skill_b": greatest("first", "second"),
        "after": F.size(skills) - col("at") - 1,
    }
    return pairs.withColumns(added).drop(skills, "at", "first", "second")


def _select_top_skill_sets(
    sets: DataFrame, owners: DataFrame, exhausted: DataFrame, size: int
) -> DataFrame:
    """Per sheet: the `size` best-fitting skill sets that still have a job to offer it."""
    index = hint_shuffle_join(_explode_skill_pairs(sets, "ranked"))
    probes = _explode_skill_pairs(owners, "skills").withColumnRenamed(
        "after", "owned_after"
    )

    def best_fit(further_skills: Column) -> Column:
        """If a pair is the first two skills that both sides have, only those after it can add to the fit."""
        return (2 + further_skills) / col("size")

    def scored(asking: DataFrame, entries: DataFrame, on: list[str]) -> DataFrame:
        """The sets that owners meet among `entries`, but for those that fall short of their `bar`."""
        with_owned = hint_shuffle_join(
            adaptive_skew_join(
                asking.select(*on, "sheet_id", "bar"), owners, ["sheet_id"]
            )
        )
        compared = adaptive_skew_join(
            with_owned, adaptive_skew_join(entries, sets.drop("size"), ["set_id"]), on
        )
        counted = compared.withColumn(
            "met", once(F.size(array_intersect("ranked", "skills")))
        )
        fitting = counted.withColumn("fit", col("met") / col("size")).where(
            col("fit") >= col("bar")
        )
        return fitting.select(*_CANDIDATE_KEY, "met", "fit")

    def best_of(offers: DataFrame) -> DataFrame:
        """One shuffle by sheet serves to drop exhausted sets, repeats and all but the best."""
        gone = exhausted.groupBy("sheet_id").agg(collect_list("set_id").alias("gone"))
        in_order = Window.partitionBy("sheet_id").orderBy(desc("fit"), "set_id")
        place = dense_rank().over(in_order)
        ranked = offers.withColumn("place", place).join(gone, "sheet_id", "left")
        near = ranked.where(col("place") <= size + coalesce(array_size("gone"), lit(0)))
        available = near.where(
            ~array_contains("gone", col("set_id")).eqNullSafe(True)
        ).select(offers.columns)
        return top_per_group(
            available.distinct(), ["sheet_id"], [desc("fit"), "set_id"], size
        )

    promising = top_per_group(
        index, _SKILL_PAIR_KEY, [best_fit(col("after")).desc(), "size", "set_id"], size
    )
    asked_for = promising.join(
        hint_shuffle_join(probes.select(_SKILL_PAIR_KEY).distinct()),
        _SKILL_PAIR_KEY,
        "left_semi",
    )
    promising = materialize(asked_for.select(*_SKILL_PAIR_KEY, "set_id", "size"))
    answered = adaptive_skew_join(
        probes,
        promising.select(_SKILL_PAIR_KEY).distinct(),
        _SKILL_PAIR_KEY,
        "left_semi",
    )
    first_look = materialize(
        best_of(
            scored(answered.withColumn("bar", lit(0.0)), promising, _SKILL_PAIR_KEY)
        )
    )

    bars = first_look.where(col("place") == size).select(
        "sheet_id", col("fit").alias("bar")
    )
    # Nothing beats a perfect fit.
    hopeful = (
        probes.join(bars, "sheet_id", "left").fillna({"bar": 0.0}).where(col("bar") < 1)
    )
    levels = index.drop("set_id").distinct()
    reachable = adaptive_skew_join(hopeful, levels, _SKILL_PAIR_KEY)
    above_bar = materialize(
        reachable.where(best_fit(least("after", "owned_after")) > col("bar"))
    )
    contenders = adaptive_skew_join(
        index, above_bar.select(levels.columns).distinct(), levels.columns, "left_semi"
    )
    return best_of(
        scored(above_bar, contenders, levels.columns).union(first_look.drop("place"))
    ).drop("place")
