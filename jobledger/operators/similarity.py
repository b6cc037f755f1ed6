"""Exact nearest-neighbour search over jobs by the Jaccard similarity of their skill sets.

For a given shared subset, the shortest sets containing it are the most similar to any other such set.
Keeping only the few shortest per subset is therefore sufficient, and cost scales with the number of sets
rather than pairs. The rare sets with too many subsets use a prefix-filtered similarity join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from jobledger.functions.columns import once
from jobledger.operators.skew import (
    salted_join,
    get_shuffle_partitions,
    adaptive_skew_join,
    top_per_group,
)
from jobledger.operators.skill_sets import (
    sort_skills_by_rarity,
    rank_skills_by_rarity,
    with_set_id,
    with_set_key,
)
from jobledger.sources.scratch import materialize

MAX_ENUMERATED_SKILLS = 12

_INITIAL_CANDIDATE_FACTOR = 4
_SET_PAIR_KEY = ["set_id", "other_set"]


def find_similar_jobs(
    jobs: DataFrame,
    size: int = 5,
    min_similarity: float = 0.5,
    max_enumerated: int = MAX_ENUMERATED_SKILLS,
) -> DataFrame:
    """Return up to `size` neighbours for each `job_id` with `skills`, as `other_job_id`, `place` and `similarity`."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    # Keep one extra neighbour because self-matches are only removed in the last step.
    k = size + 1
    jobs = materialize(with_set_key(jobs).select("job_id", "set_key", "skills"))
    sets = with_set_id(
        top_per_group(jobs, ["set_key"], ["job_id"], k)
        .groupBy("set_key")
        .agg(first("skills").alias("skills"), collect_list("job_id").alias("members"))
    )
    short_set_pairs = _find_pairs_by_subset(sets, k, min_similarity, max_enumerated)
    nearest_sets = _merge_long_set_neighbours(
        short_set_pairs, sets, k, min_similarity, max_enumerated
    )

    members = sets.select(
        col("set_id").alias("other_set"), explode("members").alias("other_job_id")
    )
    neighbour = struct(-col("similarity"), "other_job_id", "similarity")
    neighbours = (
        adaptive_skew_join(nearest_sets, members, ["other_set"])
        .groupBy("set_id")
        .agg(F.slice(sort_array(collect_list(neighbour)), 1, k).alias("neighbours"))
        .join(sets.select("set_id", "set_key"), "set_id")
    )
    other_jobs = F.slice(
        F.filter("neighbours", lambda other: other["other_job_id"] != col("job_id")),
        1,
        size,
    )
    return (
        salted_join(jobs, neighbours, ["set_key"], spread_by=["job_id"])
        .select("job_id", posexplode(other_jobs).alias("at", "other"))
        .select(
            "job_id",
            "other.other_job_id",
            (col("at") + 1).alias("place"),
            "other.similarity",
        )
    )


def _jaccard(intersection_size: Column, size: Column, other_size: Column) -> Column:
    return intersection_size / (size + other_size - intersection_size)


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = pairs.groupBy(*_SET_PAIR_KEY).agg(
        F.max("similarity").alias("similarity")
    )
    return top_per_group(deduplicated, ["set_id"], [desc("similarity"), "other_set"], k)


def _find_pairs_by_subset(
    sets: DataFrame, k: int, min_similarity: float, max_skills: int
) -> DataFrame:
    """Return candidate pairs of short sets, including each set's `k` nearest neighbours with exact similarity.

    A pair also appears with lower scores under proper subsets of its intersection. A candidate pruned from
    the top-k list for the full intersection ranks below every set on that list.
    """
    size, mask = col("size"), col("mask")

    def hash_skills(seed: int) -> Column:
        return transform("skills", lambda skill: xxhash64(lit(seed), skill))

    def hash_subset(hash_col: str) -> Column:
        return expr(
            " ^ ".join(
                f"if(bit_get(mask, {i}) = 1, {hash_col}[{i}], 0)"
                for i in range(max_skills)
            )
        )

    # Each subset is keyed by the XOR of its skill hashes, a 128-bit value stored in two 64-bit columns.
    hash_cols = ["high", "low"]
    subsets = (
        sets.withColumns(
            {"size": F.size("skills"), "high": hash_skills(1), "low": hash_skills(2)}
        )
        .where(size <= max_skills)
        .repartition(get_shuffle_partitions(sets), "set_id")
        .withColumn(
            "mask", explode(sequence(lit(1), F.pow(lit(2), size).cast("int") - 1))
        )
        .withColumn("shared", bit_count(mask))
        .where(col("shared") / size >= min_similarity)
        .select(
            *(hash_subset(hash_col).alias(hash_col) for hash_col in hash_cols),
            "set_id",
            "size",
            "shared",
        )
    )
    # Subsets dominate the row count, so rank and pair their containing sets with a single shuffle and sort.
    subset_window = Window.partitionBy(*hash_cols).orderBy("size", "set_id")
    candidate = struct(col("set_id").alias("other_set"), size.alias("other_size"))
    unbounded_window = subset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shortest = collect_list(when(col("place") <= k, candidate)).over(unbounded_window)
    ranked = subsets.withColumn("place", row_number().over(subset_window)).withColumn(
        "shortest", shortest
    )
    similarity = _jaccard(col("shared"), size, col("other_size"))
    is_non_redundant = (col("set_id") != col("other_set")) | (col("shared") == size)
    pairs = ranked.select("*", inline("shortest")).where(
        (similarity >= min_similarity) & is_non_redundant
    )
    return pairs.select(*_SET_PAIR_KEY, similarity.alias("similarity"))


def _merge_long_set_neighbours(
    short_set_pairs: DataFrame,
    sets: DataFrame,
    k: int,
    min_similarity: float,
    max_short_size: int,
) -> DataFrame:
    """Return each set's `k` nearest neighbours, including pairs with a set longer than `max_short_size`.

    Similar sets share one of their rarest skills, and the suffix length from that skill (`left`) gives an
    upper bound on their similarity (Xiao et al., "Top-k Set Similarity Joins", 2009). A first pass scores a
    few candidates per skill to establish a threshold for each set. A second pass scores all candidates
    that could exceed it, which leaves very few in a large cluster of near-duplicates.
    """
    size, suffix_size, other_size, other_suffix_size = map(
        col, ("size", "left", "other_size", "other_left")
    )
    eligible_sets = sets.where(
        F.size("skills") / (max_short_size + 1) >= min_similarity
    )
    ranked = materialize(
        sort_skills_by_rarity(eligible_sets, rank_skills_by_rarity(eligible_sets))
    )
    probes = (
        ranked.select("*", posexplode("ranked").alias("at", "skill"))
        .select("skill", "set_id", "size", (size - col("at")).alias("left"))
        .where(suffix_size / size >= min_similarity)
    )
    postings = probes.toDF("skill", "other_set", "other_size", "other_left")

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        other_sets = ranked.toDF("other_set", "other_size", "other_ranked")
        pairs = adaptive_skew_join(
            candidates.select(_SET_PAIR_KEY).distinct(), ranked, ["set_id"]
        )
        similarity = _jaccard(
            F.size(array_intersect("ranked", "other_ranked")), size, other_size
        )
        scored = adaptive_skew_join(pairs, other_sets, ["other_set"]).select(
            *_SET_PAIR_KEY, once(similarity).alias("similarity")
        )
        return scored.where(col("similarity") >= min_similarity)

    initial_postings = top_per_group(
        postings, ["skill"], ["other_set"], _INITIAL_CANDIDATE_FACTOR * k
    )
    first_pass = verify_candidates(
        adaptive_skew_join(
            probes.where(size > max_short_size), initial_postings, ["skill"]
        )
    )
    initial_top_k = materialize(_top_k_neighbours(short_set_pairs.union(first_pass), k))

    thresholds = initial_top_k.where(col("place") == k).select(
        "set_id", col("similarity").alias("bar")
    )
    posting_groups = postings.drop("other_set").distinct()
    upper_bound = _jaccard(least(suffix_size, other_suffix_size), size, other_size)
    above_threshold = adaptive_skew_join(
        probes.join(thresholds, "set_id", "left"), posting_groups, ["skill"]
    ).where(
        (greatest(size, other_size) > max_short_size)
        & (upper_bound >= min_similarity)
        & (upper_bound > coalesce("bar", lit(0.0)))
    )
    second_pass = verify_candidates(
        adaptive_skew_join(above_threshold, postings, posting_groups.columns)
    )
    return _top_k_neighbours(initial_top_k.drop("place").union(second_pass), k)
