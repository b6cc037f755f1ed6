"""Sharding by balanced label propagation (Ugander and Backstrom, 2013), using only DataFrame operations.

Linked documents are grouped by their minimum neighbour id for the initial assignment, so nearby documents start
in the same shard. In each iteration, a document proposes a move to the shard that holds most of its neighbours.
Proposals are aggregated into a bounded number of move groups, and the best groups that fit the shard quotas are
applied, with opposite moves freeing capacity for each other. Unlinked documents do not affect the edge cut, so
they are assigned last to balance shard sizes.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate, chain, count
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from jobledger.concurrency import run_concurrently
from jobledger.operators.ordering import OrderedGroups, number_rows
from jobledger.operators.skew import adaptive_skew_join
from jobledger.sources.scratch import materialize

log = logging.getLogger(__name__)

# Maximum number of rows in the quota table, unless `_GRADES` rows per pair of shards is larger.
MAX_MOVE_GROUPS = 1 << 16

# Moves are grouped into separate buckets by gain: 1, 2-3, 4-7, and 8 or more links.
_GRADES = 4
_LINKED, _LARGE, _SMALL = range(3)


def links_within_groups(members: DataFrame, group_col: str) -> DataFrame:
    """Link each `doc_id` to the minimum id in its group, as `other_id`. Rows with a null `group_col` get no links."""
    members = members.select("doc_id", col(group_col).alias("group"))
    id_bounds = members.groupBy("group").agg(
        F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last")
    )
    linked = adaptive_skew_join(
        members, id_bounds.where(col("other_id") < col("last")), ["group"]
    )
    return linked.where(col("doc_id") != col("other_id")).select("doc_id", "other_id")


def assign_shards(
    nodes: DataFrame, links: DataFrame, num_shards: int, *, slack: float = 0.05
) -> DataFrame:
    """Assign each of the `nodes` (`doc_id`, `size`) a `shard` and a contiguous, zero-based `slot` within it.

    Balances shard sizes while keeping few `links` (`doc_id`, `other_id`) across shards. Linked documents may
    fill a shard up to the mean shard size or `slack` above the mean linked size per shard, whichever is larger.
    Only the initial assignment can exceed this capacity, and by less than one document. A group larger than a
    shard is split, but a single document never is. There is no iteration limit: propagation stops when no move
    group with a positive gain fits its target and the best swap between two full shards does not help either.

    Null or negative sizes are treated as 0. Rows with a null id are dropped, and duplicate ids are deduplicated
    to their maximum size. Links are undirected and deduplicated; self-links and links to null or unknown ids do
    not count towards the edge cut. Ties are broken by id hashes, so the result does not depend on input order
    or partitioning. Other columns are dropped, and empty input produces an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    valid_links = links.where(col("doc_id") != col("other_id"))
    both_directions = explode(
        create_map("doc_id", "other_id", "other_id", "doc_id")
    ).alias("doc_id", "other_id")
    edges = materialize(valid_links.select(both_directions).distinct())
    nodes = materialize(_with_anchors(nodes, edges))

    size = col("size")
    linked_size = when(isnotnull("anchor"), col("size"))
    metrics = nodes.agg(
        F.sum(size), F.count("*"), F.sum(linked_size), F.max(linked_size)
    ).first()
    total_bytes, num_docs, linked_bytes, max_linked_size = (
        metric or 0 for metric in metrics
    )
    clusters = (
        nodes.where(isnotnull("anchor"))
        .groupBy("anchor")
        .agg(F.sum(size).alias("size"))
    )
    ranked, max_cluster_size = run_concurrently(
        nodes.sparkSession,
        lambda: materialize(_rank_within_tiers(nodes, total_bytes / max(num_docs, 1))),
        lambda: clusters.agg(F.max(size)).first()[0] or 0,
    )

    # Fill shards only as far as the largest cluster requires, leaving enough headroom for later moves.
    capacity = max(total_bytes, linked_bytes * (1 + slack)) / num_shards
    quota = max(
        linked_bytes / num_shards,
        min(max_cluster_size, capacity / (1 + slack), capacity - max_linked_size),
    )
    initial = _assign_by_byte_quota(
        ranked.where(col("tier") == _LINKED), [quota] * num_shards
    ).select("doc_id", "size", "shard")
    assigned = _propagate_labels(
        initial,
        edges,
        [capacity - stats.size for stats in _collect_shard_stats(initial, num_shards)],
    )
    return _balance_and_assign_slots(assigned, ranked, num_shards)


def _with_anchors(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Deduplicate nodes by `doc_id` and add `anchor`: the minimum id of a node and its neighbours, or null if unlinked."""
    sized = nodes.select(
        "doc_id", greatest(col("size").cast("long"), lit(0)).alias("size")
    )
    grouped = sized.unionByName(edges, allowMissingColumns=True).groupBy("doc_id")
    anchor = when(
        F.count("other_id") > 0, least(F.min("other_id"), col("doc_id"))
    ).alias("anchor")
    return grouped.agg(F.max("size").alias("size"), anchor).dropna(
        subset=["doc_id", "size"]
    )


def _rank_within_tiers(nodes: DataFrame, mean_size: float) -> DataFrame:
    """Order each `tier` by hash, keeping clusters contiguous, and add a `rank` and the cumulative bytes as `end`."""
    tier = (
        when(isnotnull("anchor"), _LINKED)
        .when(col("size") > mean_size, _LARGE)
        .otherwise(_SMALL)
    )
    hashed = nodes.select(
        "doc_id",
        "size",
        tier.alias("tier"),
        xxhash64(coalesce("anchor", "doc_id")).alias("draw"),
    )
    totals = {"end": col("size"), "rank": lit(1)}
    return (
        OrderedGroups.of(hashed, ["tier"], ["draw", "doc_id"])
        .scan(totals=totals)
        .rows.drop("draw")
    )


def _assign_by_byte_quota(ranked: DataFrame, quotas: Sequence[float]) -> DataFrame:
    """Assign each document to the shard whose cumulative byte quota range contains the document's midpoint."""
    bounds = lit(list(accumulate(quotas))[:-1]).cast("array<double>")
    midpoint = col("end") - col("size") / 2
    return ranked.withColumn(
        "shard", F.size(F.filter(bounds, lambda bound: bound <= midpoint))
    )


class _ShardStats(NamedTuple):
    size: int = 0
    documents: int = 0


def _collect_shard_stats(assigned: DataFrame, num_shards: int) -> list[_ShardStats]:
    by_shard = {
        shard: stats
        for shard, *stats in _collect_small_aggregate(
            assigned.groupBy("shard").agg(F.sum("size"), F.count("*"))
        )
    }
    return [_ShardStats(*by_shard.get(shard, ())) for shard in range(num_shards)]


def _collect_small_aggregate(aggregated: DataFrame) -> list[Row]:
    """Collect an aggregate with few enough groups for a single task to merge the partial sums."""
    return aggregated.coalesce(1).collect()


def _balance_and_assign_slots(
    assigned: DataFrame, ranked: DataFrame, num_shards: int
) -> DataFrame:
    """Fill the least loaded shards to an equal size with unlinked documents, large before small, and assign slots."""
    numbered, shard_stats, bytes_per_tier = run_concurrently(
        assigned.sparkSession,
        lambda: number_rows(assigned, ["shard"], ["doc_id"], "slot").withColumn(
            "slot", col("slot") - 1
        ),
        lambda: _collect_shard_stats(assigned, num_shards),
        lambda: ranked.agg(
            *(F.max(when(col("tier") == tier, col("end"))) for tier in (_LARGE, _SMALL))
        ).first(),
    )
    for tier, tier_bytes in zip((_LARGE, _SMALL), bytes_per_tier):
        if tier_bytes is None:
            continue
        loads = [stats.size for stats in shard_stats]
        target_size = min(
            (tier_bytes + prefix_sum) / num_filled
            for num_filled, prefix_sum in enumerate(accumulate(sorted(loads)), 1)
        )
        tier_docs = _assign_by_byte_quota(
            ranked.where(col("tier") == tier),
            [max(target_size - load, 0.0) for load in loads],
        )
        tier_stats = _collect_shard_stats(tier_docs, num_shards)
        # Each shard receives consecutive ranks, so an offset maps them to its next free slots.
        first_ranks = accumulate((added.documents for added in tier_stats), initial=1)
        slot_offsets = lit(
            [
                stats.documents - first_rank
                for stats, first_rank in zip(shard_stats, first_ranks)
            ]
        )
        numbered = numbered.union(
            tier_docs.select(
                "doc_id", "size", "shard", col("rank") + slot_offsets[col("shard")]
            )
        )
        shard_stats = [
            _ShardStats(*map(sum, zip(stats, added)))
            for stats, added in zip(shard_stats, tier_stats)
        ]
    return numbered


class _MoveGroup(NamedTuple):
    """Proposed moves from one `shard` to one `target`. Applied alone, they reduce the edge cut by at least `gain`."""

    number: int
    shard: int
    target: int
    size: int
    gain: int


class _MoveProposal(NamedTuple):
    """A shard assignment and its proposed moves.

    `documents` includes each document's `target` and move group id (`lot`). `lots` holds the move groups,
    `rooms` the free capacity per shard, and `cut` the number of cross-shard links.
    """

    documents: DataFrame
    lots: list[_MoveGroup]
    rooms: list[float]
    cut: int


def _propagate_labels(
    assigned: DataFrame, edges: DataFrame, free_bytes: list[float]
) -> DataFrame:
    """Apply move groups until the edge cut stops decreasing.

    Neighbours that move in the same iteration can still end up in different shards, so an iteration is accepted
    only if it reduces the cut. The fraction of allowed steps applied in the next iteration grows or shrinks
    depending on how much of the expected gain was achieved.
    """
    current = _propose_moves(assigned, edges, free_bytes, 0)
    step_fraction = 1.0
    for iteration in count(1):
        allowed_steps = _select_moves_within_quotas(current.lots, current.rooms)
        log.info(
            "Before pass %d, %d links are cut and %d steps are allowed",
            iteration,
            current.cut,
            len(allowed_steps),
        )
        if not allowed_steps:
            break
        steps = allowed_steps[: math.ceil(step_fraction * len(allowed_steps))]
        moves = list(chain.from_iterable(steps))
        shard = expr(
            f"if(lot IN ({', '.join(str(move.number) for move in moves)}), target, shard) AS shard"
        )
        candidate = _propose_moves(
            current.documents.select("doc_id", "size", shard),
            edges,
            _capacity_after_moves(moves, current.rooms),
            iteration,
        )
        actual_gain = current.cut - candidate.cut
        if actual_gain > 0:
            current = candidate
        elif len(steps) == 1:
            break
        step_fraction = (
            min(2 * step_fraction, 1.0)
            if 2 * actual_gain >= sum(move.gain for move in moves)
            else step_fraction / 2
        )
    return current.documents.select("doc_id", "size", "shard")


def _propose_moves(
    assigned: DataFrame, edges: DataFrame, free_bytes: list[float], seed: int
) -> _MoveProposal:
    """Propose the shard that most reduces each document's cross-shard links, preferring shards where it fits."""
    target = col("target")
    neighbour_count = col("pull")
    num_shards = len(free_bytes)
    neighbour_shards = assigned.select(
        col("doc_id").alias("other_id"), col("shard").alias("target")
    )
    counts_by_shard = (
        adaptive_skew_join(edges, neighbour_shards, ["other_id"])
        .groupBy("doc_id", target)
        .agg(F.count("*").alias("pull"))
    )
    headroom = get(lit(free_bytes), target)
    scored = (
        assigned.join(counts_by_shard, "doc_id", "left")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.sum(when(target != col("shard"), neighbour_count)).alias("cut"),
            F.max(when(target == col("shard"), neighbour_count).otherwise(0)).alias(
                "at_home"
            ),
            F.max(
                when(col("size") <= headroom, struct(neighbour_count, headroom, target))
            ).alias("with_room"),
            F.max(struct(neighbour_count, headroom, target)).alias("strongest"),
        )
    )
    candidates = col("with_room"), col("strongest")
    best = coalesce(
        *(
            when(candidate["pull"] > col("at_home"), candidate)
            for candidate in candidates
        )
    )
    gain = best["pull"] - col("at_home")
    num_hash_buckets = max(MAX_MOVE_GROUPS // (_GRADES * num_shards**2), 1)
    shard_pair = col("shard").cast("long") * num_shards + best["target"]
    gain_bucket = shard_pair * _GRADES + least(length(F.bin(gain)), lit(_GRADES)) - 1
    group_id = gain_bucket * num_hash_buckets + pmod(
        xxhash64("doc_id", lit(seed)), lit(num_hash_buckets)
    )
    move_cols = (
        best["target"].alias("target"),
        gain.alias("gain"),
        group_id.alias("lot"),
    )
    documents = materialize(scored.select("doc_id", "size", "shard", "cut", *move_cols))

    group_totals = _collect_small_aggregate(
        documents.groupBy("lot", "shard", "target").sum("size", "gain", "cut")
    )
    moves = [_MoveGroup(*row[:-1]) for row in group_totals if row.lot is not None]
    return _MoveProposal(
        documents, moves, free_bytes, sum(row[-1] or 0 for row in group_totals) // 2
    )


def _select_moves_within_quotas(
    moves: Iterable[_MoveGroup], free_bytes: list[float]
) -> list[list[_MoveGroup]]:
    """Select single move groups that fit, by descending gain per byte, followed by pairwise swaps.

    Any prefix of the result satisfies the quotas. Single moves between two shards go in one direction only,
    so that neighbours do not merely swap shards.
    """
    steps = []
    shard_pairs = set()
    deferred = defaultdict(list)
    for move in sorted(moves, key=lambda move: (move.size / move.gain, move.number)):
        if (
            move.size <= free_bytes[move.target]
            and (move.target, move.shard) not in shard_pairs
        ):
            shard_pairs.add((move.shard, move.target))
            steps.append([move])
            free_bytes = _capacity_after_moves([move], free_bytes)
        else:
            deferred[move.shard, move.target].append(move)
    for move in [
        move
        for queue in deferred.values()
        for move in queue
        if move.shard < move.target
    ]:
        reverse_moves = deferred[move.target, move.shard]
        min_size, max_size = move.size - max(
            free_bytes[move.target], 0
        ), move.size + max(free_bytes[move.shard], 0)
        if reverse_move := next(
            (other for other in reverse_moves if min_size <= other.size <= max_size),
            None,
        ):
            reverse_moves.remove(reverse_move)
            steps.append([move, reverse_move])
            free_bytes = _capacity_after_moves([move, reverse_move], free_bytes)
    return steps


def _capacity_after_moves(
    moves: Iterable[_MoveGroup], free_bytes: Sequence[float]
) -> list[float]:
    free_bytes = list(free_bytes)
    for move in moves:
        free_bytes[move.shard] += move.size
        free_bytes[move.target] -= move.size
    return free_bytes
