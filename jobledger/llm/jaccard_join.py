"""Self-join documents on the Jaccard similarity of their word shingles, using an LSH forest.

Exact duplicates are counted and collapsed to one representative. Texts that share a forest node are
candidates, and the prefix depth is reduced until the target recall is reached. Candidates are verified
against their full shingle sets without materializing candidate pairs:

- Each text is compared with its hub, the text with the lowest ID among those it shares a node with.
  Jaccard distance is a metric, so all texts within half the maximum distance of a hub match each other.
  They form a tight group whose matches are counted arithmetically, however many near-duplicates it has.
- A shingle exclusive to one candidate lowers that text's similarity to every other candidate. This prunes
  most pages that only share a template, which would otherwise need an all-pairs comparison.
- Groups are split into blocks of bounded size. Each text is replicated to the blocks of the groups it
  shares a node with, and each pair of blocks (a tile) is verified with one matrix product.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)

from jobledger.llm import arrays
from jobledger.llm.corpus import deduplicate_by_key, texts_by_id
from jobledger.llm.lsh_forest import (
    LABEL_DEPTH,
    ForestConfig,
    shared_nodes,
    build_sorted_tries,
    unused_bits,
)
from jobledger.operators.components import connected_components
from jobledger.operators.skew import hint_shuffle_join, adaptive_skew_join
from jobledger.sources.scratch import materialize

log = logging.getLogger(__name__)

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-12
_SHINGLES_PER_PRODUCT = 8192

# Per text: `links` counts matching documents, `pairs` counts matching distinct texts, `lone` counts the
# pairs found in exactly one tree, and `root` is an ID in the same connected component.
_VERIFICATION_SCHEMA = (
    "doc_id bigint, root bigint, links bigint, pairs bigint, lone bigint"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Documents match when their Jaccard similarity is at least `threshold`.

    A match at the threshold is found with probability `recall`, and a stronger one almost certainly.
    A block is limited to about `block_texts` texts or `block_shingles` shingles, whichever comes first.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    forest: ForestConfig = ForestConfig()
    block_texts: int = 512
    block_shingles: int = 500_000

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.forest.recall(self.threshold, 1) < self.recall
        ):
            raise ValueError(
                "The threshold must be in (0, 1], with enough trees to reach the recall there"
            )


def similarity_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with its connected component (`class_id`) and number of matches (`n_links`).

    The `class_id` is the lowest `doc_id` in the component. Words are compared without normalization. A text
    shorter than a shingle only matches texts with the same words, so all blank texts match each other; a
    null text matches nothing. Rows are deduplicated with `deduplicate_by_key`, other columns are dropped,
    and empty input produces empty output.
    """
    docs = texts_by_id(docs)
    digest = unhex(sha2("text", 256)).alias("digest")
    signatures = materialize(
        docs.select("doc_id", digest, config.forest.labels("text").alias("labels"))
    )
    distinct_texts = materialize(
        signatures.where(isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            any_value("labels").alias("labels"),
        )
    )
    verified = _search_to_target_recall(docs, distinct_texts, config)

    edges = verified.where(col("root") < col("doc_id")).select(
        col("doc_id").alias("node"), "root"
    )
    roots = connected_components(
        edges.withColumn("near", col("root"))
    ).withColumnRenamed("node", "doc_id")
    link_counts = verified.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = (
        distinct_texts.join(link_counts, "doc_id", "left")
        .join(roots, "doc_id", "left")
        .select(
            "digest",
            coalesce("root", "doc_id").alias("class_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    return adaptive_skew_join(
        signatures.drop("labels"), classes, ["digest"], "left"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each of the `similarity_classes`, preserving all columns."""
    docs = deduplicate_by_key(docs)
    duplicates = similarity_classes(docs, config).where(
        col("doc_id") != col("class_id")
    )
    return docs.join(duplicates.select("doc_id"), "doc_id", "left_anti")


def _search_to_target_recall(
    docs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Reduce the prefix depth until both the expected and the measured recall reach the target.

    Each tree is an independent trial, so the number of pairs found in exactly one tree gives an estimate
    of the number missed: (1 - p) / (trees * p) times as many at the threshold, and fewer above it, where
    p is the per-tree collision probability.
    """
    forest = config.forest
    tries = materialize(build_sorted_tries(texts))
    for depth in range(LABEL_DEPTH, 0, -1):
        if forest.recall(config.threshold, depth) < config.recall:
            continue
        verified = materialize(
            _verify_candidates(
                docs, texts, materialize(shared_nodes(tries, depth)), depth, config
            )
        )
        num_pairs, num_single_tree = (
            (count or 0) // 2
            for count in verified.agg(F.sum("pairs"), F.sum("lone")).first()
        )
        collision_prob = config.threshold**depth
        estimated_missed = (
            num_single_tree * (1 - collision_prob) / (forest.trees * collision_prob)
        )
        log.info(
            "Prefixes of depth %d link %d pairs of texts and miss about %.2f",
            depth,
            num_pairs,
            estimated_missed,
        )
        if num_pairs >= config.recall * (num_pairs + estimated_missed):
            break
    return verified


def _verify_candidates(
    docs: DataFrame,
    texts: DataFrame,
    nodes: DataFrame,
    depth: int,
    config: SimilarityConfig,
) -> DataFrame:
    """Verify texts that share a node, returning `_VERIFICATION_SCHEMA` rows that count each match once per side."""
    hubs = nodes.groupBy("doc_id").agg(F.min("least").alias("hub"))
    candidates = docs.join(
        hint_shuffle_join(hubs.join(texts.drop("digest"), "doc_id")), "doc_id"
    )
    shingle_sets = materialize(
        candidates.withColumn("shingles", config.forest.shingle_set("text")).drop(
            "text"
        )
    )
    members = materialize(_assign_groups(shingle_sets, config))

    within_tight_groups = members.where("group.tight").select(
        "doc_id",
        "group.hub",
        col("group_copies") - col("copies"),
        col("group_texts") - 1,
        lit(0),
    )
    tiles = adaptive_skew_join(
        _visits(nodes, members), hint_shuffle_join(shingle_sets.drop("hub")), ["doc_id"]
    )
    verified = tiles.groupBy("low", "high").applyInArrow(
        lambda tile: _verify_tile(tile, depth, config.threshold), _VERIFICATION_SCHEMA
    )
    return verified.union(within_tight_groups)


def _count_exclusive_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Count the shingles exclusive to each `doc_id` as `own`. Documents with none are omitted."""
    exploded = shingle_sets.select("doc_id", explode("shingles").alias("shingle"))
    doc_frequencies = exploded.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("texts")
    )
    return (
        doc_frequencies.where(col("texts") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )


def _assign_groups(shingle_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign a `group` to each text that could have a match, and attach the group's sizes.

    The group key is the `hub`, whether the text is `tight` around it, and the `sharing` flag. At threshold
    t, both texts of a match share at least a fraction t of their shingles, and the smaller one shares at
    least 2t / (1 + t). `sharing` is true if a text's fraction of non-exclusive shingles meets the latter bound.
    """
    threshold = config.threshold
    hub_shingles = shingle_sets.select(
        col("doc_id").alias("hub"), col("shingles").alias("centre")
    )
    overlaps = adaptive_skew_join(
        shingle_sets, hint_shuffle_join(hub_shingles), ["hub"]
    ).select(
        "doc_id",
        "copies",
        "hub",
        size(array_intersect("shingles", "centre")).alias("common"),
        *(size(name).alias(name) for name in ("shingles", "centre")),
    )
    jaccard = col("common") / (col("shingles") + col("centre") - col("common"))
    shared_ratio = 1 - coalesce("own", lit(0)) / col("shingles") + _ROUNDING_TOLERANCE
    is_tight = jaccard >= (1 + threshold) / 2
    is_sharing = shared_ratio >= 2 * threshold / (1 + threshold)
    group = struct("hub", is_tight.alias("tight"), is_sharing.alias("sharing")).alias(
        "group"
    )
    eligible = overlaps.join(
        hint_shuffle_join(_count_exclusive_shingles(shingle_sets)), "doc_id", "left"
    ).where(shared_ratio >= threshold)
    members = materialize(eligible.select("doc_id", "copies", "shingles", group))
    blocks_needed = greatest(
        F.count("*") / config.block_texts, F.sum("shingles") / config.block_shingles
    )
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("group_texts"),
        F.sum("copies").alias("group_copies"),
        ceil(blocks_needed).alias("blocks"),
    )
    return adaptive_skew_join(members, group_stats, ["group"])


def _visits(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Assign each text to its tiles (pairs of a `low` and a `high` block) and flag which sides it is on."""
    node_members = nodes.join(members.select("doc_id", "group", "blocks"), "doc_id")
    # A group of near-duplicates collapses to one entry, so the set stays small even for a node with many texts.
    node_groups = node_members.groupBy("node").agg(
        collect_set(struct("group", "blocks")).alias("groups")
    )
    needs_tiles = (size("groups") > 1) | ~col("groups")[0]["group"]["tight"]
    partners = (
        adaptive_skew_join(node_members, node_groups.where(needs_tiles), ["node"])
        .groupBy("doc_id", "group", "blocks")
        .agg(array_distinct(flatten(collect_set("groups"))).alias("partners"))
        .select("doc_id", "group", "blocks", explode("partners").alias("partner"))
        .where(~col("group.tight") | (col("group") != col("partner.group")))
        .where(col("group.sharing") | col("partner.group.sharing"))
        .withColumn("block", explode(sequence(lit(0), col("partner.blocks") - 1)))
    )
    block = struct("group.*", pmod(xxhash64("doc_id"), "blocks").alias("block"))
    other_block = struct("partner.group.*", "block")
    tile_key = least(block, other_block).alias("low"), greatest(
        block, other_block
    ).alias("high")
    return partners.select(
        "doc_id",
        *tile_key,
        (block <= other_block).alias("is_low"),
        (block >= other_block).alias("is_high"),
    )


def _verify_tile(tile: pa.Table, depth: int, threshold: float) -> pa.Table:
    """Verify the candidate pairs between a tile's two blocks, or within the block if both are the same."""
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    low, high = np.flatnonzero(tile["is_low"].to_numpy()), np.flatnonzero(
        tile["is_high"].to_numpy()
    )
    prefixes = pc.list_flatten(tile["labels"]).to_numpy().reshape(
        len(ids), -1
    ) >> unused_bits(depth)
    collisions = (prefixes[low, None] == prefixes[high]).sum(axis=2)
    if len(low) + len(high) > len(ids):
        collisions = np.triu(collisions, 1)
    rows = np.flatnonzero(collisions.any(axis=1))
    columns = np.flatnonzero(collisions.any(axis=0))
    low, high, collisions = low[rows], high[columns], collisions[np.ix_(rows, columns)]

    shingle_sets = arrays.to_numpy_arrays(tile["shingles"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlaps = _intersection_sizes(
        [shingle_sets[i] for i in low], [shingle_sets[i] for i in high]
    )
    jaccard = overlaps / (sizes[low, None] + sizes[high] - overlaps)
    row, column = np.nonzero(
        (collisions > 0) & (jaccard >= threshold - _ROUNDING_TOLERANCE)
    )
    src = np.append(low[row], high[column])
    dst = np.append(high[column], low[row])

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(src, weights, len(ids)).astype(np.int64)

    is_single_tree = np.tile(collisions[row, column] == 1, 2)
    counts = {
        "links": sum_per_text(copies[dst]),
        "pairs": sum_per_text(None),
        "lone": sum_per_text(is_single_tree),
    }
    return pa.table(
        {"doc_id": ids, "root": _min_component_ids(ids, src, dst), **counts}
    ).filter(counts["pairs"] > 0)


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    overlaps = np.zeros((len(left), len(right)))
    if not overlaps.size:
        return overlaps
    set_idx, _ = arrays.expand_counts(
        np.array([len(shingles) for shingles in left + right])
    )
    codes = arrays.factorize(np.concatenate(left + right))
    is_left = set_idx < len(left)
    is_shared = np.logical_and(
        *(
            np.bincount(codes[side], minlength=codes.max() + 1)
            for side in (is_left, ~is_left)
        )
    )
    set_idx = set_idx[is_shared[codes]]
    col_idx = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    for start in range(0, is_shared.sum(), _SHINGLES_PER_PRODUCT):
        in_chunk = (col_idx >= start) & (col_idx < start + _SHINGLES_PER_PRODUCT)
        incidence = np.zeros(
            (len(left) + len(right), col_idx[in_chunk].max() - start + 1), np.float32
        )
        incidence[set_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlaps += incidence[: len(left)] @ incidence[len(left) :].T
    return overlaps


def _min_component_ids(
    ids: np.ndarray, text: np.ndarray, neighbor: np.ndarray
) -> np.ndarray:
    """Return the lowest ID in each text's connected component within the tile."""
    min_ids = ids.copy()
    while (min_ids[neighbor] < min_ids[text]).any():
        np.minimum.at(min_ids, text, min_ids[neighbor])
    return min_ids
