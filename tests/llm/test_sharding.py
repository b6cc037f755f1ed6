"""Tests that shards are balanced, have contiguous slots and co-locate linked documents."""

import random
import zlib
from collections import Counter, defaultdict

from jobledger.llm import queries
from jobledger.llm.sharding import _propagate_labels, assign_shards, links_within_groups
from tests.llm.corpora import collect_by_doc_id, documents
from tests.support import make_df

NODE_SCHEMA = "doc_id bigint, size bigint, shard string"
LINK_SCHEMA = "doc_id bigint, other_id bigint"


def test_colocates_groups_while_balancing_shards(spark):
    rng = random.Random(8)
    groups = ["hot"] * 300 + [f"small{i % 40}" for i in range(100)] + [None] * 500
    rows = [
        (doc_id, 100 if group else rng.randint(1, 200), group)
        for doc_id, group in enumerate(groups)
    ]
    nodes_df = (
        spark.createDataFrame(
            [*rows, rows[0], (None, 5, "hot"), (900, None, None)], NODE_SCHEMA
        )
        .coalesce(2)
        .cache()
    )
    dirty_links_df = spark.createDataFrame(
        [(1, 1), (2, None), (None, 3), (450, 12345), (1, 0)], LINK_SCHEMA
    )
    links_df = links_within_groups(nodes_df, "shard").union(dirty_links_df)
    placements = collect_by_doc_id(
        assign_shards(nodes_df, links_df, 6), "size", "shard", "slot"
    )

    assert sorted(placements) == list(range(901))
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shard_counts_by_group = defaultdict(Counter)
    for doc_id, (size, shard, slot) in placements.items():
        loads[shard] += size
        slots_by_shard[shard].append(slot)
        shard_counts_by_group[[*groups, None][doc_id]][shard] += 1
    assert (
        sorted(loads) == list(range(6))
        and max(loads.values()) - min(loads.values()) <= 200
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sum(len(shard_counts_by_group[f"small{i}"]) == 1 for i in range(40)) >= 36
    # The hot group is the size of two shards. Each shard starts with about 50 of its documents and fits at most 150.
    assert max(shard_counts_by_group["hot"].values()) >= 110


def test_colocates_small_groups_and_limits_skewed_group_to_few_shards(spark):
    groups = [
        str(doc_id % 2500) if doc_id < 10_000 else "hot" for doc_id in range(15_000)
    ]
    nodes_df = make_df(
        spark,
        NODE_SCHEMA,
        [(doc_id, 100, group) for doc_id, group in enumerate(groups)],
    )
    shards_by_group = defaultdict(set)
    loads = Counter()
    for doc_id, (shard,) in collect_by_doc_id(
        assign_shards(nodes_df, links_within_groups(nodes_df, "shard"), 24), "shard"
    ).items():
        shards_by_group[groups[doc_id]].add(shard)
        loads[shard] += 1
    assert len(shards_by_group.pop("hot")) <= 9
    assert sum(len(shards) == 1 for shards in shards_by_group.values()) >= 0.999 * 2500
    assert len(loads) == 24 and max(loads.values()) <= 1.05 * 15_000 / 24


def test_label_propagation_converges_to_local_optimum_on_general_graph(spark):
    rng = random.Random(5)
    community_edges = {
        tuple(sorted(rng.sample(range(i % 8, 240, 8), 2))) for i in range(900)
    }
    random_edges = {tuple(sorted(rng.sample(range(240), 2))) for _ in range(40)}
    nodes = [(doc_id, 1, None) for doc_id in range(480)]
    links_df = make_df(spark, LINK_SCHEMA, community_edges | random_edges)
    shard_by_doc = dict(
        assign_shards(make_df(spark, NODE_SCHEMA, nodes), links_df, 4)
        .select("doc_id", "shard")
        .collect()
    )

    neighbor_counts = defaultdict(Counter)
    linked_doc_counts = Counter(shard_by_doc[doc_id] for doc_id in range(240))
    for src, dst in community_edges | random_edges:
        neighbor_counts[src][shard_by_doc[dst]] += 1
        neighbor_counts[dst][shard_by_doc[src]] += 1
    shards_with_capacity = [
        shard for shard in range(4) if linked_doc_counts[shard] < 120
    ]
    assert all(
        counts[shard] <= counts[shard_by_doc[doc_id]]
        for doc_id, counts in neighbor_counts.items()
        for shard in shards_with_capacity
    )
    # Random assignment would cut about 75% of the edges.
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst]
        for src, dst in community_edges | random_edges
    ) <= 0.2 * len(community_edges | random_edges)
    assert set(Counter(shard_by_doc.values()).values()) == {120}


def test_swaps_documents_between_full_shards(spark):
    placements_df = make_df(
        spark,
        "doc_id bigint, size bigint, shard int",
        zip(range(8), [1] * 8, [0, 0, 0, 1, 1, 1, 1, 0]),
    )
    edges_df = make_df(
        spark,
        LINK_SCHEMA,
        [(a, b) for a in range(8) for b in range(8) if a != b and a // 4 == b // 4],
    )
    assert collect_by_doc_id(
        _propagate_labels(placements_df, edges_df, [0.0, 0.0]), "shard"
    ) == {doc_id: (doc_id // 4,) for doc_id in range(8)}


def test_sharding_of_edge_case_texts_is_independent_of_input_layout(spark, tmp_path):
    def run_sharding(subdir, texts, num_files):
        documents(spark, texts).repartition(num_files).write.parquet(
            f"{tmp_path}/{subdir}/documents.parquet"
        )
        return collect_by_doc_id(
            queries.shard_documents(spark, f"{tmp_path}/{subdir}"),
            "size",
            "text_crc32",
            "shard",
            "slot",
        )

    texts = dict(
        enumerate(
            [None, None, "", "", "é" * 50_000, *(f"text {i:03}" for i in range(200))]
        )
    )
    actual = run_sharding("one", texts, 1)
    assert actual == run_sharding("many", dict(reversed(texts.items())), 5)
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert all(
        actual[doc_id][:2] == (len(text) + 8, zlib.crc32(text))
        for doc_id, text in encoded.items()
    )
    assert actual[2][2] == actual[3][2] and len(
        {row[2:] for row in actual.values()}
    ) == len(texts)


def test_handles_no_links_and_fewer_documents_than_shards(spark):
    nodes_df = spark.createDataFrame([(1, 10, None), (2, 10, None)], NODE_SCHEMA)
    links_df = spark.createDataFrame([], LINK_SCHEMA)
    placements = collect_by_doc_id(
        assign_shards(nodes_df, links_df, 24), "shard", "slot"
    )
    assert len(set(placements.values())) == 2 and all(
        0 <= shard < 24 and slot == 0 for shard, slot in placements.values()
    )


def test_handles_empty_input_with_single_shard(spark):
    assert (
        assign_shards(
            spark.createDataFrame([], NODE_SCHEMA),
            spark.createDataFrame([], LINK_SCHEMA),
            1,
        ).count()
        == 0
    )
