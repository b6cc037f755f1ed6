"""Tests that bin packing places every token exactly once and respects capacity, source and cluster constraints."""

import random
from collections import Counter, defaultdict

import pytest

from jobledger.llm.packing import PackingRules, pack_documents, with_piece_texts
from jobledger.llm.queries import PACKING
from tests.llm.corpora import documents
from tests.support import make_df

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, size bigint, source string, cluster bigint"


def group_by_bin(pieces_df):
    bins = defaultdict(list)
    for piece in pieces_df.orderBy("bin", "offset", "size").collect():
        bins[piece.bin].append(piece)
    return list(bins.values())


def test_best_fit_skips_tighter_bins_with_conflicts(spark):
    rows = [
        (1, 9, "a", 1),
        (2, 8, "b", 2),
        (3, 7, "c", 3),
        (4, 6, "d", 4),
        (5, 1, "a", 2),
    ]
    packed_df = pack_documents(
        spark.createDataFrame(rows, SIZED_DOCUMENT_SCHEMA),
        PackingRules(capacity=10, max_per_source=1),
    )
    assert [
        [piece.doc_id for piece in pieces] for pieces in group_by_bin(packed_df)
    ] == [[1], [2], [3, 5], [4]]


def test_handles_source_skew_cluster_skew_and_dirty_rows(spark):
    rng = random.Random(10)
    rows = [
        (doc_id, rng.randint(1, 70), rng.choice("aaabcdef"), doc_id)
        for doc_id in range(1500)
    ]
    rows += [(-1, 9, "b", -1)] * 450
    rows += [
        (-2, 10_050, "a", None),
        (-3, None, "a", -1),
        (-4, 0, None, -1),
        (None, 5, None, None),
    ]
    docs_df = spark.createDataFrame(rows, SIZED_DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS bin", "2 AS count", "3 AS length"
    )
    rules = PackingRules(capacity=100, max_per_source=2, pool_pieces=400)
    bins = group_by_bin(pack_documents(docs_df, rules))
    assert bins == group_by_bin(pack_documents(docs_df.repartition(3), rules))

    token_positions = defaultdict(list)
    for pieces in bins:
        assert [piece.offset for piece in pieces] == [
            0,
            *(piece.offset + piece.size for piece in pieces[:-1]),
        ]
        assert sum(piece.size for piece in pieces) <= 100
        assert (
            max(Counter(piece.source for piece in pieces if piece.size).values()) <= 2
        )
        assert sum(piece.doc_id == -1 for piece in pieces) <= 1
        for piece in pieces:
            token_positions[piece.doc_id, piece.copy] += range(
                piece.start, piece.start + piece.size
            )
    copy_counts = Counter(rows).items()
    expected = {
        (row[0], copy): list(range(row[1] or 0))
        for row, count in copy_counts
        for copy in range(count)
    }
    assert {
        key: sorted(positions) for key, positions in token_positions.items()
    } == expected
    assert sum(map(len, expected.values())) / (100 * len(bins)) > 0.6


@pytest.mark.parametrize(
    "sources, longest",
    [("a", 100), ("a", 900), ("a" * 18 + "bc", 200), ("abcdefgh", 30)],
)
def test_bins_have_high_utilization_and_no_cluster_conflicts_across_source_mixes(
    spark, sources, longest
):
    rng = random.Random(7)
    rows = [
        (doc_id, rng.randint(longest // 10, longest), rng.choice(sources), doc_id // 2)
        for doc_id in range(8000)
    ]
    bins = group_by_bin(
        pack_documents(make_df(spark, SIZED_DOCUMENT_SCHEMA, rows), PACKING)
    )
    assert sum(row[1] for row in rows) / (PACKING.capacity * len(bins)) >= 0.95
    assert all(
        len({piece.doc_id // 2 for piece in pieces}) == len(pieces) for pieces in bins
    )


def test_single_pool_matches_linear_scan_best_fit(spark):
    rng = random.Random(13)
    rows = [
        (doc_id, size, rng.choice("aaaabbc"), rng.randrange(60))
        for doc_id, size in enumerate(range(400, 0, -1))
    ]
    source_shares = {
        source: sum(row[1] for row in rows if row[2] == source)
        / sum(row[1] for row in rows)
        for source in "abc"
    }

    def total_size(pieces):
        return sum(piece[1] for piece in pieces)

    def can_accept(pieces, size, source, cluster):
        source_pieces = [piece for piece in pieces if piece[2] == source]
        within_source_limit = (
            len(source_pieces) < 2
            or total_size(source_pieces) < 1.2 * 1000 * source_shares[source]
        )
        return (
            within_source_limit
            and total_size(pieces) + size <= 1000
            and all(piece[3] != cluster for piece in pieces)
        )

    expected = []
    for row in rows:
        if best_bin := max(
            (pieces for pieces in expected if can_accept(pieces, *row[1:])),
            key=total_size,
            default=None,
        ):
            best_bin.append(row)
        else:
            expected.append([row])
    actual = group_by_bin(
        pack_documents(
            make_df(spark, SIZED_DOCUMENT_SCHEMA, rows),
            PackingRules(1000, max_per_source=2, source_headroom=1.2),
        )
    )
    assert [[piece.doc_id for piece in pieces] for pieces in actual] == [
        [row[0] for row in rows] for rows in expected
    ]


def test_attaches_text_to_packed_pieces(spark):
    sizes_df = spark.createDataFrame(
        [(1, 3, "a", 1), (1, 3, "a", 1), (2, 0, None, None)], SIZED_DOCUMENT_SCHEMA
    )
    pieces_df = with_piece_texts(
        pack_documents(sizes_df, PackingRules(capacity=2)),
        documents(spark, {1: " a\nb  c", 2: None}),
    )
    expected = [(1, 0, "a b"), (1, 0, "c"), (1, 1, "a b"), (1, 1, "c"), (2, 0, "")]
    assert sorted(pieces_df.select("doc_id", "copy", "text").collect()) == expected


def test_handles_empty_input(spark):
    assert pack_documents(spark.createDataFrame([], SIZED_DOCUMENT_SCHEMA)).count() == 0
