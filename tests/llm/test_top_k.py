"""Tests for the Voronoi top-k join against brute-force scoring of every pair."""

import random

import pytest

from jobledger.llm import top_k
from jobledger.llm.top_k import SearchLayout, quantized, top_k_inner_products

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(queries, data, k):
    expected = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(expected)


def search(spark, queries, data, k, **options):
    input_dfs = (
        spark.createDataFrame(rows, VECTOR_SCHEMA)
        .selectExpr("*", "0 AS cell")
        .coalesce(2)
        for rows in (queries, data)
    )
    return sorted(top_k_inner_products(*input_dfs, k, **options).collect())


def test_matches_brute_force_with_ties_skew_and_edge_case_vectors(spark):
    rng = random.Random(11)
    vectors = [[rng.randint(-4, 4) for _ in range(4)] for _ in range(300)] + [
        [3, 3, 3, 3]
    ] * 150
    data = list(
        enumerate([[0, 0, 0, 0], *vectors, [2**40], [], [9], [1, 1, 1, 1, 1, 1]])
    )
    queries = data[::10] + data[-3:]
    dirty_rows = [(-1, None), (-2, [1, None]), (None, [5, 5, 5, 5]), data[0]]
    layout = SearchLayout(pivots=12, tile_queries=8, tile_rows=100)
    assert search(
        spark, queries + dirty_rows, data + dirty_rows, 5, layout=layout
    ) == brute_force(queries, data, 5)


def test_routing_prunes_distant_clusters(spark, monkeypatch):
    rng = random.Random(12)
    data = [
        (n, [1000 * (axis == n % 6) + rng.randint(-9, 9) for axis in range(6)])
        for n in range(600)
    ]
    routed_dfs, original_route = {}, top_k._route
    monkeypatch.setattr(
        top_k,
        "_route",
        lambda *args: routed_dfs.setdefault(args[2], original_route(*args)),
    )
    layout = SearchLayout(pivots=48, tile_queries=10)
    assert search(spark, data[:60], data, 3, layout=layout) == brute_force(
        data[:60], data, 3
    )
    assert routed_dfs["data"].count() <= 2 * len(data)


def test_large_scores_are_exact_and_all_candidates_are_returned_when_fewer_than_k(
    spark,
):
    data = [(0, [2**30, 1]), (1, [2**30, 2]), (2, [2**30, 3])]
    assert search(spark, data[:1], data, 5) == [
        (0, 1, 2, 2**60 + 3),
        (0, 2, 1, 2**60 + 2),
    ]


def test_finds_large_norm_vector_and_raises_overflow_only_for_returned_scores(spark):
    data = [
        (0, [256, 0]),
        (1, [256 * 10**7, 0]),
        (2, [1, 1]),
        (3, [0, -(2**62)]),
        (4, [0, 4]),
    ]
    assert search(spark, data[:1], data, 1) == [(0, 1, 1, 256 * 256 * 10**7)]
    assert search(spark, data[4:], data, 3) == brute_force(data[4:], data, 3)
    with pytest.raises(Exception, match="overflows bigint"):
        search(spark, data[4:], data, 4)


def test_empty_queries_or_data_return_no_rows(spark):
    assert search(spark, [], [(1, [1])], 5) == search(spark, [(1, [1])], [], 5) == []


def test_quantization_floors_values_and_nulls_only_invalid_vectors(spark):
    def quantize(*vectors):
        df = spark.createDataFrame(
            [(vector,) for vector in vectors], "vector array<float>"
        )
        return [row[0] for row in df.select(quantized("vector", 256)).collect()]

    invalid_vectors = [[1e30, float("nan")], [float("-inf")], [1.0, None], None]
    assert quantize([0.5, -0.001, 1e7], *invalid_vectors) == [
        [128, -1, 256 * 10**7],
        None,
        None,
        None,
        None,
    ]
    with pytest.raises(Exception, match="overflows bigint"):
        quantize([1e30])
