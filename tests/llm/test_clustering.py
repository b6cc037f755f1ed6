"""Tests for Shallot k-means against a brute-force reference that computes every distance in every iteration."""

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from jobledger.llm import queries
from jobledger.llm.clustering import cluster_vectors
from jobledger.llm.shallot import Bounds, Centroids
from tests.support import make_df, values

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def ranked(vector, centroids):
    return sorted(
        (sum((x - c) ** 2 for x, c in zip(vector, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def reference_k_means(vectors, k, rounds, seed):
    shuffled_ids = sorted(
        vectors, key=lambda vec_id: sha256(f"{seed}:{vec_id}".encode()).hexdigest()
    )
    centroids = [vectors[vec_id] for vec_id in shuffled_ids[:k]]
    for _ in range(rounds):
        clusters = [[] for _ in centroids]
        for vector in vectors.values():
            clusters[ranked(vector, centroids)[0][1]].append(vector)
        centroids = [
            [sum(axis) // len(members) for axis in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return (
        sorted(
            (vec_id, *ranked(vector, centroids)[0][::-1])
            for vec_id, vector in vectors.items()
        ),
        centroids,
    )


def assert_matches_reference(spark, vectors, k, rounds, invalid_rows=()):
    vectors_df = make_df(
        spark, VECTOR_SCHEMA, [*vectors.items(), *invalid_rows]
    ).selectExpr("*", "'x' AS nearest", "'y' AS count")
    result = cluster_vectors(
        vectors_df.repartition(3), k, dimensions=len(vectors[0]), rounds=rounds, seed=1
    )
    assignments, centroids = reference_k_means(vectors, k, rounds, 1)
    assert values(result.members) == assignments
    assert values(result.centroids) == list(enumerate(centroids))
    return result


@pytest.mark.parametrize("k, spread", [(1, 5), (2, 1), (7, 2), (40, 6), (12, 2**61)])
def test_assign_maintains_bounds_and_breaks_ties_by_lowest_index_as_centroids_move(
    k, spread
):
    rng = np.random.default_rng(k)
    points, centroids = (
        rng.integers(-spread, spread + 1, (count, 3)) for count in (200, k)
    )
    previous_centroids = centroids
    bounds = Bounds(
        np.zeros(200, int),
        np.full(200, min(1, k - 1)),
        np.full(200, np.inf),
        np.zeros(200),
    )
    for _ in range(8):
        bounds, _ = Centroids(centroids, previous_centroids).assign(points, bounds)
        for point, (nearest, _, upper, lower) in zip(points.tolist(), zip(*bounds)):
            (squared_distance, cluster_id), *others = ranked(point, centroids.tolist())
            assert nearest == cluster_id and math.sqrt(squared_distance) <= upper
            assert not others or lower <= math.sqrt(others[0][0])
        previous_centroids = centroids
        centroids = centroids + rng.integers(-1, 2, (k, 3)) * (rng.random((k, 1)) < 0.4)


def test_handles_ties_skew_and_invalid_rows(spark):
    rng = random.Random(4)
    vectors = dict(
        enumerate(
            [[rng.randint(-3, 3) for _ in range(3)] for _ in range(200)]
            + [[1, 1, 1]] * 200
        )
    )
    invalid_rows = [
        (-1, None),
        (-2, [1, None, 1]),
        (-3, []),
        (-4, [1, 1, 1, 1]),
        (None, [9, 9, 9]),
        (0, vectors[0]),
    ]
    assert_matches_reference(spark, vectors, 9, 3, invalid_rows)


def test_bounds_prune_most_distance_computations_on_clustered_vectors(spark):
    rng = random.Random(6)
    centres = [[rng.randint(-9000, 9000) for _ in range(4)] for _ in range(30)]
    vectors = {
        vec_id: [x + rng.randint(-200, 200) for x in centres[vec_id % 30]]
        for vec_id in range(900)
    }
    distance_counts = assert_matches_reference(spark, vectors, 30, 4).distances_computed
    assert distance_counts[-1] < 0.1 * 900 * 30 < distance_counts[0]


def test_results_are_exact_for_large_components_and_fewer_vectors_than_clusters(spark):
    vectors = {0: [2**62, -(2**62)], 1: [2**62 + 1, -(2**62)], 2: [-(2**63), 5]}
    assert len(assert_matches_reference(spark, vectors, 8, 10).distances_computed) == 2
    assert_matches_reference(
        spark, {vec_id: [2**62 + vec_id] for vec_id in range(9)}, 1, 1
    )


def test_handles_empty_input(spark, tmp_path):
    make_df(spark, "vec_id bigint, embedding array<float>", []).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.centroid_clustering(spark, str(tmp_path)).count() == 0


def test_clustering_job_matches_reference_on_sample_data(
    spark, sample_tables, tmp_path
):
    embeddings = pq.read_table(
        sample_tables / "sf0.001" / "embeddings.parquet"
    ).to_pylist()
    rows = [(row["vec_id"], row["embedding"]) for row in embeddings]
    invalid_rows = [
        (-1, [math.nan] * 64),
        (-2, [math.inf] * 64),
        (-3, [0.5] * 63),
        (-4, None),
        (-5, [None] * 64),
    ]
    input_df = make_df(
        spark, "vec_id bigint, embedding array<float>", rows + invalid_rows
    )
    input_df.write.parquet(f"{tmp_path}/embeddings.parquet")

    assignments, centroids = reference_k_means(
        {vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows},
        8,
        10,
        3,
    )
    inertias = Counter()
    for _, cluster_id, distance in assignments:
        inertias[cluster_id] += distance
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (
            vec_id,
            cluster_id,
            distance,
            inertias[cluster_id],
            inertias.total(),
            digests[cluster_id],
        )
        for vec_id, cluster_id, distance in assignments
    ]
    assert values(queries.centroid_clustering(spark, str(tmp_path))) == expected
