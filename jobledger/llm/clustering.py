"""Exact k-means on integer vectors, using the Shallot algorithm for nearest-centroid search.

Each vector's bounds and second-nearest centroid are checkpointed between iterations, so an iteration is a
single pass with no vector shuffle, and losing an executor reruns only its tasks. Along with the vectors,
each task writes per-cluster deltas: the changes to the count and sums caused by reassigned vectors.
Only these deltas are shuffled, so a dominant cluster or heavily duplicated vector does not cause skew.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    isnotnull,
    lit,
    posexplode,
    sha2,
    size,
)

from jobledger.llm.arrays import widen_to_fit, max_abs
from jobledger.llm.corpus import deduplicate_by_key
from jobledger.llm.shallot import (
    Bounds,
    Centroids,
    widen_for_distances,
    squared_distances,
)
from jobledger.sources.scratch import IterationCheckpointer

log = logging.getLogger(__name__)

# Maximum combined number of values in the centroids and their neighbour table, which are sent to every task.
MAX_MODEL_PARAMETERS = 1 << 23

_VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>, nearest int, second int, upper double, lower double, distance bigint"
_CLUSTER_DELTA_SCHEMA = "gained bigint, sums array<decimal(38,0)>, computed bigint"
_ARROW_STATE_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "vector": pa.list_(pa.int64()),
        "nearest": pa.int32(),
        "second": pa.int32(),
        "upper": pa.float64(),
        "lower": pa.float64(),
        "distance": pa.int64(),
        "gained": pa.int64(),
        "sums": pa.list_(pa.decimal128(38, 0)),
        "computed": pa.int64(),
    }
)


class ClusteringResult(NamedTuple):
    """`members` has `vec_id`, `cluster` and the squared `distance`, and `centroids` has `cluster` and `centroid`.

    `distances_computed` holds the number of distance computations not pruned by the bounds in each assignment step.
    """

    members: DataFrame
    centroids: DataFrame
    distances_computed: list[int]


def cluster_vectors(
    vectors_df: DataFrame, k: int, *, dimensions: int, rounds: int = 10, seed: int = 0
) -> ClusteringResult:
    """Cluster `vectors_df` (`vec_id` and an integer array `vector`) into `k` clusters.

    Centroids are initialized, in order, to the vectors with the lowest SHA-256 of '<seed>:<vec_id>'. With fewer
    than `k` vectors there are as many clusters as vectors. Each iteration assigns every vector to its nearest
    centroid, breaking ties by lowest index, and updates each centroid to the floor of its cluster's mean. Empty
    clusters keep their centroid. A final assignment runs after `rounds` iterations or on convergence.

    Vectors that are null, contain nulls or do not have exactly `dimensions` components are dropped. Arithmetic
    is exact at any magnitude; the job fails only if a final distance overflows a bigint. Other columns are
    ignored, rows are deduplicated with `deduplicate_by_key`, and empty input produces empty DataFrames.
    """
    if (
        k < 1
        or dimensions < 1
        or rounds < 0
        or k * (k + dimensions) > MAX_MODEL_PARAMETERS
    ):
        raise ValueError(
            f"k and dimensions must be positive, and k * (k + dimensions) at most {MAX_MODEL_PARAMETERS}"
        )
    spark = vectors_df.sparkSession
    typed_df = vectors_df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    is_valid = (size("vector") == dimensions) & (
        size(array_compact("vector")) == dimensions
    )
    checkpointer = IterationCheckpointer(spark)
    state_df = checkpointer.store(
        deduplicate_by_key(typed_df, "vec_id", "vector").where(is_valid)
    )
    centers = prev_centers = _init_centroids(state_df, k, seed).reshape(-1, dimensions)
    state_df = state_df.withColumns(_initial_bounds(len(centers)))

    counts = np.zeros((len(centers), 1), object)
    sums = np.zeros(centers.shape, object)
    distances_computed = []
    for step in range(rounds + 1 if len(centers) else 0):
        is_last = step == rounds or (step > 0 and (centers == prev_centers).all())
        assigned_df = checkpointer.store(
            _assign_clusters(
                state_df,
                Centroids(centers, prev_centers),
                is_first=not step,
                is_last=is_last,
            )
        )
        state_df = assigned_df.where(isnotnull("vec_id"))
        distances_computed.append(_apply_cluster_deltas(assigned_df, counts, sums))
        log.info(
            "Assignment %d computed %d distances for %d vectors",
            step + 1,
            distances_computed[-1],
            counts.sum(),
        )
        if is_last:
            break
        prev_centers = centers
        centers = np.where(counts > 0, sums // np.maximum(counts, 1), centers).astype(
            np.int64
        )

    cluster_ids = np.arange(len(centers), dtype=np.int32)
    center_array = pa.array(centers.tolist(), pa.list_(pa.int64()))
    centroids_df = spark.createDataFrame(
        pa.table({"cluster": cluster_ids, "centroid": center_array})
    )
    return ClusteringResult(
        state_df.select("vec_id", col("nearest").alias("cluster"), "distance"),
        centroids_df,
        distances_computed,
    )


def _init_centroids(vectors_df: DataFrame, k: int, seed: int) -> np.ndarray:
    sample = vectors_df.orderBy(
        sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    ).take(k)
    return np.array([row.vector for row in sample], np.int64)


def _initial_bounds(k: int) -> dict[str, Column]:
    """Return trivial bounds that hold for any vector."""
    bounds = Bounds(lit(0), lit(min(1, k - 1)), lit(float("inf")), lit(0.0))
    return {**bounds._asdict(), "distance": lit(None).cast("long")}


def _assign_clusters(
    state_df: DataFrame, centroids: Centroids, *, is_first: bool, is_last: bool
) -> DataFrame:
    """Return the vectors with updated bounds, followed by each task's cluster deltas (rows with a null `vec_id`)."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        delta = _ClusterDelta(*centroids.points.shape)
        for batch in batches:
            points = (
                batch["vector"]
                .flatten()
                .to_numpy()
                .reshape(-1, centroids.points.shape[1])
            )
            prev_bounds = Bounds(*(batch[name].to_numpy() for name in Bounds._fields))
            bounds, num_computed = centroids.assign(points, prev_bounds)
            delta.computed += num_computed
            is_reassigned = (bounds.nearest != prev_bounds.nearest) | is_first
            delta.add(bounds.nearest[is_reassigned], points[is_reassigned], 1)
            if not is_first:
                delta.add(prev_bounds.nearest[is_reassigned], points[is_reassigned], -1)
            columns = {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                **bounds._asdict(),
            }
            if is_last:
                distances = squared_distances(
                    widen_for_distances(points, centroids.points),
                    centroids.points[bounds.nearest],
                )
                columns["distance"] = distances.astype(np.int64)
            yield _build_state_batch(columns)
        yield _build_state_batch(delta.columns())

    return state_df.select("vec_id", "vector", *Bounds._fields).mapInArrow(
        assign, f"{_VECTOR_SCHEMA}, {_CLUSTER_DELTA_SCHEMA}"
    )


def _build_state_batch(columns: dict) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["nearest"]), field.type)
        for field in _ARROW_STATE_SCHEMA
    }
    return pa.record_batch(null_columns | columns, schema=_ARROW_STATE_SCHEMA)


class _ClusterDelta:
    """Accumulates one task's changes to each cluster's count and sums. Sums use arbitrary-precision integers."""

    def __init__(self, k: int, dimensions: int):
        self.gained = np.zeros(k, np.int64)
        self.sums = np.zeros((k, dimensions), object)
        self.computed = 0

    def add(self, cluster_ids: np.ndarray, points: np.ndarray, sign: int) -> None:
        points = widen_to_fit(points, max_abs(points) * len(points))
        unique_ids, inverse, counts = np.unique(
            cluster_ids, return_inverse=True, return_counts=True
        )
        sums = np.zeros((len(unique_ids), points.shape[1]), points.dtype)
        np.add.at(sums, inverse, points)
        self.gained[unique_ids] += sign * counts
        self.sums[unique_ids] += sign * sums.astype(object)

    def columns(self) -> dict:
        """Return deltas for changed clusters. Cluster 0 is always included to report the distance computation count."""
        cluster_ids = np.union1d(
            0, np.flatnonzero((self.gained != 0) | (self.sums != 0).any(axis=1))
        )
        return {
            "nearest": cluster_ids.astype(np.int32),
            "gained": self.gained[cluster_ids],
            "sums": self.sums[cluster_ids].tolist(),
            "computed": np.where(cluster_ids == 0, self.computed, 0),
        }


def _apply_cluster_deltas(
    assigned_df: DataFrame, counts: np.ndarray, sums: np.ndarray
) -> int:
    """Update `counts` and `sums` in place and return the number of distances computed.

    Collects one row per centroid component to the driver.
    """
    deltas_df = assigned_df.select(
        "nearest", "gained", "computed", posexplode("sums").alias("axis", "sum")
    )
    totals_df = deltas_df.groupBy("nearest", "axis").agg(
        F.sum("gained"), F.sum("sum"), F.sum("computed")
    )
    total_computed = 0
    for cluster_id, axis, count_delta, sum_delta, num_computed in totals_df.collect():
        sums[cluster_id, axis] += int(sum_delta)
        if axis == 0:
            counts[cluster_id] += count_delta
            total_computed += num_computed
    return total_computed
