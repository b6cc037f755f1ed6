"""Exact top-k inner-product search as a Voronoi kNN join.

See Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). Adding one
dimension maps all vectors onto the unit sphere, where a larger inner product means a smaller distance
(Neyshabur and Srebro, 2015). Queries and data are partitioned into cells by nearest pivot. Per-cell
statistics give an upper bound on the distance from a cell's queries to their k-th neighbours, which
determines the candidate rows for each group of query cells. Only those rows are shuffled to the group,
which is searched in tiles of bounded size. The choice of pivots affects pruning, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
    xxhash64,
)

from jobledger.llm.arrays import widen_to_fit, expand_counts, max_abs
from jobledger.llm.corpus import bounded_sample, deduplicate_by_key
from jobledger.operators.skew import top_per_group
from jobledger.sources.scratch import materialize_all

MAX_PIVOTS = 1024

# Floating-point tolerance for distances on the unit sphere.
_MARGIN = 1e-6
_SCORES_PER_BATCH = 1 << 21
_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint, overflow int"


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings. Each task holds about `tile_queries` queries and `tile_rows` data rows.

    Larger tiles reduce replication. The broadcast routing table has at most `pivots` squared rows.
    """

    pivots: int = 256
    tile_queries: int = 16_384
    tile_rows: int = 16_384

    def __post_init__(self):
        if not 1 <= self.pivots <= MAX_PIVOTS:
            raise ValueError(f"There must be 1 to {MAX_PIVOTS} pivots")


def quantized(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(`scale` * x). Return null if any component is null or non-finite.

    Otherwise, a component that overflows bigint fails the job instead of silently dropping the vector.
    """

    def quantize(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(
            raise_error("A component overflows bigint")
        )

    return when(
        forall(vector, lambda value: F.abs(value) < float("inf")),
        transform(vector, quantize),
    )


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """For each query, return the `k` rows of `data` with the largest inner product, or all if there are fewer.

    Both inputs need `vec_id` and an integer array `vector`, and are deduplicated with `deduplicate_by_key`.
    Other columns are ignored. Shorter vectors are zero-padded, and vectors that are null or contain a null
    are dropped. Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, with ties broken by lowest
    `vec_id`. Scores are exact at any magnitude, and bigint overflow fails the job only for a score that is
    returned. The result is empty if either input is empty.
    """
    spark = data.sparkSession
    queries, data = materialize_all(
        _filter_valid_vectors(queries), _filter_valid_vectors(data)
    )
    max_exprs = F.max(F.size("vector")), F.max("squared_length")
    (query_width, _), (data_width, max_squared_norm) = (
        queries.agg(*max_exprs).first(),
        data.agg(*max_exprs).first(),
    )
    scores = spark.createDataFrame([], _SCORES_SCHEMA)
    if query_width is not None and data_width is not None:
        sphere = _SphereTransform(
            max(query_width, data_width), math.sqrt(max_squared_norm) or 1.0
        )
        pivots = sphere.data_points(
            bounded_sample(data, "vec_id", layout.pivots).toArrow()["vector"]
        )
        queries, data = materialize_all(
            _assign_cells(queries, sphere.query_points, pivots),
            _assign_cells(data, sphere.data_points, pivots),
        )
        query_tiles, data_tiles = _assign_tiles(
            queries, data, pivots, k + skip_own_id, layout
        )
        search = partial(_search_tile, width=sphere.width, k=k, skip_own_id=skip_own_id)
        tile_keys = ("group", "query_block", "data_block")
        cogrouped = query_tiles.groupBy(*tile_keys).cogroup(
            data_tiles.groupBy(*tile_keys)
        )
        scores = cogrouped.applyInArrow(
            lambda query_tile, data_tile: search(query_tile, data_tile), _SCORES_SCHEMA
        )
    top_k = top_per_group(
        scores, ["query_id"], [desc("overflow"), desc("score"), "vec_id"], k, "rank"
    )
    score = when(col("overflow") == 0, col("score")).otherwise(
        raise_error("A score overflows bigint")
    )
    return top_k.select("query_id", "rank", "vec_id", score.alias("score"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_length = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    deduplicated = deduplicate_by_key(typed, "vec_id", "vector").withColumn(
        "squared_length", squared_length
    )
    return deduplicated.where(isnotnull("squared_length"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[expand_counts(pc.list_value_length(vectors).to_numpy())] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


@dataclass(frozen=True)
class _SphereTransform:
    """Maps vectors of up to `width` dimensions onto the unit sphere, so distance ranks them by inner product."""

    width: int
    longest: float

    def data_points(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.width + 1) / self.longest
        points[:, -1] = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        return points

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.width + 1)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def _assign_cells(vectors: DataFrame, to_points, pivots: np.ndarray) -> DataFrame:
    """Add each vector's `cell` (the index of its nearest pivot) and its `distance` to that pivot."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_points(batch["vector"])
            cell = np.argmax(points @ pivots.T, axis=1)
            distance = np.linalg.norm(points - pivots[cell], axis=1)
            yield batch.append_column("cell", pa.array(cell)).append_column(
                "distance", pa.array(distance)
            )

    schema = "vec_id bigint, vector array<bigint>, cell bigint, distance double"
    return vectors.select("vec_id", "vector").mapInArrow(assign, schema)


def _collect_cell_stats(cells: DataFrame) -> list[Row]:
    stats = cells.groupBy("cell").agg(
        count("*").alias("rows"), F.max("distance").alias("radius")
    )
    return sorted(stats.collect())


def _group_query_cells(
    query_cells: list[Row], pivot_distances: np.ndarray, size: int
) -> Iterator[list[Row]]:
    """Greedily group the largest remaining query cell with its nearest cells, about `size` queries per group."""
    remaining = list(query_cells)
    while remaining:
        seed_cell = max(remaining, key=lambda stats: stats.rows).cell
        remaining.sort(key=lambda stats: pivot_distances[seed_cell, stats.cell])
        num_cells = max(
            np.searchsorted(
                np.cumsum([stats.rows for stats in remaining]), size, "right"
            ),
            1,
        )
        yield remaining[:num_cells]
        remaining = remaining[num_cells:]


def _assign_tiles(
    queries: DataFrame,
    data: DataFrame,
    pivots: np.ndarray,
    num_neighbours: int,
    layout: SearchLayout,
) -> tuple[DataFrame, DataFrame]:
    """Assign tiles to the queries and to the data rows that could be among their `num_neighbours` nearest."""
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    data_cells = _collect_cell_stats(data)
    nearest = top_per_group(
        data.select("cell", "distance"), ["cell"], ["distance"], num_neighbours
    ).toArrow()
    nearest_cells = nearest["cell"].to_numpy()
    nearest_distances = nearest["distance"].to_numpy()

    def compute_lower_bounds(query_cell: Row) -> np.ndarray:
        """Return, per data cell, the minimum distance from its pivot for a row to be a candidate for `query_cell`."""
        upper_bounds = np.sort(
            query_cell.radius
            + pivot_distances[query_cell.cell, nearest_cells]
            + nearest_distances
        )
        search_radius = (
            upper_bounds[num_neighbours - 1]
            if len(upper_bounds) >= num_neighbours
            else np.inf
        )
        return (
            pivot_distances[query_cell.cell]
            - query_cell.radius
            - search_radius
            - _MARGIN
        )

    query_routes, data_routes = [], []
    for index, group in enumerate(
        _group_query_cells(
            _collect_cell_stats(queries), pivot_distances, layout.tile_queries
        )
    ):
        lower_bounds = np.min(
            [compute_lower_bounds(query_cell) for query_cell in group], axis=0
        )
        candidate_cells = [
            stats for stats in data_cells if stats.radius >= lower_bounds[stats.cell]
        ]
        query_blocks = math.ceil(
            sum(stats.rows for stats in group) / layout.tile_queries
        )
        data_blocks = math.ceil(
            sum(stats.rows for stats in candidate_cells) / layout.tile_rows
        )
        tiling = (index, query_blocks, data_blocks)
        query_routes += [(stats.cell, 0.0, *tiling) for stats in group]
        data_routes += [
            (stats.cell, lower_bounds[stats.cell], *tiling) for stats in candidate_cells
        ]
    return _route(queries, query_routes, "query", "data"), _route(
        data, data_routes, "data", "query"
    )


def _route(
    cells: DataFrame, routes: list[tuple], side: str, other_side: str
) -> DataFrame:
    """Hash each row into one block of `side` and replicate it across all blocks of `other_side`."""
    columns = ["cell", "least", "group", "query_blocks", "data_blocks"]
    routing_table = cells.sparkSession.createDataFrame(
        pa.table(list(zip(*routes)), columns)
    )
    routed = cells.join(broadcast(routing_table), "cell").where(
        col("distance") >= col("least")
    )
    block = pmod(xxhash64("vec_id"), f"{side}_blocks").alias(f"{side}_block")
    other_blocks = explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
        f"{other_side}_block"
    )
    return routed.select("vec_id", "vector", "group", block, other_blocks)


def _search_tile(
    queries: pa.Table, data: pa.Table, width: int, k: int, skip_own_id: bool
) -> pa.Table:
    data, batch_size = data.sort_by("vec_id"), max(
        _SCORES_PER_BATCH // max(len(data), 1), 1
    )
    data_ids = data["vec_id"].to_numpy()
    vectors = _to_matrix(data["vector"], width)
    batches = (
        queries.slice(start, batch_size)
        for start in range(0, max(len(queries), 1), batch_size)
    )
    return pa.concat_tables(
        _select_top_k(batch, data_ids, vectors, k, skip_own_id) for batch in batches
    )


def _select_top_k(
    queries: pa.Table,
    data_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    scores = _inner_products(_to_matrix(queries["vector"], vectors.shape[1]), vectors)
    num_neighbours = k + skip_own_id
    mask = np.ones(scores.shape, bool)
    if len(data_ids) > num_neighbours:
        cutoff = np.partition(scores, -num_neighbours, axis=1)[:, [-num_neighbours]]
        above, tied = scores > cutoff, scores == cutoff
        mask = above | (
            tied
            & (tied.cumsum(axis=1) <= num_neighbours - above.sum(axis=1, keepdims=True))
        )
    if skip_own_id:
        mask &= query_ids[:, None] != data_ids
    query, row = np.nonzero(mask)
    top_scores = scores[query, row]
    bigint = np.iinfo(np.int64)
    overflow = (top_scores > bigint.max).astype(np.int32) - (top_scores < bigint.min)
    score = np.where(overflow, 0, top_scores).astype(np.int64)
    return pa.table(
        {
            "query_id": query_ids[query],
            "vec_id": data_ids[row],
            "score": score,
            "overflow": overflow,
        }
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the much faster floating-point matmul when no sum can exceed 2**53."""
    upper_bound = max_abs(left) * max_abs(right) * left.shape[1]
    if upper_bound < 2**53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return widen_to_fit(left, upper_bound) @ right.T
