"""Connected components using the alternating large-star and small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
logarithmically with path length, and no component has to be collected into a single task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from jobledger.operators.skew import salted_join
from jobledger.sources.scratch import materialize

# Pickle this module by value so executors can run the contraction step without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_NODES_IN_MEMORY = 1_000_000


def group_linked_nodes(memberships: DataFrame) -> DataFrame:
    """Group the `node`s that share a `link`, directly or transitively.

    See `connected_components` for the `near` input column and the `node` and `root` output columns.
    """
    link_roots = memberships.groupBy("link").agg(F.min("node").alias("root"))
    edges = salted_join(memberships, link_roots, ["link"], spread_by=["node"]).where(
        col("node") != col("root")
    )
    return connected_components(edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of `edges`, each of which points from a `node` to a smaller `root`.

    Returns `node` and `root`, the minimum node of its component, for every node that is not itself a
    root. `near` is only a partitioning hint: edges in the same component should tend to have similar values.
    """
    # Sort so that contraction is deterministic across task retries.
    sort_cols = ("near", "root", "node")
    partitioned = (
        edges.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("node", "root")
    )
    edges = materialize(
        partitioned.mapInPandas(_contract_partition, partitioned.schema).distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Contract a partition's components into stars with union-find, which avoids most global iterations."""
    parent: dict[str, str] = {}

    def find(node: str) -> str:
        while (parent_node := parent.get(node, node)) != node:
            parent[node] = parent.get(parent_node, parent_node)
            node = parent[node]
        return node

    def flush_star_edges() -> pd.DataFrame:
        rows = [(node, find(node)) for node in parent]
        parent.clear()
        return pd.DataFrame(rows, columns=["node", "root"])

    for batch in batches:
        for edge in zip(batch["node"], batch["root"]):
            min_root, max_root = sorted(map(find, edge))
            if min_root != max_root:
                parent[max_root] = min_root
        if len(parent) > _MAX_NODES_IN_MEMORY:
            yield flush_star_edges()
    yield flush_star_edges()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.select("node", lit(True).alias("has_root")).union(
        edges.select("root", lit(False))
    )
    node_status = endpoints.groupBy("node").agg(
        (F.max("has_root") & (count("*") > 1)).alias("unsettled")
    )
    return node_status.where("unsettled").count() == 0


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_roots, ["root"], "left", spread_by=["node"])
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = salted_join(edges, _min_root_per_node(edges), ["node"], spread_by=["root"])
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()
