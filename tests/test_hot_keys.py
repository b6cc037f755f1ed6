"""Skew-handling operators match their standard Spark equivalents and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    last,
    length,
    lit,
    spark_partition_id,
    when,
)

from jobledger.operators import pages, skew
from jobledger.operators.components import group_linked_nodes
from jobledger.operators.ordering import OrderedGroups
from jobledger.operators.skew import salted_join, adaptive_skew_join, top_per_group
from tests.support import assert_tables_equal, at, make_df, values

pytestmark = pytest.mark.usefixtures("many_partitions")

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Half the rows have key 0 and a tenth have a null key. `sparse` is null across several consecutive slices."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 10 != 1, row_id % 101)
    return spark.range(ROW_COUNT).select(
        "id", key.alias("key"), when(row_id % 2500 < 3, row_id).alias("sparse")
    )


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_sliced_scans_match_window_functions(skewed):
    groups = OrderedGroups.of(skewed, ["key"], ["id"])
    sparse = col("sparse")
    scanned = groups.scan(
        totals={"total": col("id")},
        overall={"size": lit(1)},
        previous={"before": sparse},
        following={"after": sparse},
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = {
        "total": F.sum("id").over(window),
        "size": count("*").over(Window.partitionBy("key")),
        "before": last(sparse, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "after": first(sparse, True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
    }
    assert_tables_equal(scanned.rows, skewed.withColumns(expected))
    assert (
        groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 4
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join_and_spreads_hot_key(spark, skewed, how):
    lookup_df = make_df(
        spark,
        "key int, name string",
        [(0, "hot"), (3, "one"), (3, "two"), (None, "null"), (500, "unused")],
    )
    joined_df = salted_join(
        skewed, lookup_df, ["key"], how, spread_by=["id"], hot_key_rows=100
    )
    assert_tables_equal(joined_df, skewed.join(lookup_df, "key", how))
    assert get_max_partition_rows(joined_df) < ROW_COUNT / 4


def test_aqe_splits_skewed_join_with_aggregate(skewed, set_conf):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    joined_df = adaptive_skew_join(skewed, skewed.groupBy("key").count(), ["key"])
    # The filter keeps both sides' value columns in the shuffle; join keys alone would compress to almost nothing.
    assert get_max_partition_rows(joined_df.where("id < count * 9")) < ROW_COUNT / 4


def test_top_per_group_applies_limit_before_shuffle(skewed, capsys):
    top_df = top_per_group(skewed, ["key"], [desc("id")], 2)
    top_df.explain()
    assert "2, Partial" in capsys.readouterr().out
    assert values(top_df.where("key = 0"), "place", "id") == [
        (1, ROW_COUNT - 2),
        (2, ROW_COUNT - 4),
    ]


@pytest.mark.parametrize(
    "broadcast_limit", [1 << 20, 0], ids=["few ties", "too many ties to broadcast"]
)
def test_tiebreak_loads_bodies_only_when_tied_rows_differ(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_limit)
    bodies = {"mixed": [None, "a", "bb", "c"], "alike": ["x", "y"], "alone": ["z"]}
    captures_df = make_df(
        spark,
        "captures",
        [("run", url, at(), body) for url in bodies for body in bodies[url]] * 3,
    )
    fetches_df = (
        pages.with_body_digest(captures_df)
        .withColumn("size", length("body"))
        .drop("body")
        .distinct()
    )
    sorted_rows = (
        pages.with_tiebreak(fetches_df, captures_df, "size")
        .orderBy("url", "tiebreak")
        .collect()
    )
    assert [row.tiebreak.body for row in sorted_rows if row.url == "mixed"] == bodies[
        "mixed"
    ]
    assert [row.tiebreak.body for row in sorted_rows if row.url != "mixed"] == [
        None
    ] * 3


def test_connected_components_group_long_chains_and_large_stars_across_partitions(
    spark,
):
    nodes = [f"n{i:03d}" for i in range(400)]
    random.Random(1).shuffle(nodes)
    chain = nodes[:150]
    star = nodes[150:390]
    isolated = nodes[390:]
    links = [
        *(
            (node, f"step {i + offset}")
            for i, node in enumerate(chain)
            for offset in (0, 1)
        ),
        *((node, "hub") for node in star),
        *((node, node) for node in isolated),
    ]
    memberships_df = make_df(spark, "node string, link string", links).withColumn(
        "near", F.hash("node", "link")
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert values(group_linked_nodes(memberships_df)) == sorted(expected)
