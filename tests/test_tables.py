"""Tests for versioned tables and scratch storage."""

from types import SimpleNamespace

import pytest

from jobledger.sources import scratch, tables
from jobledger.sources.tables import Table
from tests.support import crash_before_commit, make_df, values

SCHEMA = "id int, text string"


def test_unkeyed_table_appends_rows_until_overwritten(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/with space/t", SCHEMA)
    assert values(table.read()) == []
    table.add(make_df(spark, SCHEMA, [(1, "a")]))
    table.add(make_df(spark, SCHEMA, [(1, "b")]))
    before_overwrite_df = table.read()
    table.replace(make_df(spark, SCHEMA, [(2, None)]))
    assert values(before_overwrite_df) == [(1, "a"), (1, "b")]
    assert values(table.read()) == [(2, None)]


def test_upsert_replaces_all_rows_with_matching_keys_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UNMERGED_VERSIONS", 2)
    table = Table(spark, str(tmp_path), SCHEMA, key=["id"])
    table.replace(make_df(spark, SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (3, "d")]))
    for rows in ([(1, "e")], [(2, "f"), (2, "g")], [(1, "h"), (4, "i")]):
        table.add(make_df(spark, SCHEMA, rows))
    assert values(table.read()) == [(1, "h"), (2, "f"), (2, "g"), (3, "d"), (4, "i")]
    assert "compaction" in table.labels()


def test_uncommitted_write_is_never_visible(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/t", SCHEMA)
    table.replace(make_df(spark, SCHEMA, [(1, "old")]))
    with crash_before_commit("t"):
        table.replace(make_df(spark, SCHEMA, [(1, "half")]))
    assert values(table.read()) == [(1, "old")]
    table.add(make_df(spark, SCHEMA, [(2, "new")]))
    assert values(table.read()) == [(1, "old"), (2, "new")]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_commit_fails_on_concurrent_write_conflict(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)

    def write_with_concurrent_commit(path):
        make_df(spark, SCHEMA, [(1, "slow")]).write.parquet(path)
        table.replace(make_df(spark, SCHEMA, [(1, "fast")]))

    with pytest.raises(RuntimeError, match="Another job"):
        table.commit(write_with_concurrent_commit)
    assert values(table.read()) == [(1, "fast")]


def test_small_upserts_and_deletes_do_not_rewrite_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UNMERGED_VERSIONS", 6)
    table = Table(spark, str(tmp_path), SCHEMA, key=["id"])
    table.replace(spark.range(20_000).selectExpr("id", "sha2(string(id), 256) AS text"))
    base_version = table.newest()
    for row_id in range(30):
        updates_df, deletes_df = (
            spark.range(key, key + 1, numPartitions=1) for key in (row_id, 100 + row_id)
        )
        table.add(updates_df.selectExpr("id", "'new' AS text"), deleting=deletes_df)
    assert table.labels().count("compaction") >= 4
    df = table.read_with_version()
    assert df.where(df.version == base_version).count() == 20_000 - 60
    assert values(df.where(df.version != base_version), "id", "text") == [
        (row_id, "new") for row_id in range(30)
    ]
