"""Tests for query plan properties that determine performance at scale."""

import re

import pytest

from jobledger.jobs import all_jobs
from jobledger.operators import ordering, pages, pruning, skew, tracker
from jobledger.operators.crawl import Crawl
from jobledger.sources.inputs import read_input
from tests.support import (
    assert_tables_equal,
    at,
    make_capture,
    make_df,
    values,
    write_tables,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_each_page_is_parsed_once(spark, data_dir, plan_of):
    plan = plan_of(Crawl.read(spark, data_dir).jobs)
    # One envelope parse for search pages, one for detail pages, and one parse of the state JSON.
    assert plan.count("parseJson(") == 3
    assert plan.count("regexp_extract(") == 1
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1


def test_failed_details_does_not_parse_html(spark, data_dir, plan_of):
    assert "Python" not in plan_of(all_jobs()["failed_details"](spark, data_dir))


def test_scans_prune_columns_and_push_down_filters(spark, data_dir, plan_of, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    assert "body" not in plan_of(all_jobs()["search_requests"](spark, data_dir))
    assert "full_description" not in plan_of(all_jobs()["market_cube"](spark, data_dir))
    assert "StringStartsWith(url," in plan_of(
        all_jobs()["detail_fields"](spark, data_dir)
    )


def test_exclude_terms_shuffles_once_without_python_udfs(spark, data_dir, plan_of):
    plan = plan_of(all_jobs()["exclude_terms"](spark, data_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "Python" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    "listed_runs, broadcast_bytes, in_plan",
    [
        (5, 0, "PushedFilters: [In(run_id"),
        (1, 1000, "BroadcastHashJoin"),
        (1, 0, "SortMergeJoin"),
    ],
)
def test_key_filter_returns_same_captures_with_each_strategy(
    spark,
    tmp_path,
    monkeypatch,
    plan_of,
    many_partitions,
    listed_runs,
    broadcast_bytes,
    in_plan,
):
    monkeypatch.setattr(pruning, "MAX_LISTED_KEYS", listed_runs)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    run_keys = [("",), ("it's é\\",)]
    input_dir = write_tables(
        tmp_path,
        captures=[
            make_capture("url", "", run_id=run) for (run,) in [*run_keys, ("other",)]
        ],
    )
    filter_by_run = pruning.make_key_filter(
        make_df(spark, "run_id string", run_keys), "run_id"
    )
    filtered_df = filter_by_run(read_input(spark, input_dir, "captures"))
    assert in_plan in plan_of(filtered_df)
    assert values(filtered_df, "run_id") == run_keys


def test_row_numbering_sorts_only_keys(spark, monkeypatch):
    sort_inputs = []
    original_fn = ordering.OrderedGroups.of
    monkeypatch.setattr(
        ordering.OrderedGroups,
        "of",
        lambda df, *args: sort_inputs.append(df) or original_fn(df, *args),
    )
    df = spark.range(25_000).selectExpr(
        "1L AS sheet_id", "id % 2 AS page", "id DIV 2 AS pos", "'wide' AS note"
    )
    numbered_df = tracker.assign_row_numbers(
        df, make_df(spark, "sheet_id long, next_row long", [(1, 7)]), ["page", "pos"]
    )
    assert numbered_df.where("row_no = 7 + page * 12500 + pos").count() == 25_000
    assert [("note" in df.columns, df.count()) for df in sort_inputs] == [(False, 4)]


@pytest.mark.parametrize(
    "words, fewest_alone", [(pruning.BITMAP_WORDS, 1800), (8, 1000), (1, 0)]
)
def test_duplicate_keys_are_never_marked_unique_at_any_bitmap_saturation(
    spark, monkeypatch, words, fewest_alone
):
    monkeypatch.setattr(pruning, "BITMAP_WORDS", words)
    df = spark.range(2200).selectExpr("id", "nullif(id % 2000, 0) AS key")
    unique_rows, possible_duplicates = (
        values(split_df, "id")
        for split_df in pruning.split_possible_duplicates(df, ["key"])
    )
    assert sorted(unique_rows + possible_duplicates) == values(df, "id")
    assert len(unique_rows) >= fewest_alone
    assert all(200 <= row_id < 2000 for (row_id,) in unique_rows)


@pytest.mark.parametrize("small_table_bytes", [0, pages.SMALL_TABLE_BYTES])
def test_latest_pages_selects_same_capture_for_large_and_small_tables(
    spark, tmp_path, monkeypatch, small_table_bytes
):
    monkeypatch.setattr(pages, "SMALL_TABLE_BYTES", small_table_bytes)
    fetches = [
        ("once", "a", 0),
        ("again", "z", 0),
        ("again", "b", 1),
        ("tied", "c", 0),
        ("tied", "d", 0),
    ]
    fetches += [("copied", "e", 0)] * 3 + [("failed", "f", 0)]
    captures = [
        {**make_capture(url, html), "captured_at": at(second)}
        for url, html, second in fetches
    ]
    input_dir = write_tables(
        tmp_path,
        captures=[*captures, {**captures[-1], "captured_at": at(1), "body": None}],
    )
    latest = values(
        pages.latest_pages(read_input(spark, input_dir, "captures")), "url", "html"
    )
    assert latest == [
        ("again", "b"),
        ("copied", "e"),
        ("failed", None),
        ("once", "a"),
        ("tied", "d"),
    ]


def test_pages_fetched_once_bypass_the_shuffle_and_are_still_parsed_once(
    spark, data_dir, monkeypatch, plan_of
):
    monkeypatch.setattr(pages, "SMALL_TABLE_BYTES", 0)
    plan = plan_of(Crawl.read(spark, data_dir).jobs)
    assert plan.count("BroadcastHashJoin LeftAnti") == 2
    assert "ReadSchema: struct<run_id:string,url:string>" in plan
    assert plan.count("parseJson(") == 3


@pytest.mark.parametrize("job", ["ingest_captures", "job_tracker"])
def test_jobs_return_same_rows_with_large_table_plan(spark, data_dir, monkeypatch, job):
    expected = all_jobs()[job](spark, data_dir).toArrow()
    monkeypatch.setattr(pages, "SMALL_TABLE_BYTES", 0)
    assert expected.num_rows > 0
    assert_tables_equal(all_jobs()[job](spark, data_dir), expected)


def test_sentence_positions_are_computed_without_sorting_words(
    spark, data_dir, plan_of
):
    assert "sum(size(words" not in plan_of(all_jobs()["exclude_terms"](spark, data_dir))


def test_sections_are_extracted_without_sorting_or_grouping_lines(
    spark, data_dir, plan_of
):
    plan = plan_of(all_jobs()["requirement_sections"](spark, data_dir))
    assert "Window" not in plan and "collect_list" not in plan
