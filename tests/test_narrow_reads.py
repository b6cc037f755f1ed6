"""Tests for read pruning: a batch scans only the data it needs, regardless of table size."""

import time
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import lit

from jobledger.operators import pruning
from jobledger.plans.tracking.daily_job import TrackerJob
from jobledger.sources.inputs import read_input
from jobledger.sources.schemas import LISTING_KEY
from jobledger.sources.scratch import materialize
from jobledger.stores.pages import PageStore, read_pages_if_current
from jobledger.stores.tracker import TrackerStore
from jobledger.streaming.base import with_source_file
from jobledger.streaming.captures import LatestDetails
from tests.support import (
    make_capture,
    crash_before_commit,
    make_detail_page,
    make_df,
    job_url,
    make_results_page,
    search,
    search_url,
    make_sheet,
    make_tracker_row,
    values,
    write_tables,
)

NEW_ROW_SCHEMA = "sheet_id bigint, run_id string, search_id bigint, page int, pos int, company string"


@contextmanager
def counting_rows_read(spark, counts):
    """Append to `counts` the number of input records read by the Spark jobs run in this context."""
    sc = spark.sparkContext
    job_group = f"counted-{time.time_ns()}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in status.getJobIdsForGroup(job_group)
        for stage_id in status.getJobInfo(job_id).stageIds
    }
    counts.append(
        sum(store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids)
    )


def upload(store, df):
    store.upload(store.plan_upload(df, LISTING_KEY))


def populate_table(table, num_rows, **column_exprs):
    """Overwrite a table with `num_rows` rows built from SQL expressions over `id`. Other columns are null."""
    expressions = (
        f"{column_exprs.get(name, 'NULL')} AS {name}" for name in table.schema.names
    )
    table.replace(table.spark.range(num_rows).selectExpr(*expressions))


def test_tracker_job_reads_stay_bounded_as_history_grows(spark, tmp_path):
    counts = []
    captures = [
        make_capture(search_url(1), make_results_page("a")),
        make_capture(job_url("a"), make_detail_page()),
    ]
    for size in (4_000, 40_000):
        tables = {
            "searches": [search(-1, sheet_id=1500)],
            "captures": captures,
            "sheets": [make_sheet(1500)],
        }
        existing_rows = [
            make_tracker_row(n // size + 1, n % size, run_id="old", company="Firm")
            for n in range(3 * size)
        ]
        input_dir = write_tables(tmp_path / str(size), tracker=existing_rows, **tables)
        job = TrackerJob(spark, input_dir, input_dir)
        assert job.added_rows().isEmpty()
        populate_table(job.summary, size, search_id="id * 2 - 1000")
        populate_table(
            job.snapshots._index, size, run_id="concat(char(97 + id % 26), id)"
        )
        (tmp_path / str(size) / "snapshots" / "records").mkdir()
        with counting_rows_read(spark, counts):
            job.process(read_input(spark, input_dir, "searches"))
        assert values(job.added_rows(), "sheet_id", "row_no") == [(1500, 4)]
    assert 0 < counts[1] <= 1.5 * counts[0]


def test_latest_details_reads_stay_bounded_as_table_grows(spark, tmp_path):
    counts = []
    input_dir = write_tables(
        tmp_path, captures=[make_capture(job_url(2000), make_detail_page("New"))]
    )
    for size in (4_000, 40_000):
        stream = LatestDetails(spark, str(tmp_path / str(size)))
        populate_table(stream.details, size, job_id="id")
        with counting_rows_read(spark, counts):
            stream._take_in(with_source_file(read_input(spark, input_dir, "captures")))
        assert values(stream.result().dropna(subset="title"), "job_id", "title") == [
            ("2000", "New")
        ]
    assert 0 < counts[1] <= 1.5 * counts[0]


def test_index_stays_consistent_after_edit_and_crash_before_index_commit(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        tracker=[
            make_tracker_row(1, company="Old"),
            make_tracker_row(2, note="no company yet"),
        ],
    )
    store = TrackerStore(spark, input_dir, input_dir)
    store.update(store.read().where("row_no = 2").withColumn("company", lit("Typed")))
    first_row = (1, "run", 1, 1, 0, None)
    second_row = (1, "run", 1, 1, 1, "Second")
    store.plan_upload(make_df(spark, NEW_ROW_SCHEMA, []), LISTING_KEY)
    with crash_before_commit("tracker_uploads"):
        upload(store, make_df(spark, NEW_ROW_SCHEMA, [first_row]))
    upload(store, make_df(spark, NEW_ROW_SCHEMA, [first_row, second_row]))
    assert values(store.read(), "row_no", "company") == [
        (1, "Old"),
        (2, "Typed"),
        (3, None),
        (4, "Second"),
    ]


def test_upload_reads_after_edit_stay_bounded_as_other_sheets_grow(spark, tmp_path):
    counts = []
    for size in (4_000, 40_000):
        existing_rows = [
            make_tracker_row(n // size + 1, n % size, run_id="old", company="Firm")
            for n in range(3 * size)
        ]
        input_dir = write_tables(tmp_path / str(size), tracker=existing_rows)
        store = TrackerStore(spark, input_dir, input_dir)
        store.update(
            store.read()
            .where("sheet_id = 1500 AND row_no = 3")
            .withColumn("company", lit(""))
        )
        with counting_rows_read(spark, counts):
            upload(
                store,
                make_df(
                    spark,
                    NEW_ROW_SCHEMA,
                    [(1500, "run", 1, 1, 0, "New"), (1501, "run", 2, 1, 0, "New")],
                ),
            )
        assert values(store.read().where("company = 'New'"), "sheet_id", "row_no") == [
            (1500, 3),
            (1501, 4),
        ]
    assert 0 < counts[1] <= 1.5 * counts[0]


def test_index_reclaims_row_numbers_after_delete_and_failed_upload(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        tracker=[make_tracker_row(5, sheet_id, company="Old") for sheet_id in (1, 2)],
    )
    store = TrackerStore(spark, input_dir, input_dir)
    store._write(
        store.read().limit(0), "sync", deleting=store.read().where("sheet_id = 1")
    )
    new_rows_df = make_df(
        spark, NEW_ROW_SCHEMA, [(1, "run", 1, 1, 0, "New"), (2, "run", 2, 1, 0, "New")]
    )
    upload_plan = store.plan_upload(new_rows_df, LISTING_KEY)
    assert values(upload_plan.rows, "sheet_id", "row_no") == [(1, 1), (2, 6)]
    with crash_before_commit("tracker"):
        store.upload(upload_plan)
    upload(store, new_rows_df)
    assert values(store.read(), "sheet_id", "row_no", "company") == [
        (1, 1, "New"),
        (2, 5, "Old"),
        (2, 6, "New"),
    ]


@pytest.mark.parametrize("listed_runs", [pruning.MAX_LISTED_KEYS, 0])
def test_single_run_scans_one_page_table_partition(
    spark, tmp_path, set_conf, monkeypatch, listed_runs
):
    input_dir = write_tables(
        tmp_path,
        captures=[
            make_capture("url", str(run), run_id=f"run{run}") for run in range(200)
        ],
    )
    captures_df = read_input(spark, input_dir, "captures")
    PageStore(spark, input_dir).load(captures_df)
    assert len(list(tmp_path.glob("captured_pages/*/bucket=*"))) == 16

    monkeypatch.setattr(pruning, "MAX_LISTED_KEYS", listed_runs)
    # Disable AQE so that the scans are the leaf nodes of the physical plan.
    set_conf("spark.sql.adaptive.enabled", "false")
    pages_df = read_pages_if_current(
        captures_df,
        input_dir,
        materialize(make_df(spark, "run_id string", [("run7",)])),
    )
    assert [page.html for page in pages_df.collect()] == ["7"]
    scan = pages_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "dynamicpruning" in scan.toString()
        and scan.metrics().apply("numPartitions").value() == 1
    )
