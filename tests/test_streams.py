"""Streaming results match batch SQL over the full table, regardless of how the rows arrive."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from jobledger.jobs import all_jobs
from jobledger.sql_statements import load_statement
from jobledger.streaming.captures import FetchHealth, LatestDetails
from jobledger.streaming.saved_jobs import NewJobs, stream_skill_demand
from jobledger.streaming.searches import IncrementalRuns
from jobledger.streaming.timelines import stream_failure_streaks
from tests.support import (
    assert_tables_equal,
    at,
    make_capture,
    simulate_crash_before_commit,
    write_to_landing,
    read_rows,
    make_job_record,
    run_sql,
    run_named_statement,
    values,
)

SOURCES = {
    "stream_new_jobs": "saved_jobs",
    "stream_skill_demand": "saved_jobs",
    "stream_fetch_health": "captures",
    "stream_latest_details": "captures",
    "stream_listing_details": "captures",
    "stream_crawl_sessions": "captures",
    "stream_failure_streaks": "captures",
}


def split_with_duplicates(rows):
    """Randomly order the rows and split them into two batches, with duplicates within and across batches."""
    rows = random.Random(7).sample(rows, len(rows))
    middle, overlap = len(rows) // 2, len(rows) // 8
    return rows[: middle + overlap] + rows[:overlap], rows[middle:]


@pytest.mark.parametrize("name", SOURCES)
def test_stream_matches_sql_with_late_rows_duplicates_and_batch_replay(
    spark, data_dir, tmp_path, name
):
    first_batch, second_batch = split_with_duplicates(
        read_rows(data_dir, SOURCES[name])
    )

    def ingest(rows):
        landing_dir = write_to_landing(tmp_path / "landing", SOURCES[name], rows)
        return all_jobs()[name](
            spark, data_dir, out_dir=str(tmp_path), landing_dir=landing_dir
        )

    ingest(first_batch)
    simulate_crash_before_commit(tmp_path)
    assert_tables_equal(ingest(second_batch), run_sql(data_dir, load_statement(name)))


def test_backfill_runs_in_multiple_micro_batches(spark, data_dir, tmp_path):
    stream = NewJobs(spark, str(tmp_path))
    assert_tables_equal(
        stream.run(data_dir, None), run_sql(data_dir, load_statement("stream_new_jobs"))
    )
    assert len(stream.feed.labels()) == 3


def test_running_stream_updates_table_after_each_micro_batch(spark, tmp_path):
    stream = FetchHealth(spark, str(tmp_path))
    (query,) = stream.start(
        write_to_landing(tmp_path / "landing", "captures", [make_capture("a", "fine")]),
        processingTime="1 second",
    )
    try:
        query.processAllAvailable()
        assert values(stream.result(), "fetches", "failed") == [(1, 0)]
        write_to_landing(
            tmp_path / "landing",
            "captures",
            [make_capture("a", "fine"), make_capture("b", None)],
        )
        # Wait twice: the first call may return after a trigger that listed the directory just before the write.
        query.processAllAvailable()
        query.processAllAvailable()
        assert values(stream.result(), "fetches", "failed") == [(2, 1)]
    finally:
        query.stop()


def test_restart_after_clock_rollback_counts_each_job_once(
    spark, tmp_path, monkeypatch
):
    def ingest(*job_ids):
        records = [
            make_job_record("run", 0, job_id, core_requirements="SQL")
            for job_id in job_ids
        ]
        landing_dir = write_to_landing(tmp_path / "landing", "saved_jobs", records)
        return values(
            stream_skill_demand(
                spark, "unused", out_dir=str(tmp_path), landing_dir=landing_dir
            ),
            "jobs",
        )

    assert ingest("a") == [(1,)] * 7
    monkeypatch.setattr(
        F, "current_timestamp", lambda: expr("current_timestamp() - INTERVAL 1 DAY")
    )
    assert ingest("a", "b", "c") == [(3,)] * 7


def test_malformed_envelopes_are_quarantined_once(spark, tmp_path):
    stream = LatestDetails(spark, str(tmp_path))
    # The second body is intentionally truncated.
    captures = [
        make_capture("timed out", None),
        {**make_capture("garbled", ""), "body": '{"status'},
    ]
    for _ in range(2):
        stream.catch_up(
            write_to_landing(tmp_path / "landing", "captures", captures * 2)
        )
    assert values(stream.quarantine.read(), "url", "body") == [("garbled", '{"status')]


def test_late_arriving_success_retracts_alert(spark, tmp_path):
    def ingest(*captures):
        landing_dir = write_to_landing(tmp_path / "landing", "captures", captures)
        return values(
            stream_failure_streaks(
                spark, "unused", out_dir=str(tmp_path), landing_dir=landing_dir
            )
        )

    assert ingest(*(make_capture("page", None, second) for second in (1, 2, 4))) == [
        ("run", 1, at(1), at(4), 3, None)
    ]
    assert ingest(make_capture("page", "fine", 3)) == []


def test_each_ingested_search_is_snapshotted_and_uploaded_exactly_once(
    spark, data_dir, tmp_path
):
    first_batch, second_batch = split_with_duplicates(read_rows(data_dir, "searches"))
    IncrementalRuns(spark, data_dir, str(tmp_path)).catch_up(
        write_to_landing(tmp_path / "landing", "searches", first_batch)
    )
    simulate_crash_before_commit(tmp_path)
    stream = IncrementalRuns(spark, data_dir, str(tmp_path))
    added_df = stream.run(
        data_dir, write_to_landing(tmp_path / "landing", "searches", second_batch)
    )

    expected_rows = run_sql(data_dir, load_statement("job_tracker"))
    assert_tables_equal(
        added_df.drop("search_id", "page", "pos", "row_no"),
        expected_rows.drop_columns("row_no"),
    )
    assert_tables_equal(
        added_df.select("sheet_id", "row_no"),
        expected_rows.select(["sheet_id", "row_no"]),
    )
    row_numbers_by_search = defaultdict(list)
    for search_id, _, _, row_no in values(
        added_df, "search_id", "page", "pos", "row_no"
    ):
        row_numbers_by_search[search_id].append(row_no)
    assert all(
        rows == list(range(rows[0], rows[0] + len(rows)))
        for rows in row_numbers_by_search.values()
    )

    expected_snapshots = run_sql(data_dir, load_statement("write_snapshot"))
    assert_tables_equal(
        stream.job.snapshots.read().select(expected_snapshots.column_names),
        expected_snapshots,
    )
    assert stream.job.summary.read().count() == len(
        run_named_statement(data_dir, "run_summary")
    )
