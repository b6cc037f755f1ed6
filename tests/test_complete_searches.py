"""Tests for streaming search completion against a brute-force Python reference. All pages are synthetic."""

import json
import random
from datetime import timedelta

import pytest

from jobledger.sql_statements import load_statement
from jobledger.streaming.complete_searches import (
    CompleteSearches,
    stream_complete_searches,
)
from tests.support import (
    assert_tables_equal,
    at,
    make_capture,
    crash_before_commit,
    make_detail_page,
    simulate_crash_before_commit,
    job_url,
    write_to_landing,
    read_rows,
    reply,
    make_results_page,
    run_sql,
    search,
    search_url,
    make_sheet,
    values,
    write_tables,
)

JOB_IDS_BY_PAGE = {
    make_results_page(*ids): ids for ids in ("a", "ab", "bab", "c", "cd")
} | {make_results_page({"id": None}): ""}


def compute_expected_outcome(search_row, captures, timeout):
    run_captures = sorted(
        (row["captured_at"], row["body"], row["url"])
        for row in captures
        if row["run_id"] == search_row["run_id"]
    )

    def compute_state(as_of):
        pages = {
            url: json.loads(body).get("solution", {}).get("response")
            for time, body, url in run_captures
            if time <= as_of
        }
        required_urls, job_ids = set(), []
        for url in (
            search_url(page + 1, search_row["query"])
            for page in range(search_row["max_pages"])
        ):
            required_urls.add(url)
            if pages.get(url) not in JOB_IDS_BY_PAGE:
                break
            required_urls.update(map(job_url, JOB_IDS_BY_PAGE[pages[url]]))
            job_ids += [
                job_id
                for job_id in JOB_IDS_BY_PAGE[pages[url]]
                if pages.get(job_url(job_id)) is not None
            ]
        return (
            as_of,
            len(required_urls - pages.keys()),
            job_ids,
            len(job_ids) * (search_row["sheet_id"] == 1),
        )

    start = search_row["started_at"]
    deadline = search_row["started_at"] + timeout
    states = map(
        compute_state,
        [start, *(time for time, _, _ in run_captures if start < time <= deadline)],
    )
    complete_states = (("complete", *state) for state in states if not state[1])
    return search_row["search_id"], *next(
        complete_states, ("timed_out", *compute_state(deadline))
    )


def test_outcomes_match_reference_with_refetches_ties_and_timeouts(spark, tmp_path):
    rng = random.Random(3)
    run_ids = ["hot"] * 12 + [f"run{i}" for i in range(25)]
    searches = [
        search(
            n,
            rng.choice("qr"),
            rng.choice(run_ids),
            rng.choice([1, 1, 404]),
            at(60 * rng.randrange(9)),
            n % 5 - 1,
        )
        for n in range(300)
    ]
    pages = [
        (search_url(page, query), [*JOB_IDS_BY_PAGE, make_results_page(), None])
        for page in (1, 2, 3)
        for query in "qr"
    ]
    pages += [(job_url(job_id), [make_detail_page(), "", None]) for job_id in "abcd"]
    fetches = (rng.choice(pages) for _ in range(700))
    captures = [
        make_capture(
            url, rng.choice(responses), 60 * rng.randrange(12), rng.choice(run_ids)
        )
        for url, responses in fetches
    ]
    input_dir = write_tables(
        tmp_path / "in",
        searches=searches,
        captures=captures + captures[:50],
        sheets=[make_sheet()],
    )

    expected = [
        compute_expected_outcome(search_row, captures, timedelta(minutes=4))
        for search_row in searches
    ]
    assert (
        values(
            stream_complete_searches(
                spark, input_dir, out_dir=str(tmp_path), wait_minutes=4
            )
        )
        == expected
    )
    assert {(status, bool(job_ids)) for _, status, _, _, job_ids, _ in expected} == {
        (status, has_jobs)
        for status in ("complete", "timed_out")
        for has_jobs in (True, False)
    }

    stream = CompleteSearches(spark, input_dir, str(tmp_path))
    assert len(stream.closed.labels()) >= 3
    rows = values(stream.job.added_rows(), "search_id", "page", "pos", "row_no", "url")
    assert [row[4] for row in rows] == [
        job_url(job) for *_, jobs, uploaded in expected if uploaded for job in jobs
    ]
    assert sorted(row[3] for row in rows) == list(range(1, len(rows) + 1))
    assert all(
        next_row[3] == row[3] + 1
        for row, next_row in zip(rows, rows[1:])
        if row[0] == next_row[0]
    )


def test_matches_reference_sql_when_sample_data_arrives_at_once(
    spark, data_dir, tmp_path
):
    for source in ("searches", "captures"):
        write_to_landing(tmp_path / source, source, read_rows(data_dir, source))
    closed_df = stream_complete_searches(
        spark, data_dir, landing_dir=str(tmp_path), finish=True
    )
    assert_tables_equal(
        closed_df, run_sql(data_dir, load_statement("stream_complete_searches"))
    )


def test_pending_search_survives_restarts_and_is_uploaded_exactly_once(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", sheets=[make_sheet()], model_replies=[reply("a", "SQL")]
    )

    def ingest(source, *rows):
        write_to_landing(tmp_path / source, source, rows)
        stream = CompleteSearches(spark, input_dir, str(tmp_path / "out"))
        stream.catch_up(str(tmp_path))
        return stream

    stream = ingest(
        "searches", search(1, max_pages=1), search(2, "stuck", sheet_id=404)
    )
    assert (
        values(stream.waiting.read(), "search_id") == [(1,), (2,)]
        and not stream.closed.exists()
    )

    captures = [
        make_capture(search_url(1), make_results_page("a"), 5),
        make_capture(job_url("a"), make_detail_page("First"), 9),
    ]
    with crash_before_commit("closed_searches"):
        ingest(
            "captures",
            *captures,
            make_capture(job_url("a"), make_detail_page("Too late"), 10),
        )
    ingest("searches", search(1, max_pages=1))
    simulate_crash_before_commit(tmp_path / "out")
    stream = ingest("searches")
    assert values(stream.result()) == [(1, "complete", at(9), 0, ["a"], 1)]

    stream.finish(until=at(1, hours=2))
    assert values(stream.result())[1:] == [(2, "timed_out", at(hours=2), 1, [], 0)]
    assert values(stream.missing.read()) == [(2, "run", search_url(1, "stuck"))]
    assert values(stream.job.added_rows(), "row_no", "role", "core_requirements") == [
        (1, "First", "SQL")
    ]
    assert values(stream.job.snapshots.read(), "title") == [("First",)]
    assert values(
        stream.job.failures.read().where("stage = 'upload'"), "search_id"
    ) == [(2,)]
    assert stream.waiting.read().isEmpty()


def test_later_searches_trigger_timeouts_when_no_captures_arrive(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", sheets=[make_sheet()])
    start_times = [at(), at(minutes=1), at(1, minutes=150)]
    write_to_landing(
        tmp_path / "searches",
        "searches",
        [search(i, started_at=start) for i, start in enumerate(start_times)],
    )
    dirs = {"out_dir": str(tmp_path / "out"), "landing_dir": str(tmp_path)}
    closed_df = stream_complete_searches(spark, input_dir, **dirs, silence_minutes=30)
    assert values(closed_df) == [(0, "timed_out", at(hours=2), 1, [], 0)]
    assert values(
        CompleteSearches(spark, input_dir, dirs["out_dir"]).waiting.read(), "search_id"
    ) == [(1,), (2,)]


def test_rejects_negative_wait_minutes(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot be negative"):
        stream_complete_searches(
            spark, "unused", out_dir=str(tmp_path), wait_minutes=-1
        )
