"""Tests for reporting and crash recovery in the main tracker job and the other upload jobs."""

import pytest

from jobledger.plans.archive.jobs import update_saved_jobs, upsert_job_catalog
from jobledger.plans.market.skills import top_skills
from jobledger.plans.tracking.daily_job import TrackerJob, job_tracker
from jobledger.plans.tracking.sheets import (
    append_tracker,
    next_free_row,
    upsert_tracker,
)
from jobledger.sources.tables import read_published
from tests.support import (
    at,
    make_capture,
    crash_before_commit,
    make_detail_page,
    make_df,
    job_url,
    make_job_record,
    reply,
    make_results_page,
    search,
    search_url,
    make_sheet,
    make_tracker_row,
    values,
    write_tables,
)

SEARCHES = [
    search(1),
    search(2, "other", sheet_id=404, max_pages=1),
    search(3, run_id="idle", max_pages=0),
]
EXPECTED_NEW_ROWS = [
    (2, job_url("a"), "SQL, Go"),
    (3, job_url("b"), ""),
    (4, job_url("a"), "SQL, Go"),
]


@pytest.fixture
def data(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("in"),
        searches=SEARCHES,
        captures=[
            make_capture(
                search_url(1),
                make_results_page("a", "b", "lost", {"id": None}, {"id": "a"}),
            ),
            make_capture(search_url(1, "other"), make_results_page("a")),
            make_capture(job_url("a"), make_detail_page()),
            make_capture(job_url("b"), make_detail_page(description="We write Rust")),
            make_capture(job_url("lost"), None),
        ],
        model_replies=[reply("a", "SQL, Go")],
        sheets=[make_sheet(1), make_sheet(2)],
        tracker=[
            make_tracker_row(1, company="Old", url=job_url("b"), note="mine"),
            make_tracker_row(2, note="in the way", run_id="uploaded"),
            make_tracker_row(1, sheet_id=2, note="untouched"),
        ],
        saved_jobs=[
            make_job_record("uploaded", 0, "u"),
            make_job_record("stuck", 0, "s"),
            make_job_record("homeless", 0, "h", sheet_id=404),
        ],
        headings=[("requirements", "requirements")],
        lexicon=[("SQL", "tool")],
    )


def added(df):
    return values(df, "row_no", "url", "core_requirements")


def test_outputs_and_reports(spark, data, tmp_path):
    assert added(job_tracker(spark, data, out_dir=str(tmp_path))) == EXPECTED_NEW_ROWS
    assert added(job_tracker(spark, data, out_dir=str(tmp_path))) == EXPECTED_NEW_ROWS

    job = TrackerJob(spark, data, str(tmp_path))
    notes = values(job.tracker.read(), "sheet_id", "row_no", "note")
    assert notes == [
        (1, 1, "mine"),
        (1, 2, ""),
        (1, 3, ""),
        (1, 4, ""),
        (2, 1, "untouched"),
    ]
    assert values(job.tracker.replaced_rows(), "row_no", "note") == [(2, "in the way")]
    assert values(job.snapshots.index(), "run_id", "records") == [
        ("idle", 0),
        ("run", 4),
    ]
    assert values(job.summary.read(), "search_id", "collected", "succeeded") == [
        (1, 5, 3),
        (2, 1, 1),
        (3, 0, 0),
    ]
    assert values(job.failures.read(), "stage", "search_id", "subject", "reason") == [
        ("detail", 1, job_url("lost"), "timeout"),
        ("model_call", 1, "b", "no_reply"),
        ("search_page", 1, search_url(2), "fetch_failed"),
        ("upload", 2, "404", "unknown_sheet"),
    ]


def test_later_upload_preserves_appended_row_without_company(spark, data, tmp_path):
    job = TrackerJob(spark, data, str(tmp_path))
    job.process(make_df(spark, "searches", [search(1)]))
    job.process(make_df(spark, "searches", [search(1), search(4, "other")]))
    assert values(job.added_rows().where("row_no > 3"), "row_no", "company") == [
        (4, None),
        (5, "Acme"),
    ]


def test_downstream_jobs_read_new_rows_when_input_and_output_share_dir(spark, data):
    job_tracker(spark, data, out_dir=data)
    assert values(next_free_row(spark, data), "sheet_id", "after_last") == [
        (1, 5),
        (2, 2),
    ]
    for _ in range(2):
        saved_jobs_df = update_saved_jobs(spark, data, out_dir=data)
        assert values(saved_jobs_df.where("run_id = 'run'"), "pos", "job_id") == [
            (0, "a"),
            (1, "b"),
            (2, "a"),
            (3, "a"),
        ]
    assert values(top_skills(spark, data), "skill") == [("go",), ("sql",)]
    catalog_df = upsert_job_catalog(spark, data, out_dir=data)
    assert values(catalog_df.where("job_id = 'b'"), "sightings", "action") == [
        (1, "kept")
    ]
    # Row 4 has no company, so this upload overwrites it.
    assert values(
        append_tracker(spark, data, out_dir=data).where("appended"), "row_no", "run_id"
    ) == [(4, "stuck")]
    assert values(
        upsert_tracker(spark, data, out_dir=data).where("row_no = 4"), "action"
    ) == [("kept",)]


def test_recovers_from_crash_at_each_step_without_data_loss_or_duplicates(
    spark, data, tmp_path
):
    job = TrackerJob(spark, data, str(tmp_path))
    for output, expected_rows in [
        ("snapshots/index", []),
        ("tracker", []),
        ("search_summary", EXPECTED_NEW_ROWS),
    ]:
        with crash_before_commit(output):
            job.process(make_df(spark, "searches", SEARCHES[:1]))
        assert added(job.added_rows()) == expected_rows

    assert added(job_tracker(spark, data, out_dir=str(tmp_path))) == EXPECTED_NEW_ROWS
    assert job.tracker.replaced_rows().count() == 1
    assert job.snapshots.read().count() == 4
    assert job.failures.read().count() == 4
    assert job.summary.read().count() == 3


@pytest.mark.parametrize(
    "extractor, expected",
    [
        ("rules", ["SQL", "", "SQL"]),
        ("tolerant", ["SQL", "", "SQL"]),
        (
            "jobledger.operators.inference:dry_run_model",
            ["Good, SQL", "Rust", "Good, SQL"],
        ),
    ],
)
def test_snapshot_and_tracker_contain_requirements_from_selected_extractor(
    spark, data, tmp_path, extractor, expected
):
    job = TrackerJob(spark, data, str(tmp_path), extractor=extractor)
    job.process(make_df(spark, "searches", [search(1, started_at=at(5))]))
    assert [row[2] for row in added(job.added_rows())] == expected
    assert [
        row.core_requirements
        for row in job.snapshots.read_run("run", "20260308_020005").collect()
    ] == expected


def test_unknown_extractor_raises_before_any_write(spark, data, tmp_path):
    with pytest.raises(ValueError, match="extractor must be"):
        job_tracker(spark, data, out_dir=str(tmp_path), extractor="rule")
    assert not list(tmp_path.iterdir())


def test_append_is_idempotent_after_overwriting_only_row_of_a_run(
    spark, data, tmp_path
):
    def upload():
        return values(
            append_tracker(spark, data, out_dir=str(tmp_path)),
            "sheet_id",
            "row_no",
            "run_id",
            "appended",
        )

    for is_new in (True, False):
        assert upload() == [
            (1, 1, None, False),
            (1, 2, "stuck", is_new),
            (2, 1, None, False),
        ]
    assert values(read_published(spark, f"{tmp_path}/failed_uploads")) == [
        (404, "homeless", 1, "unknown_sheet")
    ]


def test_upsert_is_idempotent(spark, data, tmp_path):
    first_df, second_df = (
        upsert_tracker(spark, data, out_dir=str(tmp_path)) for _ in range(2)
    )
    assert values(
        first_df.where("sheet_id = 1"), "row_no", "action", "company", "note"
    ) == [
        (1, "updated", "Acme", "mine"),
        (2, "kept", None, "in the way"),
        (3, "inserted", None, ""),
    ]
    assert values(second_df.drop("action")) == values(first_df.drop("action"))
