"""Daily tracker sheet maintenance: syncing manual edits, computed cells, lost job recovery and predicted priorities."""

from collections import defaultdict

from jobledger.plans.tracking.advice import fill_tracker_cells
from jobledger.plans.tracking.daily_job import job_tracker
from jobledger.plans.tracking.follow_ups import (
    apply_learned_models,
    fill_priority,
    recover_lost_jobs,
)
from jobledger.plans.tracking.sheets import next_free_row, sync_tracker
from jobledger.sources.tables import VersionedFolder, read_published
from jobledger.sql_statements import load_statement
from jobledger.stores.tracker import TrackerStore
from tests.support import (
    assert_tables_equal,
    at,
    make_capture,
    crash_before_commit,
    make_detail_page,
    make_df,
    job_url,
    read_rows,
    make_job_record,
    make_results_page,
    run_sql,
    search,
    search_url,
    make_sheet,
    make_tracker_row,
    values,
    write_tables,
)


def test_next_upload_preserves_checkbox_edits_and_manually_added_rows(spark, tmp_path):
    def run_day(day, job_id, tracker):
        pages = {
            search_url(1): make_results_page(job_id),
            job_url(job_id): make_detail_page(),
        }
        data_dir = write_tables(
            tmp_path / f"day{day}",
            searches=[search(day, run_id=job_id)],
            captures=[
                make_capture(url, html, run_id=job_id) for url, html in pages.items()
            ],
            sheets=[make_sheet()],
            tracker=tracker,
        )
        job_tracker(spark, data_dir, out_dir=str(tmp_path))
        return values(
            TrackerStore(spark, data_dir, str(tmp_path)).read(),
            "row_no",
            "run_id",
            "apply",
            "company",
        )

    assert run_day(1, "a", [make_tracker_row(1, company="Old")]) == [
        (1, None, None, "Old"),
        (2, "a", False, "Acme"),
    ]
    edited_rows = [
        make_tracker_row(1, company="Old", apply=True),
        make_tracker_row(2, company="Acme", url=job_url("a"), apply=False),
        make_tracker_row(3, company="By hand"),
    ]
    expected = [
        (1, None, True, "Old"),
        (2, "a", False, "Acme"),
        (3, None, None, "By hand"),
        (4, "b", False, "Acme"),
    ]
    assert run_day(2, "b", edited_rows) == run_day(2, "b", edited_rows) == expected


def test_sheet_sync_is_atomic_and_idempotent(spark, tmp_path):
    def run_sync(seconds, *sheet_rows):
        data_dir = write_tables(
            tmp_path,
            tracker=[
                make_tracker_row(row_no, url=url, run_id=run_id)
                for row_no, (url, run_id) in enumerate(zip("abac", "xxyz"), 1)
            ],
            saved_jobs=[
                make_job_record("x", 0, "a"),
                make_job_record("z", 0, "c", days=1),
            ],
            sheet_reads=[
                make_tracker_row(row_no, read_at=at(seconds), **cells)
                for row_no, cells in enumerate(sheet_rows, 1)
            ]
            * 2,
            sheets=[make_sheet()],
        )
        return values(
            sync_tracker(spark, data_dir, out_dir=data_dir),
            "row_no",
            "url",
            "run_id",
            "action",
            "old_row_no",
        )

    sheet_rows = [{"url": "a", "apply": True}, {"url": "a", "note": "", "apply": False}]
    with crash_before_commit("replaced_rows"):
        run_sync(0, *sheet_rows)
    assert run_sync(0, *sheet_rows) == [
        (1, "a", "x", "edited", 1),
        (2, "a", "y", "unchanged", 3),
        (3, "c", "z", "kept", 4),
    ]
    unchanged = [
        (1, "a", "x", "kept", 1),
        (2, "a", "y", "kept", 2),
        (3, "c", "z", "kept", 3),
    ]
    assert run_sync(0, *sheet_rows) == run_sync(-1, {"url": "older"}) == unchanged
    replaced_rows = TrackerStore(spark, str(tmp_path), str(tmp_path)).replaced_rows()
    assert values(replaced_rows, "url", "action") == [("b", "removed")]
    assert values(next_free_row(spark, str(tmp_path)), "after_last") == [(4,)]


def test_row_deleted_by_owner_before_first_sync_is_not_reuploaded(spark, tmp_path):
    data_dir = write_tables(tmp_path, tracker=[make_tracker_row(1, company="Old")])
    store = TrackerStore(spark, data_dir, data_dir)
    uploaded = [(1, run_id, 0, run_id) for run_id in ("deleted", "later", "unsaved")]
    rows = make_df(
        spark, "sheet_id bigint, run_id string, pos int, url string", uploaded
    )
    store.upload(store.plan_upload(rows, ["run_id", "pos"], scraped=False))
    saved_jobs = make_df(
        spark,
        "saved_jobs",
        [make_job_record("deleted", 0, "a"), make_job_record("later", 0, "b", days=4)],
    )
    store.sync(
        make_df(
            spark,
            "sheet_reads",
            [make_tracker_row(1, company="Old", read_at=at(days=3))],
        ),
        saved_jobs,
    )
    assert values(store.read(), "row_no", "url") == [
        (1, None),
        (2, "later"),
        (3, "unsaved"),
    ]
    assert store.plan_upload(rows, ["run_id", "pos"], scraped=False).rows.isEmpty()


def test_job_tracker_output_is_unchanged_after_lost_job_recovery(spark, tmp_path):
    captures = [
        make_capture(search_url(1), make_results_page("a", "lost")),
        make_capture(job_url("a"), make_detail_page()),
    ]
    captures += [make_capture(job_url("lost"), make_detail_page(), run_id="other")]
    data_dir = write_tables(
        tmp_path, searches=[search(1)], captures=captures, sheets=[make_sheet()]
    )
    assert values(job_tracker(spark, data_dir, out_dir=data_dir), "row_no", "url") == [
        (1, job_url("a"))
    ]
    assert values(
        recover_lost_jobs(spark, data_dir, out_dir=data_dir), "row_no", "job_id"
    ) == [(2, "lost")]
    assert values(job_tracker(spark, data_dir, out_dir=data_dir), "row_no", "url") == [
        (1, job_url("a"))
    ]


def test_refreshes_computed_cells_for_as_of_date_and_preserves_manual_values(
    spark, tmp_path
):
    rows = [
        make_tracker_row(1, posted_date="06/03/2026", core_requirements="SQL"),
        make_tracker_row(
            2,
            posted_date="06/03/2026",
            core_requirements="SQL",
            age="old",
            requirements_gap="none!",
        ),
        make_tracker_row(3, posted_date="09/03/2026"),
    ]
    data_dir = write_tables(tmp_path / "in", tracker=rows, searches=[search(1)])

    def fill_cells(**kwargs):
        filled = fill_tracker_cells(spark, data_dir, out_dir=str(tmp_path), **kwargs)
        return values(filled, "row_no", "age", "requirements_gap")

    assert fill_cells() == [(1, "2", "SQL"), (2, "old", "none!"), (3, "", "")]
    assert fill_cells(as_of=at(days=1).date()) == [
        (1, "3", "SQL"),
        (2, "old", "none!"),
        (3, "0", ""),
    ]


def test_lost_job_is_recovered_from_nearest_valid_capture_and_uploaded_once(
    spark, tmp_path
):
    def run_recovery(*extra_pages):
        other_run_pages = [
            (-60, make_detail_page("Before")),
            (60, make_detail_page("After")),
            (1, "<p>Blocked</p>"),
            *extra_pages,
        ]
        captures = [
            make_capture(job_url("a"), html, seconds, "other")
            for seconds, html in other_run_pages
        ]
        captures += [
            make_capture(search_url(1), make_results_page("a", "gone")),
            make_capture(job_url("a"), None),
        ]
        data_dir = write_tables(
            tmp_path / "in",
            searches=[search(1)],
            captures=captures,
            sheets=[make_sheet()],
        )
        return values(
            recover_lost_jobs(spark, data_dir, out_dir=str(tmp_path)),
            "job_id",
            "row_no",
            "title",
            "source_at",
        )

    assert run_recovery() == [("a", 1, "After", at(60)), ("gone", None, None, None)]
    assert run_recovery((0, make_detail_page("Nearer"))) == [
        ("a", 1, "Nearer", at()),
        ("gone", None, None, None),
    ]


def test_learned_models_fill_new_rows_and_blank_priorities(
    spark, sample_tables, tmp_path
):
    data_dir = str(sample_tables / "sf0.01")
    out_dir = str(tmp_path)
    result = apply_learned_models(spark, data_dir, out_dir=out_dir).cache()
    expected_upload = run_sql(data_dir, load_statement("job_tracker")).drop_columns(
        ["core_requirements", "priority"]
    )
    assert_tables_equal(
        result.where("appended").select(expected_upload.column_names), expected_upload
    )
    assert (
        read_published(spark, f"{out_dir}/applied_priority_scores")
        .first()
        .area_under_roc
        >= 0.65
    )
    assert (
        read_published(spark, f"{out_dir}/applied_requirements_scores").first().f1
        >= 0.6
    )

    manual_priorities = {
        (row["sheet_id"], row["row_no"]): row["priority"]
        for row in read_rows(data_dir, "tracker")
    }
    rows, scores = result.collect(), defaultdict(dict)
    for row in filter(lambda row: row.url, rows):
        assert scores[row.sheet_id].setdefault(row.url, row.score) == row.score
    for row in rows:
        expected = "" if row.appended else manual_priorities[row.sheet_id, row.row_no]
        if row.url and not expected:
            fraction_higher = sum(
                score > row.score for score in scores[row.sheet_id].values()
            ) / len(scores[row.sheet_id])
            expected = (
                "High"
                if fraction_higher < 0.2
                else "Medium" if fraction_higher < 0.5 else "Low"
            )
        assert row.priority == expected and (row.score is None) == (not row.url)

    assert_tables_equal(
        fill_priority(spark, data_dir, out_dir=out_dir), result.drop("appended")
    )
    assert len(VersionedFolder(spark, f"{out_dir}/priority_model").labels()) == 1
