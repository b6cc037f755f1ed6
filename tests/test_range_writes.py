"""Tests for the range writes that sync merged changes back to the live sheets."""

from jobledger.operators.range_writes import build_range_writes
from jobledger.plans.tracking.sheets import publish_sheet_changes
from jobledger.sources.schemas import INPUT_SCHEMAS
from jobledger.stores.outbox import SheetOutbox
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


def test_ranges_merge_only_across_consecutive_rows_with_same_columns(
    spark, many_partitions
):
    masks = {1: 0b1100, 2: 0b1100 | 1 << 15, 3: 0b0100, 5: 0b0100, 6: 0, 7: None}
    rows = [
        make_tracker_row(row_no, company="=1+1", changed_cells=mask)
        for row_no, mask in masks.items()
    ]
    rows += [
        make_tracker_row(row_no, sheet_id=2, apply=True, changed_cells=1)
        for row_no in range(1, 501)
    ]
    writes_df = build_range_writes(
        make_df(spark, f"{INPUT_SCHEMAS['tracker']}, changed_cells int", rows)
    )
    assert values(writes_df, "sheet_id", "row_no", "cell_range", "cells") == [
        (1, 1, "C2:D3", ["'=1+1", ""]),
        (1, 2, "C2:D3", ["'=1+1", ""]),
        (1, 2, "P3:P3", [""]),
        (1, 3, "C4:C4", ["'=1+1"]),
        (1, 5, "C6:C6", ["'=1+1"]),
        *((2, row_no, "A2:A501", ["TRUE"]) for row_no in range(1, 501)),
    ]


def test_writes_survive_crash_after_merge_and_rerun_is_idempotent(spark, tmp_path):
    pages = {
        search_url(1): make_results_page("a", "b"),
        job_url("a"): make_detail_page(),
        job_url("b"): make_detail_page(),
    }
    input_dir = write_tables(
        tmp_path,
        searches=[search(1)],
        captures=[make_capture(url, html) for url, html in pages.items()],
        sheets=[make_sheet()],
        tracker=[
            make_tracker_row(
                1, url=job_url("a"), company="Acme", role="Old title", note="mine"
            )
        ],
    )
    with crash_before_commit("sheet_writes"):
        publish_sheet_changes(spark, input_dir, out_dir=input_dir)
    assert values(
        publish_sheet_changes(spark, input_dir, out_dir=input_dir), "cell_range"
    ) == [("A3:P3",), ("D2:D2",)]
    assert publish_sheet_changes(spark, input_dir, out_dir=input_dir).isEmpty()
    outbox_rows = SheetOutbox(spark, input_dir).for_sheet(1).collect()
    assert [(row.cell_range, row.cells[:4]) for row in outbox_rows] == [
        ("D2:D2", ["Analyst"]),
        ("A3:P3", ["FALSE", "", "Acme", "Analyst"]),
    ]
    assert (
        SheetOutbox(spark, input_dir)
        .for_sheet(1, after=outbox_rows[-1].batch)
        .isEmpty()
    )
