"""Round-trip and idempotency tests for snapshots, CSV export, snapshot import, the job catalog and job history."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from jobledger.plans.archive.jobs import load_snapshots
from jobledger.plans.tracking.sheets import export_tracker_csv
from jobledger.sources.inputs import read_input
from jobledger.sources.schemas import (
    HEADERS,
    LISTING_KEY_SCHEMA,
    RECORD_FIELDS,
    string_columns_ddl,
)
from jobledger.sources.tables import VersionedFolder
from jobledger.sql_statements import load_statement
from jobledger.stores.catalog import JobCatalog
from jobledger.stores.history import JobHistory
from jobledger.stores.saved_jobs import SavedJobs
from jobledger.stores.snapshot_import import (
    SnapshotImport,
    snapshot_records,
    with_file_status,
)
from jobledger.stores.snapshots import SnapshotStore
from tests.support import (
    assert_tables_equal,
    at,
    crash_before_commit,
    make_df,
    make_job_record,
    run_sql,
    search,
    make_tracker_row,
    values,
    write_tables,
)

# Synthetic edge cases for quoting and escaping.
EDGE_CASE_TEXTS = [
    'a "b", c',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
    " padded\t",
]
EDGE_CASE_TEXTS += ["日本語 🚀", "#hash", "null", "\0"]


def scraped(spark, rows):
    """Build a DataFrame of enriched jobs from (search, pos, fields) tuples."""
    search_schema = "run_id string, sheet_id bigint, started_at timestamp_ntz"
    schema = (
        f"{search_schema}, {LISTING_KEY_SCHEMA}, {string_columns_ddl(RECORD_FIELDS)}"
    )
    return make_df(
        spark,
        schema,
        [
            {**search_row, "page": 1, "pos": pos, **fields}
            for search_row, pos, fields in rows
        ],
    )


def read_snapshot_titles(store, run_id, timestamp=None):
    return [row.title for row in store.read_run(run_id, timestamp).collect()]


def test_snapshot_round_trip_preserves_values_and_order(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    texts = [None, "", *EDGE_CASE_TEXTS]
    jobs = scraped(
        spark,
        reversed([(search(1), pos, {"title": text}) for pos, text in enumerate(texts)]),
    )
    store.write(
        jobs, make_df(spark, "searches", [search(1), search(2, run_id="empty")])
    )

    assert read_snapshot_titles(store, "run", "20260308_020000") == texts
    assert read_snapshot_titles(store, "empty", "20260308_020000") == []
    for missing_key in (("never", None), ("run", "20260308_020001")):
        with pytest.raises(LookupError):
            store.read_run(*missing_key)
    raw_json = "".join(file.read_text("utf-8") for file in tmp_path.rglob("*.json"))
    assert "日本語 🚀" in raw_json and '"salary":null' in raw_json


def test_snapshot_overwrite_and_append_are_atomic_and_isolated_per_run(spark, tmp_path):
    def write_jobs(write_fn, *search_title_pairs):
        jobs = scraped(
            spark,
            [
                (search_row, 0, {"title": title})
                for search_row, title in search_title_pairs
            ],
        )
        write_fn(
            jobs,
            make_df(
                spark, "searches", [search_row for search_row, _ in search_title_pairs]
            ),
        )

    store = SnapshotStore(spark, str(tmp_path))
    write_jobs(
        store.write,
        (search(1), "first"),
        (search(2), "dropped"),
        (search(3, run_id="twin"), "twin"),
    )
    with crash_before_commit("index"):
        write_jobs(store.write, (search(1), "half-written"))
    assert read_snapshot_titles(store, "run") == ["first", "dropped"]

    write_jobs(store.write, (search(1), "rewritten"))
    write_jobs(store.extend, (search(4, started_at=at(-1)), "late but earlier"))
    assert read_snapshot_titles(store, "run", "20260308_015959") == [
        "late but earlier",
        "rewritten",
    ]
    assert values(store.read(), "title") == [
        ("late but earlier",),
        ("rewritten",),
        ("twin",),
    ]
    assert read_snapshot_titles(store, "twin") == ["twin"]


def test_csv_export_preserves_order_escapes_formulas_and_writes_standard_csv(
    spark, tmp_path, many_partitions
):
    notes = [
        None,
        "",
        "=1+1",
        "+62",
        "-",
        "@me",
        " =spaced",
        "x\n=second line",
        *EDGE_CASE_TEXTS,
    ]
    expected = ["", "", "'=1+1", "'+62", "'-", "'@me", *notes[6:]]
    rows = [make_tracker_row(3 * i + 1, note=note) for i, note in enumerate(notes)]
    out_dir = str(tmp_path / "out")
    export_tracker_csv(
        spark,
        write_tables(tmp_path / "old", tracker=[make_tracker_row(1, sheet_id=9)]),
        out_dir=out_dir,
    )
    data_dir = write_tables(tmp_path / "new", tracker=rows[::-1])
    exported = export_tracker_csv(spark, data_dir, out_dir=out_dir, lines_per_file=7)
    assert values(exported, "sheet_id", "line_no", "note") == [
        (1, i + 1, note) for i, note in enumerate(expected)
    ]

    parsed_notes = []
    for file in sorted(
        Path(VersionedFolder(spark, f"{out_dir}/tracker_csv").latest()).rglob("*.csv")
    ):
        with file.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        assert tuple(header) == HEADERS and len(records) <= 7
        parsed_notes += [cells[HEADERS.index("Note")] for cells in records]
    assert parsed_notes == expected


def test_snapshot_import_is_idempotent_and_reloads_repaired_files(spark, tmp_path):
    snapshot_dir = tmp_path / "old files+é" / "2026"
    out_dir = str(tmp_path / "out")
    snapshot_dir.mkdir(parents=True)
    valid_json = json.dumps(
        [{"job_id": 1, "title": "Café"}, {"job_id": "2"}], indent=2, ensure_ascii=False
    )
    # Two of the files are corrupted on purpose.
    contents = {
        "good.json": valid_json,
        "cut.json": valid_json[:20],
        "zero.json": "",
        "none.json": "[]",
        "x.txt": "x",
    }
    for file_name, content in contents.items():
        (snapshot_dir / file_name).write_text(content, encoding="utf-8")

    def run_import():
        loaded = load_snapshots(
            spark,
            "unused",
            out_dir=out_dir,
            json_dir=str(snapshot_dir.parent),
            sheet_id=5,
        )
        rows = values(loaded, "file_path", "pos", "status", "title")
        return [
            (path.removeprefix(f"file:{snapshot_dir}/"), *rest) for path, *rest in rows
        ]

    valid_rows = [
        ("good.json", 0, "ok", "Café"),
        ("good.json", 1, "ok", None),
        ("none.json", -1, "empty", None),
    ]
    assert (
        run_import()
        == run_import()
        == [
            ("cut.json", -1, "broken", None),
            *valid_rows,
            ("zero.json", -1, "broken", None),
        ]
    )
    assert values(
        SnapshotImport(spark, out_dir).quarantine.read(), "sheet_id", "content"
    ) == [(5, ""), (5, valid_json[:20])]

    (snapshot_dir / "cut.json").write_text('[{"title": "Repaired"}]')
    assert run_import() == [
        ("cut.json", 0, "ok", "Repaired"),
        *valid_rows,
        ("zero.json", -1, "broken", None),
    ]


def test_catalog_counts_each_search_once_across_crashes_and_overlapping_batches(
    spark, tmp_path
):
    catalog = JobCatalog(
        str(tmp_path),
        make_df(
            spark,
            "saved_jobs",
            [make_job_record("old", 0, "a", days=-1, title="saved")] * 2,
        ),
    )
    newer = search(1)
    older = search(2, started_at=at(days=-2))

    def merge(*searches):
        job_rows = [
            (
                search_row,
                0,
                {"job_id": "a", "title": f"search {search_row['search_id']}"},
            )
            for search_row in searches
        ]
        jobs = scraped(spark, job_rows)
        catalog.merge(jobs, make_df(spark, "searches", searches))
        return values(catalog.read(), "title", "sightings", "first_seen")

    with crash_before_commit("job_catalog"):
        merge(newer)
    assert values(catalog.read(), "title", "sightings") == [("saved", 1)]
    assert merge(newer) == merge(newer) == [("search 1", 2, at(days=-1))]
    assert merge(newer, older) == [("search 1", 3, at(days=-2))]


def test_incremental_history_with_late_snapshots_matches_full_rebuild(
    spark, data_dir, tmp_path, many_partitions
):
    saved_jobs = read_input(spark, data_dir, "saved_jobs")
    history = JobHistory(spark, str(tmp_path))
    history.add(saved_jobs.where("pmod(hash(run_id, pos), 4) <= 1"))
    overlapping_late_batch = saved_jobs.where("pmod(hash(run_id, pos), 4) >= 1")
    with crash_before_commit("job_sightings"):
        history.add(overlapping_late_batch)
    history.add(overlapping_late_batch)
    assert_tables_equal(
        history.read(), run_sql(data_dir, load_statement("job_history"))
    )


def test_imports_140_mb_snapshot(spark):
    element = '{"job_id":7,"full_description":"' + "x" * 10_000 + '"},'
    content = concat(lit("["), repeat(lit(element), col("id").cast("int")), lit("{}]"))
    files = spark.range(14_000, 14_001, numPartitions=1).withColumn("content", content)
    records = snapshot_records(
        with_file_status(
            files.withColumns({"file_path": lit("big"), "sheet_id": lit(1)})
        )
    )
    assert values(records.groupBy("status", "job_id").count()) == [
        ("ok", None, 1),
        ("ok", "7", 14_000),
    ]


def test_late_arriving_search_preserves_existing_positions_and_saved_at(
    spark, tmp_path
):
    snapshots = SnapshotStore(spark, str(tmp_path))
    saved_jobs = SavedJobs(str(tmp_path), make_df(spark, "saved_jobs", []))
    for batch in (
        [search(1), search(2, started_at=at(9))],
        [search(3, started_at=at(-9))],
    ):
        jobs = scraped(
            spark,
            [
                (search_row, 0, {"job_id": str(search_row["search_id"])})
                for search_row in batch
            ],
        )
        snapshots.extend(jobs, make_df(spark, "searches", batch))
        saved_jobs.add_snapshots(snapshots)
    assert values(saved_jobs.read(), "pos", "job_id", "saved_at") == [
        (0, "1", at()),
        (1, "2", at()),
        (2, "3", at()),
    ]


def test_imported_records_are_saved_or_rejected_with_reason(spark, tmp_path):
    snapshot_import = SnapshotImport(spark, str(tmp_path))
    saved_jobs = SavedJobs(str(tmp_path), make_df(spark, "saved_jobs", []))
    snapshot_import.load(
        make_df(spark, "snapshot_files", [("full_jobs.json", 1, '[{"job_id": 1}, {}]')])
    )
    assert values(saved_jobs.add_imported(snapshot_import), "pos", "reason") == [
        (0, "no_time"),
        (1, "no_job_id"),
    ]
    assert values(
        saved_jobs.add_imported(snapshot_import, undated=date(2026, 3, 8)),
        "pos",
        "reason",
    ) == [(1, "no_job_id")]
    assert values(saved_jobs.read(), "job_id", "saved_at") == [("1", at(hours=-2))]
