"""Tests for wide-row shuffle volume and parsing parallelism. All pages and records are synthetic."""

import pyarrow.parquet as pq

from jobledger.operators import completion, pages
from jobledger.plans.tracking.daily_job import TrackerJob
from jobledger.sources.inputs import read_input
from jobledger.sources.schemas import (
    LISTING_KEY_SCHEMA,
    RECORD_FIELDS,
    string_columns_ddl,
)
from jobledger.stores.saved_jobs import SavedJobs
from jobledger.stores.snapshots import SnapshotStore
from jobledger.streaming import base
from jobledger.streaming.complete_searches import CompleteSearches
from tests.support import (
    make_arrow_table,
    make_capture,
    make_detail_page,
    make_df,
    job_url,
    make_incompressible_text,
    recording_stages,
    search,
    sum_shuffle_write_bytes,
    values,
    write_tables,
)

TEXTS = [make_incompressible_text(seed, 20_000) for seed in range(100)]
TEXT_BYTES = sum(map(len, TEXTS))


def test_single_partition_landing_file_has_multiple_row_groups(spark, tmp_path):
    base.write_to_landing(
        spark.range(200_000, numPartitions=1).selectExpr(
            "sha2(string(id), 512) AS body"
        ),
        str(tmp_path),
    )
    (file,) = tmp_path.glob("*.parquet")
    assert (
        pq.read_metadata(file).num_rows == 200_000
        and pq.read_metadata(file).num_row_groups > 3
    )


def test_pending_searches_shuffle_only_captures_with_tied_timestamps(
    spark, tmp_path, many_partitions
):
    captures = [
        make_capture(job_url(job_id), make_detail_page(description=text))
        for job_id, text in enumerate(TEXTS)
    ]
    input_dir = write_tables(
        tmp_path,
        captures=[
            *captures,
            captures[1],
            make_capture(job_url(0), make_detail_page(description="z")),
        ],
    )
    stream = CompleteSearches(spark, input_dir, None)
    captures_df = base.with_source_file(read_input(spark, input_dir, "captures"))
    stream._events.add(
        completion.parse_captures(
            captures_df.unionByName(make_df(spark, "searches", []), True)
        )
    )
    with recording_stages(spark) as stages:
        versions_df = stream._versions(make_df(spark, "searches", [search(1)]))
    assert values(versions_df, "detail.full_description") == sorted(
        (text,) for text in ["z", *TEXTS[1:]]
    )
    assert sum_shuffle_write_bytes(stages) < TEXT_BYTES / 4


def test_batch_of_contiguous_pages_is_parsed_by_multiple_tasks(
    spark, tmp_path, monkeypatch, set_conf
):
    monkeypatch.setattr(pages, "SMALL_TABLE_BYTES", 0)
    set_conf("spark.sql.files.openCostInBytes", "1")
    run_ids = ["run", *map(str, range(spark.sparkContext.defaultParallelism))]
    detail_pages = [
        (job_url(job_id), make_detail_page(description=text))
        for job_id, text in enumerate(TEXTS)
    ]
    input_dir = write_tables(tmp_path / "in")
    captures = make_arrow_table(
        "captures",
        [
            make_capture(*page, run_id=run_id)
            for run_id in run_ids
            for page in detail_pages
        ],
    )
    pq.write_table(captures, f"{input_dir}/captures.parquet", row_group_size=5)
    with recording_stages(spark) as stages:
        TrackerJob(spark, input_dir, str(tmp_path / "out")).process(
            make_df(spark, "searches", [search(1)])
        )
    (parse_stage,) = (
        stage for stage in stages if stage.outputRecords() == len(detail_pages)
    )
    tasks = (
        spark.sparkContext._jsc.sc()
        .statusStore()
        .taskList(parse_stage.stageId(), 0, parse_stage.numTasks())
    )
    records_per_task = [
        tasks.apply(i).taskMetrics().get().outputMetrics().recordsWritten()
        for i in range(tasks.size())
    ]
    assert max(records_per_task) <= len(detail_pages) / 4


def test_records_are_shuffled_once_for_snapshots_and_once_for_saved_jobs(
    spark, tmp_path, many_partitions
):
    metadata_ddl = f"run_id string, sheet_id bigint, started_at timestamp_ntz, {LISTING_KEY_SCHEMA}"
    snapshots = SnapshotStore(spark, str(tmp_path))
    saved_jobs = SavedJobs(str(tmp_path), make_df(spark, "saved_jobs", []))

    def save(search_row, texts):
        jobs = [
            {**search_row, "page": i // 7, "pos": i % 7, "full_description": text}
            for i, text in enumerate(texts)
        ]
        scraped_df = make_df(
            spark, f"{metadata_ddl}, {string_columns_ddl(RECORD_FIELDS)}", jobs
        )
        snapshots.extend(scraped_df, make_df(spark, "searches", [search_row]))
        saved_jobs.add_snapshots(snapshots)
        return values(saved_jobs.read(), "pos", "full_description")

    with recording_stages(spark) as stages:
        assert save(search(2), TEXTS) == list(enumerate(TEXTS))
    assert sum_shuffle_write_bytes(stages) < 2.5 * TEXT_BYTES
    assert save(search(1), ["late"]) == list(enumerate([*TEXTS, "late"]))
