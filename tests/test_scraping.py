"""The scraping pipeline and its outputs, from raw captures to merged jobs, on synthetic pages."""

import json
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
from pyspark.sql.functions import col, concat, lit, repeat

from jobledger.operators import pages
from jobledger.operators.state import with_page_status as page_status_of
from jobledger.plans.monitoring.crawls import refetch_queue
from jobledger.plans.scraping.details import merged_jobs
from jobledger.plans.scraping.listings import (
    listing_fields,
    search_listings,
    unnest_results,
)
from jobledger.plans.scraping.pages import entry_by_prefix, ingest_captures, page_status
from jobledger.plans.tracking.daily_job import job_tracker
from jobledger.settings import SearchDefaults, SiteProfile
from jobledger.sources.inputs import read_input
from jobledger.sources.tables import VersionedFolder, read_published
from jobledger.sql_statements import load_statement
from jobledger.stores.pages import PageStore, read_pages_if_current
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    make_capture,
    make_detail_page,
    job_url,
    make_results_page,
    run_sql,
    search,
    search_url,
    make_state_page,
    run_named_statement,
    values,
    write_tables,
)


def test_merge_prefers_non_blank_detail_values_and_json_output_preserves_nulls(
    spark, tmp_path
):
    listing = {
        "id": 101,
        "title": "ML Engineer",
        "advertiser": {"name": "PT Énergie"},
        "location": {"__ref": "Place"},
        "salary": {"min": 5000000, "max": 8000000},
    }
    page = (
        make_detail_page("Senior <b>ML</b> Engineer")
        + '<span data-automation="advertiser-name"> </span>'
    )
    captures = [
        make_capture(
            search_url(1),
            make_results_page(
                listing, "lost", {"id": ""}, Place={"displayName": {"text": "Jakarta"}}
            ),
        ),
        make_capture(job_url(101), page),
        make_capture(job_url("lost"), make_detail_page(), run_id="another-run"),
    ]
    out_dir = str(tmp_path / "out")
    merged_jobs(
        spark,
        write_tables(tmp_path / "in", searches=[search(1)], captures=captures),
        out_dir=out_dir,
    )

    version_dir = Path(VersionedFolder(spark, f"{out_dir}/merged_jobs").latest())
    text = "".join(file.read_text("utf-8") for file in version_dir.glob("*.json"))
    assert "Énergie" in text
    assert json.loads(text) == {
        **{
            "search_id": 1,
            "page": 1,
            "pos": 0,
            "run_id": "run",
            "job_id": "101",
            "url": job_url(101),
        },
        **{
            "title": "Senior ML Engineer",
            "company": "PT Énergie",
            "location": "Jakarta",
        },
        **{"classification": None, "work_type": None, "posted": None},
        **{
            "salary": "5000000-8000000 None",
            "full_description": "Requirements\nGood\nSQL\n.",
        },
    }
    summary = read_published(spark, f"{out_dir}/merged_jobs_summary")
    assert values(summary, "collected", "no_id", "failed", "succeeded") == [
        (3, 1, 1, 1)
    ]
    assert (
        merged_jobs(spark, write_tables(tmp_path / "nothing"), out_dir=out_dir).count()
        == 0
    )


def test_malformed_page_stops_only_its_own_search_and_is_reported(spark, tmp_path):
    # The second page is corrupted on purpose.
    captures = [
        make_capture(search_url(1), make_results_page("a", "b")),
        make_capture(search_url(2), make_state_page('{"ROOT_QUERY": undefined}')),
        make_capture(search_url(3), make_results_page("behind")),
        make_capture(search_url(1, "other"), make_results_page("c")),
        make_capture(search_url(2, "other"), make_results_page()),
    ]
    data_dir = write_tables(
        tmp_path / "in", searches=[search(1), search(2, "other")], captures=captures
    )
    out_dir = str(tmp_path)

    listings = search_listings(spark, data_dir, out_dir=out_dir)
    assert values(listings, "search_id", "ordinal", "job_id") == [
        (1, 0, "a"),
        (1, 1, "b"),
        (2, 0, "c"),
    ]
    stops = read_published(spark, f"{out_dir}/search_stops")
    assert values(stops, "search_id", "stop_reason") == [
        (1, "bad_state"),
        (2, "no_jobs"),
    ]
    counts = read_published(spark, f"{out_dir}/page_counts")
    assert values(counts, "search_id", "page", "listings") == [(1, 1, 2), (2, 1, 1)]

    page_status(spark, data_dir, out_dir=out_dir)
    assert values(read_published(spark, f"{out_dir}/bad_states")) == [
        ("run", search_url(2), '{"ROOT_QUERY": undefined}')
    ]
    refetch_queue(spark, data_dir, out_dir=out_dir)
    assert (search_url(2), "search_page") in values(
        read_published(spark, f"{out_dir}/refetch_queue"), "url", "reason"
    )


def test_supports_custom_site_profile(spark, tmp_path):
    site = SiteProfile(
        base_url="http://board.test/a%20b",
        job_path="/ad/",
        state_variable="$app['state']",
        root_key="root.query",
        search_key_prefix="find",
        marker_attribute="id",
        title_marker="name",
        description_tag="main",
        description_marker="text",
    )
    state = {"root.query": {"find(1)": {"results": {"jobs": [{"id": "9"}]}}}}
    captures = [
        make_capture(
            "http://board.test/a%20b/cooks?page=1&daterange=7",
            make_state_page(state, site.state_variable),
        ),
        make_capture(
            "http://board.test/a%20b/ad/9",
            "<b id=name>Cook</b><div id=text>no</div><main id=text>Soup</main>",
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        searches=[search(1, None, max_pages=None, daterange=None)],
        captures=captures,
    )
    jobs = merged_jobs(
        spark, data_dir, site=site, defaults=SearchDefaults("cooks", 7, 1)
    )
    assert values(jobs, "title", "full_description", "url") == [
        ("Cook", "Soup", "http://board.test/a%20b/ad/9")
    ]


def test_ingest_reads_jsonl_quarantines_bad_records_and_skips_loaded_files(
    spark, tmp_path
):
    def write_captures(file_name, captures):
        lines = (
            json.dumps({**row, "captured_at": row["captured_at"].isoformat()})
            for row in captures
        )
        (tmp_path / "captures.jsonl").mkdir(exist_ok=True)
        (tmp_path / "captures.jsonl" / file_name).write_text("\n".join(lines))

    def run_ingest():
        return values(
            ingest_captures(spark, str(tmp_path), out_dir=out_dir),
            "url",
            "attempts",
            "html",
            "error",
        )

    out_dir = str(tmp_path / "out")
    # The body of "b" is truncated on purpose.
    truncated_capture = {**make_capture("b", ""), "body": '{"st'}
    write_captures(
        "1.json",
        [
            make_capture("a", "old"),
            make_capture("a", "old"),
            make_capture("a", None, 0.000001),
            truncated_capture,
        ],
    )
    assert (
        run_ingest()
        == run_ingest()
        == [("a", 2, None, "timeout"), ("b", 1, None, "bad_envelope")]
    )
    assert len(VersionedFolder(spark, f"{out_dir}/captured_pages").labels()) == 1
    assert values(PageStore(spark, out_dir).quarantine.read(), "url", "body") == [
        ("b", '{"st')
    ]

    write_captures(
        "2.json",
        [
            make_capture("a", "new", 5),
            make_capture("a", "old"),
            make_capture("b", "older", -5),
        ],
    )
    assert run_ingest() == [("a", 3, "new", None), ("b", 2, None, "bad_envelope")]

    write_captures("3.json", [make_capture("c", "theirs", run_id="other")])
    assert len(run_ingest()) == 3
    assert values(PageStore(spark, out_dir).read_run("other"), "url", "html") == [
        ("c", "theirs")
    ]


def test_jobs_reuse_up_to_date_page_table_and_match_reference_sql(
    spark, data_dir, tmp_path
):
    out_dir = str(tmp_path)
    ingest_captures(spark, data_dir, out_dir=out_dir)
    with mock.patch.object(
        pages, "latest_pages", side_effect=AssertionError("raw captures were unwrapped")
    ):
        for job in (search_listings, merged_jobs, job_tracker):
            assert_tables_equal(
                job(spark, data_dir, out_dir=out_dir),
                run_sql(data_dir, load_statement(job.__name__)),
            )


def test_page_table_is_not_reused_when_input_files_differ(spark, tmp_path):
    def add_capture_file(dir_name, file_name):
        (tmp_path / dir_name / "captures.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table("captures", [make_capture("a", file_name)]),
            tmp_path / dir_name / "captures.parquet" / file_name,
        )
        return read_input(spark, str(tmp_path / dir_name), "captures")

    out_dir = str(tmp_path / "out")
    initial_captures = add_capture_file("in", "first")
    assert read_pages_if_current(initial_captures, out_dir) is None
    PageStore(spark, out_dir).load(initial_captures)
    assert values(read_pages_if_current(initial_captures, out_dir), "html") == [
        ("first",)
    ]

    all_captures = add_capture_file("in", "second")
    assert read_pages_if_current(all_captures, out_dir) is None
    PageStore(spark, out_dir).load(all_captures)
    assert values(read_pages_if_current(all_captures, out_dir), "html") == [("second",)]
    assert read_pages_if_current(initial_captures, out_dir) is None


def test_very_long_string_in_state_does_not_drop_listings(spark, tmp_path):
    captures = [
        make_capture(
            search_url(1),
            make_results_page({"id": "long", "abstract": "x" * 21_000_000}, "short"),
        )
    ]
    listings = listing_fields(
        spark, write_tables(tmp_path, searches=[search(1)], captures=captures)
    )
    assert values(listings.selectExpr("job_id", "length(description) AS size")) == [
        ("long", 21_000_000),
        ("short", None),
    ]


def test_duplicate_json_keys_do_not_drop_listings(spark, tmp_path):
    listing_template = '{"id": 7, "title": "Cook", "salary": {"min": 1.5, "max": 2, "currency": "USD"}%s}'
    duplicate_key_cases = {
        "sibling": ('"other": {"a": 1, "a": 2},', ""),
        "own": ("", ', "tag": 1, "tag": 2'),
    }
    state_template = (
        '{"ROOT_QUERY": {%s "jobSearchV7(1)": {"results": {"jobs": [%s]}}}}'
    )
    html_by_query = {
        query: make_state_page(
            state_template % (sibling_entry, listing_template % extra_fields)
        )
        for query, (sibling_entry, extra_fields) in duplicate_key_cases.items()
    }
    captures = [
        make_capture(search_url(1, query), html)
        for query, html in html_by_query.items()
    ]
    data_dir = write_tables(
        tmp_path,
        searches=[search(*search_args) for search_args in enumerate(html_by_query)],
        captures=captures,
    )
    assert (
        values(listing_fields(spark, data_dir), "job_id", "title", "salary")
        == [("7", "Cook", "1.5-2 USD")] * 2
    )


def test_140_mb_state_entry_does_not_drop_listings(spark):
    prefix, suffix = make_results_page("a", "b").split('"results"')
    padding = repeat(lit("x"), col("id").cast("int"))
    html = concat(lit(f'{prefix}"log": "'), padding, lit(f'", "results"{suffix}'))
    status_df = page_status_of(
        spark.range(140_000_000, 140_000_001, numPartitions=1).select(
            html.alias("html")
        )
    )
    assert values(status_df, "status", "results.id") == [("ok", ["a", "b"])]


def test_raw_listings_and_entries_match_source_json(spark, data_dir):
    listings = {
        tuple(row[:3]): json.loads(row.listing_json)
        for row in unnest_results(spark, data_dir).collect()
    }
    accepted = (
        row for row in run_named_statement(data_dir, "all_listings") if row["accepted"]
    )
    assert listings == {
        (row["search_id"], row["page"], row["pos"]): json.loads(
            row["element"] or "null"
        )
        for row in accepted
    }

    entries = {
        tuple(row[:3]): json.loads(row.entry_json)
        for row in entry_by_prefix(spark, data_dir).collect()
    }
    assert entries == {
        (row["run_id"], row["url"], row["search_key"]): json.loads(row["state_json"])[
            "ROOT_QUERY"
        ][row["search_key"]]
        for row in run_named_statement(data_dir, "embedded_state")
        if row["search_key"]
    }
