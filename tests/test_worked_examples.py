"""Edge-case tests for report jobs, using small synthetic inputs and hand-calculated expected results."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from jobledger.jobs import all_jobs
from tests.support import (
    at,
    make_capture,
    make_detail_page,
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

DAY, NEXT_DAY = date(2026, 3, 8), date(2026, 3, 9)


def jobs(*overrides):
    """Build one saved job record per dict of field overrides, with sequential IDs starting at '0'."""
    return [
        make_job_record("run", index, str(index), **fields)
        for index, fields in enumerate(overrides)
    ]


def make_jobs_with_requirements(*requirements):
    return jobs(*({"core_requirements": text} for text in requirements))


def listed_at(job_id, timestamp):
    return {"id": job_id, "listedAt": {"dateTimeUtc": timestamp}}


ONE_JOB = {
    "searches": [search(1)],
    "captures": [
        make_capture(search_url(1), make_results_page("a")),
        make_capture(job_url("a"), make_detail_page("JOB-A")),
    ],
}
TIMED_PAGE = make_results_page(
    listed_at("a day ago", "2026-03-07T02:00:00Z"),
    listed_at("just inside", "2026-03-07T09:00:01+07:00"),
    listed_at("now", "2026-03-08T02:00:00Z"),
    listed_at("future", "2026-03-08T02:00:01Z"),
)
REPOSTS = jobs(
    {"company": "Acme", "title": "Cook", "location": "X", "days": 1},
    {"company": "ACME", "title": "cook", "location": "x", "full_description": "Soup"},
    {"company": "acme", "title": "Chef", "full_description": "soup", "days": 2},
    {"company": "", "title": "Cook", "location": "X", "days": 3},
)

# Job name -> (input tables, columns to compare, expected rows in order).
EXAMPLES = {
    "tracker_rows": (
        {
            **ONE_JOB,
            "sheets": [
                make_sheet(headers=["Role", None, "role", "Apply", "Role", "City"])
            ],
        },
        "cells",
        [(["JOB-A", "", "", "FALSE", "JOB-A", None],)],
    ),
    "dedupe_tracker": (
        {
            "tracker": [
                make_tracker_row(2, url="a", apply=True, note="old", city="X"),
                make_tracker_row(3, url=""),
                make_tracker_row(5, url="a", apply=False, note=" ", city=""),
                make_tracker_row(9, url=""),
            ]
        },
        "row_no first_row_no copies apply note city",
        [(1, 2, 2, True, " ", "X"), (2, 3, 1, False, "", ""), (3, 9, 1, False, "", "")],
    ),
    "tracker_ad_status": (
        {
            "tracker": [
                make_tracker_row(row_no, url=url)
                for row_no, url in enumerate(["tie", "gone", "blocked", ""])
            ],
            "captures": [
                make_capture(url, "page", seconds, status=status)
                for url, seconds, status in [
                    *[("tie", 0, 200), ("tie", 0, 404), ("blocked", 0, 403)],
                    *[("gone", 0, 200), ("gone", 1, 410), ("gone", 2, 403)],
                ]
            ],
        },
        "url ad_status checked_at",
        [
            ("blocked", "unknown", None),
            ("gone", "closed", at(1)),
            ("tie", "open", at()),
        ],
    ),
    "requirements_gap": (
        {
            "tracker": [
                make_tracker_row(1, core_requirements="SQL, NoSQL, sql, Go, R"),
                make_tracker_row(2),
            ],
            "sheets": [make_sheet(skills=["\xa0sql ", None, "SQL"])],
        },
        "row_no asked met fit requirements_gap",
        [(1, 4, 1, 0.25, "NoSQL, Go, R"), (2, 0, 0, None, "")],
    ),
    "repost_warnings": (
        {
            "saved_jobs": REPOSTS,
            "tracker": [
                make_tracker_row(job_id + 1, url=job_url(job_id), apply=job_id == 0)
                for job_id in (0, 2, 3)
            ],
        },
        "row_no applied_row_no",
        [(3, 1)],
    ),
    "application_summary": (
        {
            "tracker": [
                make_tracker_row(1, url="a", send_via="Web", apply=True),
                make_tracker_row(2, url="a", send_via="web "),
                make_tracker_row(3, company="By hand", send_via="Mail", cv_version=" "),
                make_tracker_row(4, apply=True, send_via="web"),
                make_tracker_row(1, sheet_id=2, apply=True),
            ]
        },
        "sheet_id jobs ticked sent top_channel top_cv",
        [(1, 2, 1, 2, "mail", None), (2, 0, 0, 0, None, None)],
    ),
    "reconcile_tracker": (
        {
            "saved_jobs": [
                make_job_record("twice", 0, "a"),
                make_job_record("twice", 1, "a"),
                *[make_job_record("stuck", 0, "a")] * 2,
            ],
            "tracker": [
                make_tracker_row(1, run_id="twice", url=job_url("a")),
                make_tracker_row(2, run_id="twice"),
                make_tracker_row(3, run_id="unsaved"),
                make_tracker_row(4),
            ],
        },
        "run_id saved uploaded missing extra status",
        [
            ("stuck", 1, 0, 1, 0, "not_uploaded"),
            ("twice", 2, 2, 1, 1, "differs"),
            ("unsaved", 0, 1, 0, 1, "no_snapshot"),
        ],
    ),
    "posted_within": (
        {
            "searches": [search(1, daterange=None), search(2, daterange=0)],
            "captures": [
                make_capture(search_url(1), TIMED_PAGE),
                make_capture(search_url(1)[:-1] + "0", TIMED_PAGE),
            ],
        },
        "search_id job_id posted_at",
        [(1, "just inside", at(1, days=-1)), (1, "now", at())],
    ),
    "listings_behind_stop": (
        {
            "searches": [search(1)],
            "captures": [
                make_capture(search_url(1), make_results_page("a")),
                make_capture(search_url(3), make_results_page({"id": ""}, "a", "b")),
                make_capture(search_url(4), make_results_page("beyond")),
                make_capture(job_url("b"), ""),
            ],
        },
        "page pos job_id found_anyway has_detail",
        [(3, 1, "a", True, False), (3, 2, "b", False, True)],
    ),
    "listing_detail_conflicts": (
        {
            "searches": [search(1)],
            "captures": [
                make_capture(search_url(1), make_results_page(*"abcd")),
                *(
                    make_capture(job_url(j), make_detail_page(title))
                    for j, title in zip("abcd", ["JOB-A", "Jöb b", "Job c", ""])
                ),
            ],
        },
        "job_id field_name kind",
        [("a", "title", "spelling"), ("b", "title", "content")],
    ),
    "query_yield": (
        {
            "searches": [search(1), search(2, "other"), search(3, None)],
            "captures": [
                make_capture(search_url(1), make_results_page(*"aabc")),
                make_capture(search_url(1, "other"), make_results_page("b")),
            ],
            "tracker": [
                make_tracker_row(1, url=job_url("b")),
                make_tracker_row(1, sheet_id=2, url=job_url("a")),
            ],
        },
        "query search_count listings jobs only_here untracked",
        [
            ("machine-learning-jobs", 1, 0, 0, 0, 0),
            ("other", 1, 1, 1, 0, 0),
            ("q", 1, 4, 3, 2, 2),
        ],
    ),
    "marker_coverage": (
        {
            "captures": [
                make_capture(job_url("a"), make_detail_page()),
                make_capture(job_url("b"), make_detail_page("")),
                make_capture(job_url("c"), "no markers", 86_400),
            ]
        },
        "day absent blank filled filled_share earlier_share",
        [
            *[
                (DAY, 0, 0, 2, 1.0, None),
                (DAY, 0, 1, 1, 0.5, None),
                *[(DAY, 2, 0, 0, 0.0, None)] * 4,
            ],
            *(
                (NEXT_DAY, 1, 0, 0, 0.0, earlier_share)
                for earlier_share in (0, 0, 0, 0, 0.5, 1)
            ),
        ],
    ),
    "state_schema_drift": (
        {
            "searches": [search(1)],
            "captures": [
                make_capture(
                    search_url(1),
                    make_results_page(
                        {"id": 1, "x": {"Y": [{"z": 1}]}}, {"id": 2, "x": None}
                    ),
                )
            ],
        },
        "field_path json_type listings",
        [
            ("id", "number", 2),
            ("x", "null", 1),
            ("x", "object", 1),
            ("x.Y", "array", 1),
        ],
    ),
    "repeated_fetches": (
        {
            "captures": [
                *[
                    make_capture("a", "é"),
                    make_capture("a", "é"),
                    make_capture("a", None, 1),
                    make_capture("a", "é", 86_400, "later"),
                ],
                *[
                    make_capture("b", "same"),
                    make_capture("b", "same", 86_401),
                    make_capture("b", "changed", 86_402),
                ],
            ]
        },
        "day fetches succeeded recent redundant redundant_bytes",
        [(DAY, 3, 2, 0, 0, 0), (NEXT_DAY, 3, 3, 2, 1, 2)],
    ),
    "model_usage": (
        {
            "model_replies": [
                *[
                    reply("a", None),
                    reply("a", None),
                    reply("a", "SQL", 1),
                    {**reply("b", ""), "body": '{"model":"x"'},
                ],
                {
                    **reply("b", ""),
                    "body": json.dumps(
                        {"error": {"type": "limit"}, "usage": {"prompt_tokens": 5}}
                    ),
                },
                {
                    **reply("b", ""),
                    "body": '{"model":"old","model":"test","choices":[]}',
                },
            ]
        },
        "outcome model calls jobs prompt_tokens",
        [
            ("answered", "test", 2, 1, 0),
            ("bad_body", "unknown", 1, 1, 0),
            ("limit", "unknown", 1, 1, 5),
            ("no_choice", "test", 1, 1, 0),
        ],
    ),
    "run_changes": (
        {
            "saved_jobs": [
                make_job_record(run_id, pos, job_id, days)
                for run_id, days, job_ids in [
                    ("x", 0, "aab"),
                    ("y", 0, "bc"),
                    ("w", 1, "acd"),
                ]
                for pos, job_id in enumerate(job_ids)
            ]
        },
        "run_id previous_run_id jobs stayed added dropped first_time",
        [
            ("w", "y", 3, 1, 2, 1, 1),
            ("x", None, 2, 0, 2, 0, 2),
            ("y", "x", 2, 1, 1, 1, 1),
        ],
    ),
    "run_log_outcomes": (
        {
            "run_log": [
                (1, f" Run at {time} WIB")
                for time in [
                    "2026-03-08 07:00:00",
                    "2026-03-08 07:00:00",
                    "2026-03-11 06:59:59",
                    "2026-02-30 07:00:00",
                ]
            ],
            "saved_jobs": [
                make_job_record("after two hours", 0, "a"),
                make_job_record("a second too late", 0, "a", days=3),
            ]
            * 2,
        },
        "started_at missed_days jobs_saved seconds_taken",
        [
            (datetime(2026, 3, 8), None, 1, 7200),
            (datetime(2026, 3, 10, 23, 59, 59), 2, 0, None),
        ],
    ),
    "extractor_agreement": (
        {
            "saved_jobs": jobs(
                {
                    "full_description": "SQL and Python",
                    "core_requirements": "sql, Rust",
                },
                {"full_description": "Python", "core_requirements": "Python"},
                {"full_description": "Python", "core_requirements": ""},
            ),
            "lexicon": [("SQL", "tool"), ("Python", "tool")],
        },
        "skill by_both model_only rules_only agreement not_in_text",
        [
            ("python", 1, 0, 1, 0.5, 0),
            ("rust", 0, 1, 0, 0.0, 1),
            ("sql", 1, 0, 0, 1.0, 0),
        ],
    ),
    "lexicon_candidates": (
        {
            "saved_jobs": make_jobs_with_requirements("Zig", "Dbt, SQL", "dbt, sql"),
            "lexicon": [("SQL", "soft")],
        },
        "skill jobs companies example_job_id",
        [("dbt", 2, 0, "1")],
    ),
    "company_hiring": (
        {
            "saved_jobs": [
                make_job_record(
                    "run", 0, "0", company="A & B.", classification="Z", location=""
                ),
                make_job_record("run", 1, "1", company="a b", classification="Y"),
                make_job_record("earlier", 0, "0", days=-3, company="Renamed"),
                make_job_record("earlier", 1, "nameless", company="?!"),
            ]
        },
        "company_key jobs locations top_classification first_seen mean_days_seen",
        [("a b", 2, 0, "Y", at(days=-3), 2.5)],
    ),
    "repost_groups": (
        {"saved_jobs": REPOSTS},
        "job_id group_id group_size first_seen",
        [
            ("0", "0", 3, at()),
            ("1", "0", 3, at()),
            ("2", "0", 3, at()),
            ("3", "3", 1, at(days=3)),
        ],
    ),
    "employer_groups": (
        {
            "saved_jobs": [
                *jobs(
                    {"company": "Acme"},
                    {"company": "A.C.M.E."},
                    {"company": "?"},
                    {"company": "!"},
                ),
                make_job_record("later", 0, "0", company="Brand"),
            ]
        },
        "company employer names jobs",
        [
            ("!", "!", 1, 1),
            ("?", "?", 1, 1),
            *((name, "A.C.M.E.", 3, 2) for name in ("A.C.M.E.", "Acme", "Brand")),
        ],
    ),
    "skill_salaries": (
        {
            "saved_jobs": jobs(
                {"salary": "USD 100", "core_requirements": "Go"},
                {"salary": "USD 400 - 600", "core_requirements": "Go"},
                {"salary": "USD 150"},
                {"salary": "Negotiable", "core_requirements": "Go"},
            )
        },
        "skill currency jobs p25 p50 p75 premium",
        [("go", "USD", 2, 200, 300, 400, 2)],
    ),
    "skill_demand_weekly": (
        {
            "saved_jobs": jobs(
                *(
                    {"core_requirements": skill, "days": days}
                    for skill, days in zip("AABB", [0, 1, 7, 15])
                )
            )
        },
        "week_start skill share share_change",
        [
            (date(2026, 3, 2), "a", 1.0, None),
            (NEXT_DAY, "a", 0.5, -0.5),
            (NEXT_DAY, "b", 0.5, 0.5),
            (date(2026, 3, 23), "b", 1.0, None),
        ],
    ),
    "skill_pairs": (
        {
            "saved_jobs": make_jobs_with_requirements(
                "B, A, C", "A, B, C", "a, b", "A", "D", ""
            )
        },
        "skill_a skill_b jobs b_given_a a_given_b lift",
        [("a", "b", 3, 0.75, 1.0, 1.25)],
    ),
    "skill_bundles": (
        {
            "saved_jobs": make_jobs_with_requirements(
                "B, A, C, D", "A, B, C, D", "a, b, c", "A, B", ""
            )
        },
        "bundle skill_count jobs support",
        [
            ("a, b", 2, 4, 1.0),
            ("a, b, c", 3, 3, 0.75),
            ("a, c", 2, 3, 0.75),
            ("b, c", 2, 3, 0.75),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected jobs by name. They run concurrently, as one small job leaves most cores idle."""
    base_dir = tmp_path_factory.mktemp("examples")
    jobs_by_name = all_jobs()

    def run_example(name):
        tables, columns, _ = EXAMPLES[name]
        return values(
            jobs_by_name[name](spark, write_tables(base_dir / name, **tables)),
            *columns.split(),
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_example, name) for name in selected_jobs}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name][2]
