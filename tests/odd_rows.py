"""Synthetic edge-case rows for every rule. Much of the text is intentionally malformed."""

import json

from jobledger.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    at,
    make_capture,
    make_detail_page,
    make_envelope,
    job_url,
    read_rows,
    make_job_record,
    reply,
    make_results_page,
    search,
    search_url,
    make_sheet,
    make_state_page,
    make_tracker_row,
    write_tables,
)

SHEET_ID = 900_001
EDGE_CASE_TEXT = ' "quoted", back\\slash\\\nsecond line\r\n日本語 🚀\t '


def _searches():
    return [
        search(900_001, sheet_id=SHEET_ID, max_pages=5),
        search(900_002, sheet_id=SHEET_ID, max_pages=1),
        search(900_003, "broken", sheet_id=SHEET_ID),
        search(900_004, "shapes", sheet_id=SHEET_ID, max_pages=6),
        search(900_005, sheet_id=-1, started_at=at(-60)),
        search(900_006, None, "idle-run", SHEET_ID, max_pages=None, daterange=None),
        search(900_007, "", "idle-run", SHEET_ID, max_pages=0, daterange=2**31 - 1),
    ]


def _make_captures():
    def make_listing(job_id, posted_at=None, **salary):
        return {
            "id": job_id,
            "salary": salary or None,
            "listedAt": {"dateTimeUtc": posted_at},
            "abstract": "Use SQL.",
        }

    first_page = make_results_page(
        "a",
        "a",
        make_listing(7, "2026-03-08T08:30+07:00", min=5, max=8.25),
        make_listing("", "2026-03-07 02:00:00", min="0", max="8", currency="IDR"),
        make_listing(None, "2026-03-07T02:00:00.0000019Z", min=0.0, max=8),
        make_listing(
            "blank",
            "2026-03-07T20:30:00-05:30",
            displayValue="",
            min=1.5e22,
            max=15000000.0,
            currency="",
        ),
        make_listing("tied", "2026-02-30", displayValue=" "),
        {
            "id": "far",
            "title": "ANALYST!",
            "location": {"__ref": "L/1"},
            "extra": {"deep": {"er": None}, "a.b": [{}]},
        },
        {
            "id": "lost",
            "advertiser": None,
            "location": {"displayName": {"text": "Inline"}},
        },
        None,
        **{"L/1": {"displayName": {"text": "Bandung"}}},
    )
    multi_search_root = {
        "jobSearchV7(z)": {"results": {"jobs": [{"id": "a"}]}},
        "jobSearchV7(a)": {"results": {"jobs": []}},
    }
    bodies = [
        None,
        "",
        "[]",
        "null",
        '"ok"',
        "{}",
        '{"status":"OK"}',
        make_envelope("x") + "}",
        make_envelope(None),
        "{'a':1}",
    ]
    return [
        make_capture(search_url(1), first_page),
        make_capture(search_url(1), first_page),
        make_capture(search_url(2), make_results_page("b", {"id": "last"}), 1),
        make_capture(search_url(3), make_results_page("never"), 2),
        make_capture(search_url(3), None, 3),
        make_capture(search_url(4), make_results_page("a", "behind", {"id": ""}), 4),
        make_capture(
            search_url(1, "broken"),
            make_state_page('{"ROOT_QUERY": {}}; var other = {}'),
            5,
        ),
        make_capture(
            search_url(1, "shapes"),
            make_state_page({"zebra": 1, "ROOT_QUERY": multi_search_root}),
            6,
        ),
        make_capture(
            search_url(2, "shapes"),
            make_state_page({"ROOT_QUERY": json.dumps(multi_search_root)}),
            7,
        ),
        make_capture(
            search_url(3, "shapes"),
            make_state_page(
                {"ROOT_QUERY": {"jobSearchV7(": {"results": {"jobs": {}}}}}
            ),
            8,
        ),
        make_capture(
            search_url(4, "shapes"),
            make_state_page({"ROOT_QUERY": {"jobSearchV7(": None}}),
            9,
        ),
        make_capture(
            search_url(5, "shapes"), make_results_page("x").replace("\n", ""), 10
        ),
        make_capture(search_url(6, "shapes"), make_state_page({}), 11),
        make_capture(job_url("a"), make_detail_page(EDGE_CASE_TEXT)),
        make_capture(
            job_url("a"), make_detail_page(EDGE_CASE_TEXT), 86_400, "next-day"
        ),
        make_capture(
            job_url("a"), make_detail_page(EDGE_CASE_TEXT), 172_801, "day-after"
        ),
        make_capture(job_url(7), make_detail_page("", ""), 12),
        make_capture(job_url("blank"), "", 13, status=404),
        make_capture(job_url("b"), make_detail_page("Job B"), 14),
        make_capture(job_url("last"), "<p>Blocked</p>", 15, status=403),
        make_capture(job_url("tied"), make_detail_page("Zebra"), 315),
        make_capture(job_url("tied"), make_detail_page("Apple"), 315, status=410),
        make_capture(job_url("tied"), None, 315),
        make_capture(job_url("far"), make_detail_page(), 1800),
        make_capture(job_url("behind"), make_detail_page(), 1804.000001),
        *(
            {**make_capture(job_url(f"bad{n}"), None, 100 + n), "body": body}
            for n, body in enumerate(bodies)
        ),
        {
            **make_capture(job_url("b"), None, 20, "other"),
            "body": make_envelope("gone", "404"),
        },
    ]


def _make_model_replies():
    bodies = [
        None,
        "[]",
        "{}",
        '{"choices": [null]}',
        '{"choices": [{"message": "hi"}], "error": {"type": "busy"}}',
    ]
    return [
        reply("a", EDGE_CASE_TEXT),
        reply("a", " "),
        reply("7", None),
        reply("last", "ignored without a description"),
        reply("b", "overtaken by failures"),
        *({**reply("b", None, n + 1), "body": body} for n, body in enumerate(bodies)),
    ]


def _make_saved_jobs():
    descriptions = [
        "Requirements",
        "Benefits\nFree Python lessons. R&D with NoSQL!",
        "Intro to Java\n“QUALIFICATIONS:”\n\n\xa0PL/SQL\nor C++? Master of\nmachine\nlearning. "
        "Retail banking, preferably retail",
        "Preferred Qualifications\ngaming and SQL\nAbout us\nLinux\nRequirements\nmachine. learning, teamwork, gaming",
        " ",
        "",
        None,
    ]
    replies = [
        "- SQL.,sql,\xa0Go\xa0.,1) R\n2.5D,Needs:,-,- - x",
        ",",
        " ",
        "",
        None,
        "Python, SQL, Rare Tool",
    ]
    salaries = ["Rp 7,5 - 9 JT", "usd 1,200.50 Per Year", "9-3", "Rp 1.0000"]
    salaries += ["1.2.3 IDR", "0 - 5 IDR", "1 2 3", "", None]
    companies = ["Acme", "ACME.", "a c m e", "!!!", "???", "", None, "Ácme"]
    mixed_records = [
        make_job_record(
            f"odd-{n % 5}",
            n,
            f"odd-{n % 23}",
            days=n % 5 * 9 - 40,
            sheet_id=SHEET_ID,
            title="Analyst" if n % 4 else None,
            location="Bandung",
            company=companies[n % len(companies)],
            classification=["", None, "Odd"][n % 3],
            salary=salaries[n % len(salaries)],
            full_description=descriptions[n % len(descriptions)],
            core_requirements=replies[n % len(replies)],
        )
        for n in range(60)
    ]
    flapping_records = [
        make_job_record(
            "flap", n, "a", days=1, sheet_id=SHEET_ID, title=["x", "x", "", None][n % 4]
        )
        for n in range(120)
    ]
    return [
        *mixed_records,
        *mixed_records[:7],
        *flapping_records,
        make_job_record("homeless", 0, "b", days=-1, sheet_id=-1),
    ]


def _make_tracker_rows():
    def make_row(row_no, **cells):
        return make_tracker_row(row_no, SHEET_ID, **cells)

    return [
        make_row(
            1,
            url=job_url("a"),
            company="Acme",
            apply=True,
            send_via=" Mail\xa0",
            note=EDGE_CASE_TEXT,
            run_id="odd-1",
        ),
        make_row(
            2,
            url=job_url("a"),
            company=" ",
            send_via="mail",
            cv_version="B",
            note="=1+1",
            salary="-",
            age="@x",
        ),
        make_row(
            3,
            url=job_url("b"),
            posted_date="31/01/2026",
            core_requirements="SQL, sql, Go",
            cv_version="a",
        ),
        make_row(
            4,
            url=job_url("tied"),
            posted_date="30/02/2026",
            core_requirements="SQL",
            role=" =safe",
        ),
        make_row(6, url="", company="Walk-in", send_via="Visit", run_id="no-snapshot"),
        make_row(7, apply=True, send_via="ignored", run_id="odd-2"),
        make_row(8, apply=False, note=""),
        make_row(500, note="far below"),
        make_tracker_row(1, -2, note="only a note"),
    ]


def _make_snapshot_files():
    contents = [
        "[]",
        "[] []",
        "[1]",
        "[{}, null]",
        "{}",
        " ",
        '[{"job_id": 12, "title": null, "other": [1]}, {}]',
    ]
    names = [
        "all_jobs_20260308_093000.json",
        "all_jobs_20260230_000000.json",
        "all_jobs_20260101_246000.json",
    ]
    return [
        (f"odd/{n}/{names[n % 3]}", SHEET_ID, content)
        for n, content in enumerate(contents)
    ]


def _make_run_log():
    times = [
        "03-09 09:00:00",
        "03-09 08:59:59",
        "03-04 07:00:00",
        "02-23 06:59:59",
        "02-30 07:00:00",
    ]
    lines = [f"Run at 2026-{time} WIB" for time in times]
    return [
        (SHEET_ID, line)
        for line in [
            *lines,
            f"\t{lines[0]}\r",
            "Run at 2026-03-08 02:30:00 WIB",
            "run at noon",
        ]
    ]


def write_with_edge_case_rows(sample_dir, out_dir):
    """Copy the tables in `sample_dir` to `out_dir` with the edge-case rows appended, and return the output path."""
    edge_case_rows = {
        "searches": _searches(),
        "captures": _make_captures(),
        "model_replies": _make_model_replies(),
        "saved_jobs": _make_saved_jobs(),
        "snapshot_files": _make_snapshot_files(),
        "tracker": _make_tracker_rows(),
        "sheets": [
            make_sheet(
                SHEET_ID,
                headers=["URL", None, "url", "Apply", "Salary", "URL"],
                skills=[" SQL\xa0", None, "", "python"],
            ),
            make_sheet(SHEET_ID + 1, headers=[]),
        ],
        "run_log": _make_run_log(),
        "lexicon": [("???", "tool"), ("pl sql", "soft")],
        "pages": [
            (-1, None),
            (-2, ""),
            (-3, "<P CLASS=ad>a<b>&lt;b</P>c<article><br class='ad'>d&amp</i>e"),
        ],
    }
    return write_tables(
        out_dir,
        **{
            name: read_rows(sample_dir, name) + edge_case_rows.get(name, [])
            for name in INPUT_SCHEMAS
        },
    )
