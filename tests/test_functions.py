"""Tests for column functions on literal values. The JSON is synthetic, and some of it is intentionally malformed."""

from datetime import date, datetime

from pyspark.sql.functions import concat, length, lit, parse_json, repeat, struct

from jobledger.functions import dates, envelopes, items, salaries, text
from jobledger.functions.json_values import json_text, parse_document
from tests.support import evaluate


def check(spark, expression, cases, input_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, input_type))) == cases


def test_parse_document_requires_exactly_one_json_value(spark):
    with_trailing_data = [
        '{"a":1}' + suffix for suffix in (" x", "}", "]", ',{"a":2}', ',"end"')
    ]
    invalid_cases = dict.fromkeys(
        [*with_trailing_data, '{"a":1', "{'a':1}", '{"a":NaN}', "", None]
    )
    check(
        spark,
        parse_document("value", "struct<a:int>"),
        {' {"a": 1}\n': (1,), "{}": (None,), **invalid_cases},
    )


def test_parse_document_keeps_last_value_for_duplicate_keys(spark):
    schema = "struct<a:int, b:array<struct<c:string>>, m:map<string, struct<c:string>>>"
    cases = {
        '{"a":1,"a":2,"b":[{"c":"x"}, 7, {}]}': (2, [("x",), None, (None,)], None),
        '{"a":1,"a":2,"m": {"k": {"c":"y"},"l":[]}}': (
            2,
            None,
            {"k": ("y",), "l": None},
        ),
        '{"h":{"set-cookie":1,"set-cookie":2},"a":"no number","b":{}}': (
            None,
            None,
            None,
        ),
        **dict.fromkeys(
            [
                '{"a":1,"a":2} x',
                '{"a":1,"a":2',
                '{"a":1,"a":NaN}',
                '[{"a":1,"a":2}]',
                '{"a":1,"a":"\\q"}',
            ]
        ),
    }
    check(spark, parse_document("value", schema), cases)


def test_fetch_result_parses_25_mb_page_unless_truncated(spark):
    prefix = lit('{"status":"ok","solution":{"status":200,"response":"')
    result = envelopes.fetch_result(
        concat(prefix, repeat("value", 12_500_000), lit('"'), "value")
    )
    assert evaluate(spark, length(result["html"]), ["}}", "} "]) == [25_000_000, None]


def test_json_text_formats_numbers_without_scientific_notation(spark):
    cases = {
        "12": "12",
        "12500000.50": "12500000.5",
        "15000000.0": "15000000",
        "1e7": "10000000",
        "1.5E-7": "0.00000015",
        "1e25": "1" + "0" * 25,
        "-1e-20": "-0." + "0" * 19 + "1",
        "1.23456785e7": "12345678.5",
    }
    check(
        spark,
        json_text(parse_json("value")),
        {**cases, '"1E7"': "1E7", '""': "", "null": None},
    )


def test_format_salary_bound_nulls_numeric_zero_but_keeps_string_zero(spark):
    cases = {
        "0": None,
        "0.0": None,
        "0e0": None,
        '""': None,
        "null": None,
        '"0"': "0",
        "-1": "-1",
    }
    check(spark, salaries.format_salary_bound(parse_json("value")), cases)


def test_fetch_result(spark):
    cases = {
        '{"status":"ok","solution":{"status":404,"response":""}}': ("", None, 404),
        '{"status":"ok","solution":{"status":"200","response":"x"}}': ("x", None, None),
        '{"status":"ok","message":"fine","solution":[]}': (None, "bad_envelope", None),
        '{"status":"warning","message":"","solution":{"response":"x"}}': (
            None,
            "",
            None,
        ),
        "{}": (None, "unknown", None),
        "[]": (None, "bad_envelope", None),
        None: (None, "bad_envelope", None),
    }
    check(spark, envelopes.fetch_result("value"), cases)


def test_model_reply(spark):
    success_body = '{"model":"m","choices":[{"message":{"content":" a"}},{}],"usage":{"prompt_tokens":3}}'
    cases = {
        success_body: ("m", " a", None, 3, 0),
        '{"choices":[{"message":{}}],"error":{"type":"ignored"}}': (
            "unknown",
            None,
            None,
            0,
            0,
        ),
        '{"choices":[{},{"message":{"content":"late"}}]}': (
            "unknown",
            None,
            "no_choice",
            0,
            0,
        ),
        '{"error":{"type":"rate_limit"}}': ("unknown", None, "rate_limit", 0, 0),
        '{"model":"m","choi': ("unknown", None, "bad_body", 0, 0),
    }
    check(spark, envelopes.model_reply("value"), cases)


def test_posted_date_label_and_timestamp(spark):
    invalid = ["3 hari lalu", "2026-08", "2026-8-6", " 2026-08-16", "2026-08-16\n"]
    invalid += ["2026-02-30T00:00Z", "2026-08-16T24:00"]
    cases = {
        "2026-08-16T01:30:00+07:00": ("16/08/2026", datetime(2026, 8, 15, 18, 30)),
        "2026-08-15T23:50-00:30": ("15/08/2026", datetime(2026, 8, 16, 0, 20)),
        "2026-03-08 02:30:00.1234567Z": (
            "08/03/2026",
            datetime(2026, 3, 8, 2, 30, 0, 123456),
        ),
        "2026-08-16": ("16/08/2026", datetime(2026, 8, 16)),
        "": ("", None),
        None: ("", None),
        **{value: (value, None) for value in invalid},
    }
    check(
        spark,
        struct(dates.posted_date_label("value"), dates.parse_posted_timestamp("value")),
        cases,
    )


def test_date_functions_handle_session_timezone_dst_gap(spark):
    expression = struct(
        dates.hour_start("value"),
        dates.format_snapshot_timestamp("value"),
        dates.week_start("value"),
    )
    cases = {
        datetime(2026, 3, 8, 2, 30, 5, 9): (
            datetime(2026, 3, 8, 2),
            "20260308_023005",
            date(2026, 3, 2),
        )
    }
    check(spark, expression, cases, "timestamp_ntz")


def test_parse_snapshot_timestamp(spark):
    invalid_paths = [
        "a/full_jobs.json",
        "all_jobs_20260230_000000.json",
        "all_jobs_20260101_000060.json",
        "all_jobs_20260101_000000.json.bak",
    ]
    cases = {
        "a/all_jobs_20260105_063723.json": datetime(2026, 1, 4, 23, 37, 23),
        **dict.fromkeys(invalid_paths),
    }
    check(spark, dates.parse_snapshot_timestamp("value"), cases)


def test_parse_salary_range(spark):
    cases = {
        "Rp\xa08.000.000 – Rp\xa09.500.000 per month": ("IDR", 8e6, 9.5e6),
        "Rp 9 - 7,5 JT": ("IDR", 7.5e6, 9e6),
        "USD 1,200.60 per year": ("USD", 1200.6 / 12, 1200.6 / 12),
        "5-8 None": (None, 5, 8),
        **dict.fromkeys(
            [
                "Negotiable",
                "Grade 1, 2 or 3",
                "0-5 IDR",
                "1.2.3 IDR",
                "4 or 1.2.3 IDR",
                None,
            ]
        ),
    }
    check(spark, salaries.parse_salary_range("value"), cases)


def test_parse_list_items(spark):
    cases = {
        "The needs are:\n1. SQL\n2) Node.js.\n• C++ ,sql": ["SQL", "Node.js", "C++"],
        "-flag, 3D, 2.5 GHz, - - twice, etc..": [
            "-flag",
            "3D",
            "2.5 GHz",
            "- twice",
            "etc.",
        ],
        "\xa0,., ": [],
        None: [],
    }
    check(spark, items.parse_list_items("value"), cases)


def test_whitespace_matches_python_isspace_except_ascii_separators():
    python_whitespace = {
        character for character in map(chr, range(0x11000)) if character.isspace()
    }
    assert set(text.WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")
