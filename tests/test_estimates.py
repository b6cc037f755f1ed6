"""Tests that approximate aggregates stay within their error bounds of the exact values."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from jobledger.operators.market import estimate_distinct_between
from jobledger.plans.market.employers import approx_distinct_jobs
from jobledger.plans.market.pay import approx_salary_quantiles
from jobledger.sources.tables import read_published
from tests.support import read_rows, run_named_statement, values


@pytest.fixture(params=["odd rows", "sf0.1"])
def tables(request, data_dir, sample_tables):
    return (
        data_dir if request.param == "odd rows" else str(sample_tables / request.param)
    )


def test_approx_distinct_counts_are_within_tolerance(spark, tables, tmp_path):
    records = read_rows(tables, "saved_jobs")
    days = sorted({row["saved_at"].date() for row in records})

    def expected_count(column, start_date, end_date):
        distinct_values = {
            row[column]
            for row in records
            if start_date <= row["saved_at"].date() <= end_date and row[column]
        }
        return pytest.approx(len(distinct_values), rel=0.05, abs=2)

    assert values(approx_distinct_jobs(spark, tables, out_dir=str(tmp_path))) == [
        (
            day,
            expected_count("job_id", day, day),
            expected_count("job_id", day - timedelta(days=6), day),
            expected_count("job_id", date.min, day),
            expected_count("company", date.min, day),
        )
        for day in days
    ]
    period = days[2], days[-3]
    estimates_df = estimate_distinct_between(
        read_published(spark, f"{tmp_path}/daily_sketches"), *period
    )
    assert values(estimates_df) == [
        (expected_count("job_id", *period), expected_count("company", *period))
    ]


def test_approx_salary_quantiles_are_within_rank_error(spark, tables):
    jobs = {row["job_id"]: row for row in run_named_statement(tables, "latest_records")}
    groups = defaultdict(list)
    for row in run_named_statement(tables, "salary_ranges"):
        segments = [
            (name, jobs[row["job_id"]][name] or "(unknown)")
            for name in ("classification", "location")
        ]
        for segment in [*segments, ("overall", "all")] if row["currency"] else []:
            groups[(row["currency"], *segment)].append((row["low"] + row["high"]) / 2)

    results = approx_salary_quantiles(spark, tables).collect()
    assert sorted(result[:4] for result in results) == sorted(
        (*group, len(salaries)) for group, salaries in groups.items()
    )
    for result in results:
        salaries = groups[result[:3]]
        assert min(salaries) <= result.p10 <= result.p50 <= result.p90 <= max(salaries)
        for quantile, estimate in (
            (0.1, result.p10),
            (0.5, result.p50),
            (0.9, result.p90),
        ):
            assert (
                sum(salary < estimate for salary in salaries)
                <= (quantile + 0.01) * len(salaries) + 1
            )
            assert (
                sum(salary <= estimate for salary in salaries)
                >= (quantile - 0.01) * len(salaries) - 1
            )
