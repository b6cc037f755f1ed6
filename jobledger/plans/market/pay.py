"""Pay reports derived from the jobs' salary labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import market
from jobledger.operators.records import latest_records, with_pay
from jobledger.sources.inputs import read_input


def salary_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each job's latest salary label into a currency and monthly bounds."""
    jobs = with_pay(latest_records(read_input(spark, data_dir, "saved_jobs"), "salary"))
    return jobs.select("job_id", "salary", "currency", "low", "high")


def skill_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact pay quartiles for the jobs that require each skill."""
    return market.skill_salaries(read_input(spark, data_dir, "saved_jobs"))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pay bands by classification, by location and overall."""
    return market.estimate_pay_bands(read_input(spark, data_dir, "saved_jobs"))
