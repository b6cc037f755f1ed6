"""Reports on hiring activity and deduplicated vacancy and employer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import identity, market
from jobledger.sources.inputs import read_input
from jobledger.sources.scratch import resolve_output_folder
from jobledger.sources.tables import publish


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs and employers by classification, location and work type, with all subtotals."""
    return market.market_cube(read_input(spark, data_dir, "saved_jobs"))


def company_hiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each employer: how many jobs it advertises, where, in which field and for how long."""
    return market.company_hiring(read_input(spark, data_dir, "saved_jobs"))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reposts of the same vacancy under different job ids, to prevent duplicate applications."""
    return identity.repost_groups(read_input(spark, data_dir, "saved_jobs"))


def employer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employer's brand names, legal names and spelling variants to a canonical name."""
    return identity.employer_groups(read_input(spark, data_dir, "saved_jobs"))


def approx_distinct_jobs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct jobs and employers per day, per trailing week and to date.

    Writes `daily_sketches`, which `operators.market.estimate_distinct_between` can query for any date range.
    """
    sketches = market.daily_sketches(read_input(spark, data_dir, "saved_jobs"))
    return market.estimate_distinct_over_time(
        publish(sketches, f"{resolve_output_folder(spark, out_dir)}/daily_sketches")
    )
