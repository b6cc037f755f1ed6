"""Job market reports: hiring by company, location and salary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

from jobledger.functions.dates import to_utc_date
from jobledger.functions.text import (
    blank_to_null,
    is_filled,
    or_unknown,
    normalized_key,
)
from jobledger.operators.ordering import OrderedGroups
from jobledger.operators.records import latest_records, with_pay, with_skills
from jobledger.operators.skew import most_frequent
from jobledger.sources.scratch import materialize

# 2**14 registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14
QUANTILE_ACCURACY = 10_000


def market_cube(saved_jobs: DataFrame) -> DataFrame:
    """Count jobs, companies and jobs with a salary over a cube of classification, location and work type."""
    dimensions = ("classification", "location", "work_type")
    jobs = latest_records(saved_jobs, *dimensions, "company", "salary")
    return (
        jobs.withColumns({name: or_unknown(name) for name in dimensions})
        .cube(*dimensions)
        .agg(
            count("*").alias("jobs"),
            count_distinct(blank_to_null("company")).alias("companies"),
            count_if(is_filled("salary")).alias("with_salary"),
        )
    )


def company_hiring(saved_jobs: DataFrame) -> DataFrame:
    """Return job and location counts, top classification and mean ad duration per normalised company name."""
    jobs = latest_records(saved_jobs, "company", "location", "classification")
    jobs = materialize(
        jobs.withColumn("company_key", normalized_key("company", " ")).where(
            is_filled("company_key")
        )
    )
    profiles = jobs.groupBy("company_key").agg(
        count("*").alias("jobs"),
        count_distinct(blank_to_null("location")).alias("locations"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        avg(datediff(to_utc_date("last_seen"), to_utc_date("first_seen")) + 1).alias(
            "mean_days_seen"
        ),
    )
    top_classifications = (
        jobs.groupBy(
            "company_key", blank_to_null("classification").alias("classification")
        )
        .count()
        .groupBy("company_key")
        .agg(most_frequent("classification", "count").alias("top_classification"))
    )
    return profiles.join(top_classifications, "company_key").select(
        "company_key",
        "jobs",
        "locations",
        "top_classification",
        "first_seen",
        "last_seen",
        "mean_days_seen",
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute each group's row count (`jobs`) and the named quantiles of `value_col`, with linear interpolation.

    Spark's `percentile` holds all of a group's values in one task. To avoid that, cumulative counts give
    the range of sorted positions for each distinct value, and quantiles are looked up in those ranges.
    """
    value_counts = OrderedGroups.of(
        df.groupBy(*group_cols, value_col).count(), group_cols, [value_col]
    )
    cumulative = value_counts.scan(
        totals={"up_to": col("count")}, overall={"jobs": col("count")}
    ).rows

    def value_at(position: Column) -> Column:
        in_range = (col("up_to") - col("count") <= position) & (position < col("up_to"))
        return F.max(when(in_range, col(value_col)))

    def quantile(q: float) -> Column:
        position = (col("jobs") - 1) * q
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return cumulative.groupBy(*group_cols, "jobs").agg(
        *(quantile(q).alias(name) for name, q in quantiles.items())
    )


def _get_jobs_with_pay(saved_jobs: DataFrame, *fields: str) -> DataFrame:
    return with_pay(latest_records(saved_jobs, "salary", *fields)).where(
        col("currency").isNotNull()
    )


def skill_salaries(saved_jobs: DataFrame) -> DataFrame:
    """Compute pay quartiles per skill and currency, and each median's ratio to the currency's overall median."""
    jobs = with_skills(_get_jobs_with_pay(saved_jobs, "core_requirements"))
    # Append a null skill to every job to compute the overall median per currency in the same pass.
    skill = explode(array_append("skills", lit(None).cast("string")))
    skill_pay = jobs.select(skill.alias("skill"), "currency", "pay")
    bands = materialize(
        exact_quantiles(
            skill_pay,
            ["skill", "currency"],
            "pay",
            {"p25": 0.25, "p50": 0.5, "p75": 0.75},
        )
    )
    medians = bands.where(col("skill").isNull()).select(
        "currency", col("p50").alias("median")
    )
    # Safe to broadcast: the salary parser supports two currencies, so there are at most two medians.
    joined = bands.where(col("skill").isNotNull()).join(broadcast(medians), "currency")
    premium = col("p50") / col("median")
    return joined.select(
        "skill", "currency", "jobs", "p25", "p50", "p75", premium.alias("premium")
    )


def estimate_pay_bands(saved_jobs: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th pay percentiles per currency: by classification, by location and overall."""
    segments = create_map(
        *(lit("classification"), or_unknown("classification")),
        *(lit("location"), or_unknown("location")),
        *(lit("overall"), lit("all")),
    )
    jobs = _get_jobs_with_pay(saved_jobs, "classification", "location")
    bands = percentile_approx("pay", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        jobs.select("currency", explode(segments).alias("dimension", "segment"), "pay")
        .groupBy("currency", "dimension", "segment")
        .agg(
            count("*").alias("jobs"),
            bands[0].alias("p10"),
            bands[1].alias("p50"),
            bands[2].alias("p90"),
        )
    )


def daily_sketches(saved_jobs: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of the `jobs` and `companies` saved per day, a few kilobytes each."""
    return saved_jobs.groupBy(to_utc_date("saved_at").alias("day")).agg(
        hll_sketch_agg(xxhash64("job_id"), SKETCH_PRECISION).alias("jobs"),
        hll_sketch_agg(blank_to_null("company"), SKETCH_PRECISION).alias("companies"),
    )


def estimate_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct `jobs` and `companies` over an inclusive date range."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("jobs", "companies")
    )
    return sketches.where(col("day").between(start_date, end_date)).agg(*estimates)


def estimate_distinct_over_time(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct counts. The windows hold only one row per day."""
    day_window = Window.orderBy(unix_date("day"))

    def estimate_distinct(name: str, frame_start: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(name).over(day_window.rangeBetween(frame_start, 0))
        )

    return sketches.select(
        "day",
        estimate_distinct("jobs", 0).alias("jobs_day"),
        estimate_distinct("jobs", -6).alias("jobs_week"),
        estimate_distinct("jobs", Window.unboundedPreceding).alias("jobs_to_date"),
        estimate_distinct("companies", Window.unboundedPreceding).alias(
            "companies_to_date"
        ),
    )
