"""Views of the saved job records used as inputs to reports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, size, struct

from jobledger.functions.columns import once
from jobledger.functions.items import parse_skills
from jobledger.functions.salaries import salary_midpoint, parse_salary_range
from jobledger.sources.schemas import RECORD_KEY, RECORD_ORDER


def deduplicate_records(saved_jobs: DataFrame) -> DataFrame:
    """Deduplicate by record key, since whole snapshots are sometimes loaded twice."""
    return saved_jobs.dropDuplicates(list(RECORD_KEY))


def latest_records(saved_jobs: DataFrame, *fields: str) -> DataFrame:
    """Return one row per `job_id` with `first_seen`, `last_seen` and the given fields of its latest record.

    Uses an aggregate rather than a window, so a promoted job's records are combined before the shuffle.
    """
    jobs = saved_jobs.groupBy("job_id").agg(
        F.min("saved_at").alias("first_seen"),
        F.max(struct(*RECORD_ORDER, *fields)).alias("latest"),
    )
    latest_cols = (col("latest")[name].alias(name) for name in fields)
    return jobs.select(
        "job_id", "first_seen", col("latest.saved_at").alias("last_seen"), *latest_cols
    )


def with_skills(jobs: DataFrame) -> DataFrame:
    """Add `skills`, the distinct lower-cased items of `core_requirements`."""
    return jobs.withColumn("skills", once(parse_skills("core_requirements")))


def get_jobs_with_skills(saved_jobs: DataFrame, *fields: str) -> DataFrame:
    """Return `latest_records` with `skills`, keeping jobs whose latest model response lists at least one skill."""
    jobs = with_skills(latest_records(saved_jobs, "core_requirements", *fields))
    return jobs.where(size("skills") > 0).drop("core_requirements")


def job_skills(saved_jobs: DataFrame) -> DataFrame:
    """Return one row per job and skill, with `mention_no` as the skill's 1-based position within the job."""
    mentions = get_jobs_with_skills(saved_jobs).select(
        "job_id", posexplode("skills").alias("at", "skill")
    )
    return mentions.select("job_id", "skill", (col("at") + 1).alias("mention_no"))


def with_pay(jobs: DataFrame) -> DataFrame:
    """Parse `salary` and add `currency`, the monthly bounds `low` and `high`, and their midpoint `pay`."""
    parsed = jobs.withColumn("_range", once(parse_salary_range("salary")))
    return parsed.select(
        *jobs.columns, "_range.*", salary_midpoint(col("_range")).alias("pay")
    )
