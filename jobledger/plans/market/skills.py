"""Skill demand reports based on each job's latest model reply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import records, similarity, skills
from jobledger.sources.inputs import read_input
from jobledger.sources.scratch import resolve_output_folder
from jobledger.sources.tables import publish


def job_skills(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write `job_skills`, the table of each job's distinct lower-cased skills."""
    skills_df = records.job_skills(read_input(spark, data_dir, "saved_jobs"))
    return publish(skills_df, f"{resolve_output_folder(spark, out_dir)}/job_skills")


def skill_demand_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each skill's weekly share of newly seen jobs, to identify rising and falling demand."""
    return skills.skill_demand_weekly(read_input(spark, data_dir, "saved_jobs"))


def top_skills(spark: SparkSession, data_dir: str, *, size: int = 10) -> DataFrame:
    """List the most requested skills in each job classification."""
    return skills.top_skills(read_input(spark, data_dir, "saved_jobs"), size)


def skill_pairs(spark: SparkSession, data_dir: str, *, min_jobs: int = 3) -> DataFrame:
    """Find co-occurring skill pairs, with their confidence and lift."""
    return skills.skill_pairs(read_input(spark, data_dir, "saved_jobs"), min_jobs)


def skill_bundles(
    spark: SparkSession,
    data_dir: str,
    *,
    max_skills: int = 5,
    min_jobs: int = 3,
    min_support: float = 0.005,
) -> DataFrame:
    """Mine frequent itemsets of skills to find the technology stacks that employers require."""
    return skills.skill_bundles(
        read_input(spark, data_dir, "saved_jobs"), max_skills, min_jobs, min_support
    )


def similar_jobs(
    spark: SparkSession, data_dir: str, *, size: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """For each job, find the other jobs with the most similar skill sets."""
    jobs = records.get_jobs_with_skills(read_input(spark, data_dir, "saved_jobs"))
    return similarity.find_similar_jobs(jobs, size, min_similarity)
