"""Reports for keeping the lexicon in sync with the skills that the hosted model extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    replace,
    transform,
)

from jobledger.functions.columns import let
from jobledger.functions.text import blank_to_null, is_filled, null_to_blank
from jobledger.operators.records import (
    latest_records,
    get_jobs_with_skills,
    with_skills,
)
from jobledger.operators.rules import extract_terms


def extractor_agreement(
    saved_jobs: DataFrame, headings: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Count the jobs per skill where the model, the rules or both extract it, and where it is not in the text."""
    jobs = latest_records(saved_jobs, "full_description", "core_requirements").where(
        is_filled("core_requirements")
    )
    rule_terms = extract_terms(jobs, headings, lexicon, ["job_id"]).select(
        "job_id", transform("terms", lambda term: lower(term)).alias("terms")
    )
    normalized_text = replace(
        lower(null_to_blank("full_description")), lit("\n"), lit(" ")
    )
    skills_not_in_text = let(
        normalized_text,
        lambda text: F.filter("skills", lambda skill: ~text.contains(skill)),
    )
    model_skills = with_skills(jobs).select(
        "job_id", "skills", skills_not_in_text.alias("unwritten")
    )
    joined = model_skills.join(rule_terms, "job_id", "left").withColumn(
        "terms", coalesce("terms", array())
    )

    in_model, in_rules = (
        array_contains(col_name, col("skill")) for col_name in ("skills", "terms")
    )
    return (
        joined.withColumn("skill", explode(array_union("skills", "terms")))
        .groupBy("skill")
        .agg(
            count_if(in_model & in_rules).alias("by_both"),
            count_if(~in_rules).alias("model_only"),
            count_if(~in_model).alias("rules_only"),
            (count_if(in_model & in_rules) / count("*")).alias("agreement"),
            count_if(array_contains("unwritten", col("skill"))).alias("not_in_text"),
        )
    )


def lexicon_candidates(
    saved_jobs: DataFrame, lexicon: DataFrame, min_jobs: int
) -> DataFrame:
    """Return skills in at least `min_jobs` jobs but not in the lexicon, with job and company counts and an example."""
    return (
        get_jobs_with_skills(saved_jobs, "company")
        .withColumn("skill", explode("skills"))
        .groupBy("skill")
        .agg(
            count("*").alias("jobs"),
            count_distinct(blank_to_null("company")).alias("companies"),
            F.min("job_id").alias("example_job_id"),
        )
        .where(col("jobs") >= min_jobs)
        .join(lexicon.select(lower("term").alias("skill")), "skill", "left_anti")
    )
