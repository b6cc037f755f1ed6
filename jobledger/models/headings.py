"""Discover headings missing from the heading list, based on where model-extracted skills appear in descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    desc,
    last,
    lit,
    posexplode,
    size,
    transform,
    try_divide,
    when,
)

from jobledger.functions.columns import let, once
from jobledger.functions.text import blank_to_null, normalized_key
from jobledger.operators.records import get_jobs_with_skills
from jobledger.operators.rules import REQUIREMENTS, normalize_heading, text_lines
from jobledger.sources.inputs import read_input

MIN_COMPANIES = 5
MIN_SKILL_SHARE = 0.75

# Matches a line of any length that does not end in a period, comma or semicolon.
_HEADING_PATTERN = r"[^.,;]\z"
_MIN_OUTSIDE_SHARE = 0.9


def _pad_words(text: Column | str) -> Column:
    """Normalize `text` and surround each word with single spaces, so `contains` matches whole words only."""
    return concat(lit(" "), normalized_key(text, " "), lit(" "))


def _annotate_lines(jobs: DataFrame, headings: DataFrame) -> DataFrame:
    """Return each line with its section and skill mention counts for the line, rest of the section and full text."""
    mentions = let(
        _pad_words("line"),
        lambda words: size(F.filter("skills", lambda skill: words.contains(skill))),
    )
    lines = (
        jobs.withColumn("skills", once(transform("skills", _pad_words)))
        .select(
            "job_id",
            "company",
            "skills",
            posexplode(text_lines("full_description")).alias("line_no", "line"),
        )
        .select(
            "job_id",
            "company",
            "line_no",
            normalize_heading("line").alias("key"),
            mentions.alias("mentions"),
        )
        .join(headings, col("key") == col("heading"), "left")
    )
    line_window = Window.partitionBy("job_id").orderBy("line_no")
    rest_of_section = Window.partitionBy("job_id", "section_no").orderBy(
        desc("line_no")
    )
    window_cols = {
        "section_no": count("heading").over(line_window),
        "section_kind": last("kind", ignorenulls=True).over(line_window),
        "in_text": F.sum("mentions").over(Window.partitionBy("job_id")),
    }
    return lines.withColumns(window_cols).withColumn(
        "below", F.sum("mentions").over(rest_of_section)
    )


def propose_headings(
    jobs: DataFrame, headings: DataFrame, min_companies: int, min_skill_share: float
) -> DataFrame:
    """Return candidate requirement headings with their supporting statistics.

    A line qualifies if it is used by several `companies`, mentions no skill itself, and most extracted
    skill mentions fall between it and the next known heading (`skill_share`). It must also appear outside
    known requirement sections (`outside_share`), which excludes lead-ins like 'Our stack is'.
    """
    candidates = _annotate_lines(jobs, headings).where(
        col("heading").isNull() & col("key").rlike(_HEADING_PATTERN)
    )
    heading_stats = candidates.groupBy(col("key").alias("heading")).agg(
        lit(REQUIREMENTS).alias("kind"),
        count_distinct("job_id").alias("jobs"),
        count_distinct(blank_to_null("company")).alias("companies"),
        try_divide(
            F.sum(when(col("mentions") == 0, col("below"))), F.sum("in_text")
        ).alias("skill_share"),
        avg((~col("section_kind").eqNullSafe(REQUIREMENTS)).cast("int")).alias(
            "outside_share"
        ),
    )
    return heading_stats.where(
        (col("companies") >= min_companies)
        & (col("skill_share") >= min_skill_share)
        & (col("outside_share") >= _MIN_OUTSIDE_SHARE)
    )


def discover_headings(
    spark: SparkSession,
    data_dir: str,
    *,
    min_companies: int = MIN_COMPANIES,
    min_skill_share: float = MIN_SKILL_SHARE,
) -> DataFrame:
    """Find new requirement headings and return them as candidate rows for the heading list."""
    jobs = get_jobs_with_skills(
        read_input(spark, data_dir, "saved_jobs"), "company", "full_description"
    )
    return propose_headings(
        jobs, read_input(spark, data_dir, "headings"), min_companies, min_skill_share
    )
