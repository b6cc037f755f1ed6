"""Rule-based requirement extraction and its evaluation against the hosted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobledger.operators import enrichment, lexicon_reports, rules, spelling
from jobledger.operators.records import deduplicate_records
from jobledger.operators.spelling import SpellingTolerance
from jobledger.sources.inputs import read_input, read_inputs
from jobledger.sources.schemas import RECORD_KEY
from jobledger.sources.scratch import resolve_output_folder
from jobledger.sources.tables import publish


def requirement_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sections of each saved description that are eligible for requirement extraction."""
    saved_jobs, headings = read_inputs(spark, data_dir, "saved_jobs", "headings")
    return rules.requirement_sections(
        deduplicate_records(saved_jobs), headings, RECORD_KEY
    )


def exclude_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag matched terms that are not core requirements: soft skills, education and nice-to-have domains."""
    lexicon = read_input(spark, data_dir, "lexicon")
    return rules.exclude_terms(
        rules.match_terms(requirement_sections(spark, data_dir), lexicon, RECORD_KEY)
    )


def match_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match lexicon tools, skills and domains in the requirement sections of each saved description."""
    lexicon = read_input(spark, data_dir, "lexicon")
    return rules.match_terms(
        requirement_sections(spark, data_dir), lexicon, RECORD_KEY
    ).drop("context")


def extract_requirements(
    spark: SparkSession, data_dir: str, *, rules_dir: str | None = None
) -> DataFrame:
    """Extract a one-line list of tools, hard skills and domains from each saved description using rules.

    `rules_dir` overrides the directory that `headings` and `lexicon` are read from. For any other table
    with a description column, call `operators.enrichment.extract_requirements_by_rules`.
    """
    headings, lexicon = read_inputs(spark, rules_dir or data_dir, "headings", "lexicon")
    extracted = enrichment.extract_requirements_by_rules(
        read_input(spark, data_dir, "saved_jobs"), headings, lexicon
    )
    return extracted.select(*RECORD_KEY, "job_id", "core_requirements").distinct()


def tolerant_requirements(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tolerance: SpellingTolerance = SpellingTolerance(),
) -> DataFrame:
    """Extract requirements using rules, with fuzzy matching of headings and terms.

    Writes the spelling corrections and their record counts to `spelling_readings`. For any other table
    with a description column, call `operators.spelling.extract_tolerant_requirements`.
    """
    saved_jobs, headings, lexicon = read_inputs(
        spark, data_dir, "saved_jobs", "headings", "lexicon"
    )
    records = deduplicate_records(
        saved_jobs.select(*RECORD_KEY, "job_id", "full_description")
    )
    extracted, corrections = spelling.extract_tolerant_requirements(
        records, headings, lexicon, tolerance=tolerance
    )
    publish(corrections, f"{resolve_output_folder(spark, out_dir)}/spelling_readings")
    return extracted.drop("full_description")


def backfill_requirements(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill requirements left blank by failed model calls, using other responses or the rules.

    Writes all records to `backfilled_jobs` and returns only the backfilled ones.
    """
    records = enrichment.backfill_requirements(
        *read_inputs(spark, data_dir, "saved_jobs", "headings", "lexicon")
    )
    published = publish(
        records, f"{resolve_output_folder(spark, out_dir)}/backfilled_jobs"
    )
    return published.where(col("origin").isNotNull()).select(
        *RECORD_KEY, "job_id", "core_requirements", "origin"
    )


def extractor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rule-based and model extraction per skill, and identify skills the model hallucinated."""
    return lexicon_reports.extractor_agreement(
        *read_inputs(spark, data_dir, "saved_jobs", "headings", "lexicon")
    )


def lexicon_candidates(
    spark: SparkSession, data_dir: str, *, min_jobs: int = 2
) -> DataFrame:
    """Suggest new lexicon terms: skills the model extracts repeatedly that the rules cannot match yet."""
    return lexicon_reports.lexicon_candidates(
        *read_inputs(spark, data_dir, "saved_jobs", "lexicon"), min_jobs
    )
