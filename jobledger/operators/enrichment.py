"""Enrich jobs with core requirements from recorded replies, rules or a live model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    first,
    lit,
    size,
    struct,
    when,
)

from jobledger.functions.columns import once
from jobledger.functions.envelopes import model_reply
from jobledger.functions.items import parse_list_items, join_items
from jobledger.functions.text import digest, is_filled, null_to_blank
from jobledger.operators import inference, rules, spelling
from jobledger.operators.records import deduplicate_records
from jobledger.operators.skew import adaptive_skew_join
from jobledger.sources.schemas import LISTING_KEY, RECORD_KEY, RECORD_ORDER
from jobledger.sources.scratch import materialize
from jobledger.sources.tables import Table

Extractor = Callable[[DataFrame], DataFrame]
"""A transform that adds `answer` and `model_error` to every job. `model_error` is null unless extraction failed."""

SKIPPED = "skipped"
ANSWERED = "answered"
FAILED = "failed"
NO_REPLY = "no_reply"


def enrich_jobs(jobs: DataFrame, extractor: Extractor) -> DataFrame:
    """Add `core_requirements`, `outcome` and `model_error` without dropping or duplicating jobs.

    The outcome is 'skipped' if there is no description and 'failed' on an extraction error; both get '' requirements.
    """
    outcome = (
        when(~is_filled("full_description"), SKIPPED)
        .when(col("model_error").isNotNull(), FAILED)
        .otherwise(ANSWERED)
    )
    requirements = when(outcome == ANSWERED, col("answer")).otherwise("")
    return (
        extractor(jobs)
        .withColumns({"outcome": outcome, "core_requirements": requirements})
        .drop("answer")
    )


def find_failed_model_calls(enriched: DataFrame) -> DataFrame:
    """Return the listings whose requirements are blank because extraction failed, with the `reason`."""
    failed = enriched.where(col("outcome") == FAILED)
    return failed.select(
        *LISTING_KEY, "run_id", "job_id", col("model_error").alias("reason")
    )


def make_replay_extractor(model_replies: DataFrame) -> Extractor:
    """Build an extractor that replays the latest reply per run and job, even a failed one. Ties use the max body."""
    latest = model_replies.groupBy("run_id", "job_id").agg(
        F.max(struct("replied_at", "body")).alias("latest")
    )
    replies = latest.select(
        "run_id", "job_id", model_reply("latest.body").alias("_reply")
    )

    def extract(jobs: DataFrame) -> DataFrame:
        reply = col("_reply")
        new_columns = {
            "answer": reply["content"],
            "model_error": when(reply.isNull(), NO_REPLY).otherwise(reply["error"]),
        }
        return (
            adaptive_skew_join(jobs, replies, ["run_id", "job_id"], "left")
            .withColumns(new_columns)
            .drop("_reply")
        )

    return extract


def apply_per_description(
    jobs: DataFrame, text: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to the deduplicated descriptions, keyed by `text_id`, and join its columns back."""
    keyed = jobs.withColumn("text_id", digest(text))
    descriptions = (
        keyed.where(is_filled(text)).select("text_id", text).dropDuplicates(["text_id"])
    )
    return adaptive_skew_join(keyed, transform(descriptions), ["text_id"], "left").drop(
        "text_id"
    )


def extract_requirements_by_rules(
    df: DataFrame,
    headings: DataFrame,
    lexicon: DataFrame,
    text: str = "full_description",
    output: str = "core_requirements",
) -> DataFrame:
    """Add an `output` column with the requirements in `text` as a single line, or '' if the rules find none."""

    def extract_lines(descriptions: DataFrame) -> DataFrame:
        extracted = rules.extract_terms(
            descriptions, headings, lexicon, ["text_id"], text
        )
        return extracted.select("text_id", col("line").alias("_line"))

    return (
        apply_per_description(df, text, extract_lines)
        .withColumn(output, null_to_blank("_line"))
        .drop("_line")
    )


def make_rule_extractor(
    headings: DataFrame,
    lexicon: DataFrame,
    tolerance: spelling.SpellingTolerance | None = None,
) -> Extractor:
    """Build a rule-based extractor, which needs no model and never fails. `tolerance` enables fuzzy matching."""

    def extract(jobs: DataFrame) -> DataFrame:
        if tolerance is None:
            extracted = extract_requirements_by_rules(
                jobs, headings, lexicon, output="answer"
            )
        else:
            inputs = materialize(jobs), headings, lexicon
            extracted = spelling.extract_tolerant_requirements(
                *inputs, output="answer", tolerance=tolerance
            ).rows
        return extracted.withColumn("model_error", lit(None).cast("string"))

    return extract


def make_model_extractor(
    model_factory: Callable[[], inference.Model], answers_table: Table, **options
) -> Extractor:
    """Build an extractor that calls a live model once per distinct description. `options` go to `inference.infer_batch`."""

    def run_inference(descriptions: DataFrame) -> DataFrame:
        replies = inference.infer_batch(
            inference.build_prompts(descriptions),
            model_factory,
            answers_table,
            **options,
        )
        return replies.select(
            "text_id", col("output").alias("answer"), col("error").alias("model_error")
        )

    return lambda jobs: apply_per_description(jobs, "full_description", run_inference)


def distinct_descriptions(saved_jobs: DataFrame) -> DataFrame:
    """Return each distinct non-empty `full_description` with its record count as `records`."""
    keyed = saved_jobs.where(is_filled("full_description")).withColumn(
        "text_id", digest("full_description")
    )
    record_counts = keyed.groupBy("text_id").agg(
        count_distinct(*RECORD_KEY).alias("records")
    )
    descriptions = keyed.select("text_id", "full_description").dropDuplicates(
        ["text_id"]
    )
    return descriptions.join(record_counts, "text_id").drop("text_id")


def normalize_replies(records: DataFrame) -> DataFrame:
    """Normalize the stored reply into a single-line `requirements` column, with `item_count` and a `changed` flag."""
    normalized = join_items("_items")
    new_columns = {
        "requirements": normalized,
        "item_count": size("_items"),
        "changed": normalized != null_to_blank("core_requirements"),
    }
    return (
        records.withColumn("_items", once(parse_list_items("core_requirements")))
        .withColumns(new_columns)
        .drop("_items")
    )


def backfill_requirements(
    saved_jobs: DataFrame, headings: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return all records, backfilling blank requirements where a description is available.

    `origin` is 'reused' if the value is the latest reply for an identical description, 'rules' if
    there was no such reply, and null if the record is unchanged.
    """
    has_requirements = is_filled("core_requirements")
    has_description = is_filled("full_description")
    keyed = saved_jobs.withColumn("text_id", digest("full_description"))
    descriptions = (
        keyed.where(has_description)
        .groupBy("text_id")
        .agg(
            F.max(when(has_requirements, struct(*RECORD_ORDER, "core_requirements")))[
                "core_requirements"
            ].alias("reply"),
            first(
                when(~has_requirements, col("full_description")), ignorenulls=True
            ).alias("full_description"),
        )
    )
    to_backfill = materialize(descriptions.where(has_description))
    without_reply = to_backfill.where(col("reply").isNull())
    fill_values = to_backfill.join(
        rules.extract_terms(without_reply, headings, lexicon, ["text_id"]),
        "text_id",
        "left",
    )

    needs_backfill = has_description & ~has_requirements
    origin = when(col("reply").isNotNull(), "reused").otherwise("rules")
    requirements = when(needs_backfill, coalesce("reply", "line", lit(""))).otherwise(
        col("core_requirements")
    )
    records = adaptive_skew_join(
        deduplicate_records(keyed),
        fill_values.select("text_id", "reply", "line"),
        ["text_id"],
        "left",
    )
    backfilled = records.withColumns(
        {"core_requirements": requirements, "origin": when(needs_backfill, origin)}
    )
    return backfilled.select(*saved_jobs.columns, "origin")
