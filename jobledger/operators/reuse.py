"""Reduce model calls by reusing stored answers for identical or near-duplicate descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from jobledger.functions.text import digest, is_filled
from jobledger.operators.enrichment import Extractor, apply_per_description
from jobledger.operators.near_texts import find_near_duplicates
from jobledger.operators.skew import adaptive_skew_join
from jobledger.sources.schemas import RECORD_ORDER
from jobledger.sources.scratch import materialize, materialize_all

SAME, SIMILAR, ASK = "same", "similar", "ask"
MIN_SIMILARITY = 0.8


def count_listings_per_description(jobs: DataFrame) -> DataFrame:
    """Return each distinct non-blank `full_description` with its `text_id` and `listings` count."""
    grouped = jobs.where(is_filled("full_description")).groupBy(
        digest("full_description").alias("text_id")
    )
    return grouped.agg(
        first("full_description").alias("full_description"),
        count("*").alias("listings"),
    )


def get_stored_answers(saved_jobs: DataFrame) -> DataFrame:
    """Return the latest stored answer for each answered description, with its `text_id` and `text`."""
    answered = saved_jobs.where(
        is_filled("full_description") & is_filled("core_requirements")
    )
    latest = F.max(
        struct(*RECORD_ORDER, "core_requirements", "full_description")
    ).alias("last")
    records = (
        answered.groupBy(digest("full_description").alias("text_id"))
        .agg(latest)
        .select("text_id", "last.*")
    )
    column_mapping = {
        "run_id": "source_run_id",
        "pos": "source_pos",
        "full_description": "text",
    }
    return records.withColumnsRenamed(column_mapping).drop("saved_at")


def reuse_answers(
    descriptions: DataFrame,
    saved_jobs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add an `outcome` to distinct descriptions (`text_id`, `full_description`): 'same', 'similar' or 'ask'.

    Rows marked 'same' or 'similar' include the `source_run_id`, `source_pos`, `similarity` and
    `core_requirements` of the matched answer. Similarity is computed by `find_near_duplicates`.
    """
    descriptions, answers = materialize_all(
        descriptions, get_stored_answers(saved_jobs)
    )
    unmatched = descriptions.join(answers, "text_id", "left_anti").select(
        "text_id", col("full_description").alias("text")
    )
    exact_matches = answers.select(
        "text_id", lit(1.0).alias("similarity"), col("text_id").alias("source_id")
    )
    matched = descriptions.join(
        exact_matches.unionByName(
            find_near_duplicates(unmatched, answers, min_similarity)
        ),
        "text_id",
        "left",
    )
    sources = answers.withColumnRenamed("text_id", "source_id").drop("text")
    outcome = (
        when(isnull("source_id"), ASK)
        .when(col("source_id") == col("text_id"), SAME)
        .otherwise(SIMILAR)
    )
    result_cols = (
        outcome.alias("outcome"),
        "source_run_id",
        "source_pos",
        "similarity",
        "core_requirements",
    )
    return adaptive_skew_join(matched, sources, ["source_id"], "left").select(
        *descriptions.columns, *result_cols
    )


def summarize_saved_calls(outcomes: DataFrame) -> DataFrame:
    """Return one row with counts of `descriptions`, calls saved by each type of reuse, and remaining calls."""
    outcome = col("outcome")
    return outcomes.agg(
        count("*").alias("descriptions"),
        count_if(outcome == SAME).alias("saved_by_equal"),
        count_if(outcome == SIMILAR).alias("saved_by_similar"),
        count_if(outcome == ASK).alias("calls_left"),
    )


def make_cached_extractor(
    saved_jobs: DataFrame, extractor: Extractor, min_similarity: float = MIN_SIMILARITY
) -> Extractor:
    """Build an extractor that reuses answers from `saved_jobs` and passes only cache misses to `extractor`."""

    def lookup_answers(descriptions: DataFrame) -> DataFrame:
        reused = reuse_answers(descriptions, saved_jobs, min_similarity)
        return reused.select("text_id", col("core_requirements").alias("answer"))

    def extract(jobs: DataFrame) -> DataFrame:
        cache_results = materialize(
            apply_per_description(materialize(jobs), "full_description", lookup_answers)
        )
        extracted = extractor(cache_results.where(isnull("answer")).drop("answer"))
        return extracted.unionByName(
            cache_results.where(isnotnull("answer")), allowMissingColumns=True
        )

    return extract
