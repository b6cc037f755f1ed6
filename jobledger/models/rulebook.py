"""Learn the headings and terms missing from the rule-based extractor, using stored model responses.

Extraction stays rule-based: the output is two short, human-readable lists, and applying them needs neither
a model nor Python workers.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    size,
    transform,
    try_divide,
    when,
)

from jobledger.functions.items import parse_list_items
from jobledger.functions.text import blank_to_null, is_filled
from jobledger.models.common import (
    CHRONOLOGICAL_ORDER,
    TEST,
    TRAIN,
    filter_split,
    with_split,
)
from jobledger.models.headings import MIN_COMPANIES, MIN_SKILL_SHARE, propose_headings
from jobledger.operators.records import latest_records, with_skills
from jobledger.operators.rules import extract_terms, tokens
from jobledger.operators.skew import lookup_join, most_frequent
from jobledger.sources.inputs import read_input, read_inputs
from jobledger.sources.scratch import materialize, resolve_output_folder
from jobledger.sources.tables import Table, publish

HEADING, TERM = "heading", "term"
LISTED, EXTENDED = "listed", "extended"

# Model responses do not include an item's kind, but the prompt excludes soft skills.
_LEARNED_KIND = "skill"
_LEARNED_RULES_SCHEMA = (
    "unit string, text string, kind string, jobs bigint, companies bigint, share double"
)


class Rulebook(NamedTuple):
    """The headings and lexicon used for rule-based requirement extraction."""

    headings: DataFrame
    lexicon: DataFrame

    def extended(self, additions: DataFrame) -> Rulebook:
        """Return a rulebook with `additions` (`unit`, `text`, `kind`) appended. Existing entries keep their kind."""
        headings, terms = (
            additions.where(col("unit") == unit).select(col("text").alias(unit), "kind")
            for unit in (HEADING, TERM)
        )
        return Rulebook(
            self.headings.unionByName(
                headings.join(self.headings, "heading", "left_anti")
            ),
            self.lexicon.unionByName(_exclude_known_terms(terms, self.lexicon)),
        )


def _exclude_known_terms(terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Drop rows whose `term` has the same tokens as a lexicon entry."""
    return terms.join(
        lexicon.select(tokens("term").alias("listed")),
        tokens("term") == col("listed"),
        "left_anti",
    )


def _learned_rules_table(spark: SparkSession, out_dir: str) -> Table:
    return Table(spark, f"{out_dir}/learned_rules", _LEARNED_RULES_SCHEMA)


def load_adopted_rules(spark: SparkSession, out_dir: str) -> DataFrame:
    """Load the additions last adopted by `learn_rules` in `out_dir`, or an empty DataFrame if there are none."""
    return _learned_rules_table(spark, out_dir).read()


def _find_candidate_terms(
    jobs: DataFrame, lexicon: DataFrame, min_jobs: int
) -> DataFrame:
    """Return out-of-lexicon terms found in at least `min_jobs` responses, each in its most frequent spelling."""
    spellings = (
        jobs.select(explode(parse_list_items("core_requirements")).alias("term"))
        .groupBy("term")
        .count()
    )
    by_phrase = spellings.withColumn("phrase", tokens("term")).groupBy("phrase")
    term_counts = by_phrase.agg(
        most_frequent("term", "count").alias("term"), F.sum("count").alias("jobs")
    )
    frequent_terms = term_counts.where(col("jobs") >= min_jobs).select(
        "term", lit(_LEARNED_KIND).alias("kind")
    )
    return _exclude_known_terms(frequent_terms, lexicon)


def propose_terms(
    jobs: DataFrame, rulebook: Rulebook, min_companies: int, min_precision: float
) -> DataFrame:
    """Propose lexicon terms by running the rules with frequent out-of-lexicon terms from model responses.

    A term's `precision` is the fraction of jobs matched by the rules in which the model also extracted it.
    `jobs` counts these true positives, which must span at least `min_companies` companies. This excludes
    hallucinated terms, which appear in no description, and common words that the model only occasionally extracts.
    """
    candidates = materialize(
        _find_candidate_terms(jobs, rulebook.lexicon, min_companies)
    )
    extracted = extract_terms(
        jobs, rulebook.headings, rulebook.lexicon.unionByName(candidates), ["job_id"]
    )
    mentions = extracted.join(
        jobs.select("job_id", "company", "skills"), "job_id"
    ).withColumn("term", explode("terms"))
    labelled = mentions.select(
        "term", "company", array_contains("skills", lower("term")).alias("is_named")
    )
    term_stats = (
        lookup_join(labelled, candidates, ["term"])
        .groupBy("term", "kind")
        .agg(
            count_if("is_named").alias("jobs"),
            count_distinct(when(col("is_named"), blank_to_null("company"))).alias(
                "companies"
            ),
            avg(col("is_named").cast("int")).alias("precision"),
        )
    )
    return term_stats.where(
        (col("companies") >= min_companies) & (col("precision") >= min_precision)
    )


def propose_rules(
    jobs: DataFrame, rulebook: Rulebook, min_companies: int, min_precision: float
) -> DataFrame:
    """Propose additions for `Rulebook.extended`, with metrics. Terms are also matched under the new headings."""

    def to_additions(proposals: DataFrame, unit: str, share_col: str) -> DataFrame:
        rule_cols = lit(unit).alias("unit"), col(unit).alias("text")
        return materialize(
            proposals.select(
                *rule_cols, "kind", "jobs", "companies", col(share_col).alias("share")
            )
        )

    proposed_headings = propose_headings(
        jobs, rulebook.headings, min_companies, MIN_SKILL_SHARE
    )
    heading_additions = to_additions(proposed_headings, HEADING, "skill_share")
    proposed_terms = propose_terms(
        jobs, rulebook.extended(heading_additions), min_companies, min_precision
    )
    return heading_additions.union(to_additions(proposed_terms, TERM, "precision"))


def agreement(jobs: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Evaluate the rules against the model's `skills`. Returns one row: `jobs`, `precision`, `recall` and `f1`."""
    extracted = jobs.select("job_id", "skills").join(
        extract_terms(jobs, *rulebook, ["job_id"]), "job_id", "left"
    )
    terms = transform(coalesce("terms", array()), lambda term: lower(term))
    skills = col("skills")
    true_positives, predicted, actual = (
        F.sum(size(items)) for items in (array_intersect(terms, skills), terms, skills)
    )
    return extracted.agg(
        count("*").alias("jobs"),
        try_divide(true_positives, predicted).alias("precision"),
        try_divide(true_positives, actual).alias("recall"),
        try_divide(2 * true_positives, predicted + actual).alias("f1"),
    )


def learn_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    min_companies: int = MIN_COMPANIES,
    min_precision: float = 0.5,
) -> DataFrame:
    """Learn missing headings and terms from model responses, and adopt them if they improve F1.

    Trains on the oldest 80% of the jobs with a description and a response. The additions are `adopted`,
    overwriting `learned_rules`, only if they improve F1 against the model on the newest 20%.
    The comparison is written to `rule_scores`. The main job uses the additions with the 'extended' extractor.
    """
    out_dir, baseline = resolve_output_folder(spark, out_dir), Rulebook(
        *read_inputs(spark, data_dir, "headings", "lexicon")
    )
    saved_jobs = read_input(spark, data_dir, "saved_jobs")
    latest = with_skills(
        latest_records(saved_jobs, "core_requirements", "company", "full_description")
    )
    jobs = with_split(
        latest,
        is_filled("full_description") & (size("skills") > 0),
        CHRONOLOGICAL_ORDER,
    )
    additions = propose_rules(
        filter_split(jobs, TRAIN), baseline, min_companies, min_precision
    )

    before, after = (
        agreement(filter_split(jobs, TEST), rulebook).select(
            lit(name).alias("rules"), "*"
        )
        for name, rulebook in (
            (LISTED, baseline),
            (EXTENDED, baseline.extended(additions)),
        )
    )
    f1 = {
        row.rules: row.f1 or 0
        for row in publish(before.union(after), f"{out_dir}/rule_scores").collect()
    }
    if adopted := f1[EXTENDED] > f1[LISTED]:
        _learned_rules_table(spark, out_dir).replace(additions)
    return additions.withColumn("adopted", lit(adopted))
