"""Predict how likely an owner is to apply to a tracked job, trained on all owners' `applied` flags."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    concat,
    count_if,
    floor,
    lit,
    sequence,
    size,
    transform,
    try_divide,
    when,
)

from jobledger.functions.columns import once
from jobledger.functions.text import is_filled
from jobledger.models import common
from jobledger.operators.ordering import OrderedGroups
from jobledger.operators.owner_reports import get_tracked_jobs, with_owner_skills
from jobledger.operators.records import with_skills
from jobledger.operators.skew import adaptive_skew_join
from jobledger.sources.inputs import read_inputs
from jobledger.sources.scratch import materialize, resolve_output_folder
from jobledger.sources.tables import VersionedFolder, publish

JOB = ["sheet_id", "url"]

_MODEL = "priority_model"
_FIT_STEPS = 10
# Digits beyond this are nondeterministic: they depend on the partition aggregation order during training.
_SCORE_DIGITS = 6


def _with_feature_terms(jobs: DataFrame) -> DataFrame:
    """Add the feature `terms`. `fit` is encoded as cumulative thresholds, so similar values share features."""
    fit_thresholds = sequence(lit(0), floor(coalesce("fit", lit(0)) * _FIT_STEPS))
    fit_terms = transform(
        fit_thresholds, lambda threshold: concat(lit("fit>="), threshold.cast("string"))
    )
    value_terms = common.value_features(
        city="city", shows_salary=is_filled("salary"), met="met"
    )
    return jobs.withColumn(
        "terms", concat(fit_terms, value_terms, common.word_features("role", "role"))
    )


def train_priority_model(jobs: DataFrame) -> PipelineModel:
    """Fit a logistic regression to predict `applied`. Owner-entered cells are not used as features."""
    classifier = LogisticRegression(
        family="binomial", regParam=0.003, standardization=False, maxIter=20
    )
    labelled = _with_feature_terms(jobs).withColumn(
        "label", col("applied").cast("double")
    )
    return Pipeline(stages=[common.build_hashing_tf(), classifier]).fit(labelled)


def score_priority(model: PipelineModel | None, jobs: DataFrame) -> DataFrame:
    """Add a `score` in [0, 1] to tracker rows with `met` and `fit`. The score is 0 if `model` is None."""
    if model is None:
        return jobs.withColumn("score", lit(0.0))
    score = F.round(vector_to_array("probability")[1], _SCORE_DIGITS)
    return model.transform(_with_feature_terms(jobs)).select(
        *jobs.columns, score.alias("score")
    )


def area_under_roc(scored: DataFrame) -> DataFrame:
    """Return one row with the job count and ROC AUC. Ties count as half; AUC is null if either class is absent."""
    positives = col("ticked")
    negatives = col("passed")
    counts_by_score = scored.groupBy("score").agg(
        count_if("applied").alias("ticked"), count_if(~col("applied")).alias("passed")
    )
    ranked = (
        OrderedGroups.of(counts_by_score, [], ["score"])
        .scan(totals={"passed_so_far": negatives})
        .rows
    )
    u_statistic = F.sum(positives * (col("passed_so_far") - negatives / 2))
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return ranked.agg(
        F.sum(positives + negatives).alias("jobs"),
        try_divide(u_statistic, num_pairs).alias("area_under_roc"),
    )


def labelled_jobs(tracker: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return each sheet's jobs with model inputs, the `applied` label and a `split` that holds out the newest."""
    # Materialize because the split scans its input twice and matching requirements is expensive.
    jobs = materialize(_prepare_jobs(tracker, sheets))
    return common.with_split(jobs, lit(True), ["row_no"], ["sheet_id"])


def load_or_train_model(
    tracker: DataFrame,
    sheets: DataFrame,
    out_dir: str,
    labelled: DataFrame | None = None,
) -> PipelineModel | None:
    """Load the model from `out_dir`, or train one on `tracker`. Return None if there is no model and no jobs.

    Pass the tracker's `labelled_jobs` as `labelled` to avoid recomputing them.
    """
    if VersionedFolder(tracker.sparkSession, f"{out_dir}/{_MODEL}").exists():
        return common.load_model(tracker.sparkSession, f"{out_dir}/{_MODEL}")
    return _train_and_reload(
        labelled_jobs(tracker, sheets) if labelled is None else labelled, out_dir
    )


def rank_jobs(
    model: PipelineModel | None, tracker: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Return each sheet's jobs with their `score` and priority `level`.

    The level is 'High' if under 20% of the sheet's jobs score higher, 'Medium' if under 50% do, else 'Low'.
    """
    scores = materialize(
        score_priority(model, _prepare_jobs(tracker, sheets)).select(*JOB, "score")
    )
    score_counts = OrderedGroups.of(
        scores.groupBy("sheet_id", "score").count(), ["sheet_id"], ["score"]
    )
    cumulative = score_counts.scan(
        totals={"no_higher": col("count")}, overall={"jobs": col("count")}
    ).rows
    total = col("jobs")
    num_higher = col("jobs") - col("no_higher")
    level = (
        when(5 * num_higher < total, "High")
        .when(2 * num_higher < total, "Medium")
        .otherwise("Low")
        .alias("level")
    )
    return materialize(
        adaptive_skew_join(
            scores, cumulative.select("sheet_id", "score", level), ["sheet_id", "score"]
        )
    )


def _prepare_jobs(tracker: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return tracked jobs with `met` and `fit` as in `requirements_gap`, without listing the missing skills."""
    jobs = with_owner_skills(
        get_tracked_jobs(
            tracker, "role", "city", "salary", "core_requirements", pick=F.min
        ),
        sheets,
    )
    with_met = with_skills(jobs).withColumn(
        "met", once(size(array_intersect("skills", "owned")))
    )
    return with_met.withColumn("fit", try_divide("met", size("skills"))).drop(
        "core_requirements", "skills", "owned"
    )


def _train_and_reload(jobs: DataFrame, out_dir: str) -> PipelineModel | None:
    if jobs.isEmpty():
        return None
    spark = jobs.sparkSession
    path = f"{out_dir}/{_MODEL}"
    common.save_model(
        spark, train_priority_model(common.filter_split(jobs, common.TRAIN)), path
    )
    return common.load_model(spark, path)


def predict_apply(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Score every tracked job by how likely its owner is to apply, for the Priority cell.

    Saves the model to `priority_model` and writes its ROC AUC on each sheet's newest jobs to
    `priority_scores`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    jobs = labelled_jobs(*read_inputs(spark, data_dir, "tracker", "sheets"))
    scored = score_priority(_train_and_reload(jobs, out_dir), jobs)
    publish(
        area_under_roc(common.filter_split(scored, common.TEST)),
        f"{out_dir}/priority_scores",
    )
    return scored.select("sheet_id", "url", "split", "applied", "score")
