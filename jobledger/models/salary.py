"""Predict monthly pay with a model trained on the jobs that list a salary."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    when,
)

from jobledger.models import common
from jobledger.operators.market import QUANTILE_ACCURACY
from jobledger.operators.records import latest_records, with_pay
from jobledger.sources.inputs import read_input
from jobledger.sources.scratch import resolve_output_folder
from jobledger.sources.tables import publish

CURRENCY = "IDR"

_CATEGORICAL_COLUMNS = ("company", "location", "classification", "work_type")
# Prevents overflow in exp().
_MAX_LOG_PAY = 700.0


def _with_feature_terms(jobs: DataFrame) -> DataFrame:
    word_terms = (common.word_features(name, name) for name in ("title", "location"))
    return jobs.withColumn(
        "terms",
        concat(
            *word_terms,
            common.value_features(**{name: name for name in _CATEGORICAL_COLUMNS}),
        ),
    )


def train_salary_model(jobs: DataFrame) -> PipelineModel:
    """Fit a ridge regression on log `pay`, since seniority, field and location have multiplicative effects."""
    ridge = LinearRegression(
        regParam=0.001, standardization=False, solver="l-bfgs", maxIter=25
    )
    return Pipeline(stages=[common.build_hashing_tf(), ridge]).fit(
        _with_feature_terms(jobs).withColumn("label", log("pay"))
    )


def estimate_pay(model: PipelineModel, jobs: DataFrame) -> DataFrame:
    """Add `predicted_pay`, in whole rupiah, to jobs with a title, company, location, classification and work type."""
    log_pay = greatest(least("prediction", lit(_MAX_LOG_PAY)), lit(0.0))
    return model.transform(_with_feature_terms(jobs)).select(
        *jobs.columns, F.round(exp(log_pay)).alias("predicted_pay")
    )


def predict_salary(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate monthly pay in rupiah for every job, mainly to cover those without a usable salary.

    Saves the model to `salary_model` and writes its test-set mean absolute error to `salary_scores`,
    alongside that of a baseline that always predicts the median.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    latest = with_pay(
        latest_records(
            read_input(spark, data_dir, "saved_jobs"),
            "title",
            *_CATEGORICAL_COLUMNS,
            "salary",
        )
    )
    latest = latest.withColumn("pay", when(col("currency") == CURRENCY, col("pay")))
    jobs = common.with_split(latest, col("pay").isNotNull(), common.CHRONOLOGICAL_ORDER)
    train_jobs = common.filter_split(jobs, common.TRAIN)
    median_pay = train_jobs.agg(
        percentile_approx("pay", 0.5, QUANTILE_ACCURACY)
    ).first()[0]
    if median_pay is None:
        scored = jobs.withColumn("predicted_pay", lit(None).cast("double"))
    else:
        common.save_model(
            spark, train_salary_model(train_jobs), f"{out_dir}/salary_model"
        )
        scored = estimate_pay(common.load_model(spark, f"{out_dir}/salary_model"), jobs)

    metrics = common.filter_split(scored, common.TEST).agg(
        count("*").alias("jobs"),
        avg(F.abs(col("pay") - col("predicted_pay"))).alias("mean_absolute_error"),
        avg(F.abs(col("pay") - lit(median_pay))).alias("baseline_error"),
    )
    publish(metrics, f"{out_dir}/salary_scores")
    return scored.select("job_id", "split", "pay", "predicted_pay")
