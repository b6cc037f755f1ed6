"""Predict a job's classification from its title and description."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, concat, count, lit

from jobledger.functions.text import is_filled
from jobledger.models import common
from jobledger.operators.records import latest_records
from jobledger.sources.inputs import read_input
from jobledger.sources.scratch import resolve_output_folder
from jobledger.sources.tables import publish

# Titles are short but carry the most signal, so each title word is upweighted by emitting several features.
_TITLE_WEIGHT = 4


def _with_terms(jobs: DataFrame) -> DataFrame:
    title_features = (
        common.word_features(f"title{i}", "title") for i in range(_TITLE_WEIGHT)
    )
    return jobs.withColumn(
        "terms",
        concat(*title_features, common.word_features("text", "full_description")),
    )


def train_classifier(jobs: DataFrame) -> PipelineModel:
    """Fit a naive Bayes model, which trains in a single pass, to predict `classification`."""
    indexer = StringIndexer(inputCol="classification", outputCol="label").fit(jobs)
    hashing_tf = common.build_hashing_tf()
    naive_bayes = NaiveBayes(modelType="complement").fit(
        hashing_tf.transform(indexer.transform(_with_terms(jobs)))
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return PipelineModel([hashing_tf, naive_bayes, label_converter])


def classify(model: PipelineModel, jobs: DataFrame) -> DataFrame:
    """Add a `predicted` column. `jobs` must have `title` and `full_description` columns."""
    return model.transform(_with_terms(jobs)).select(*jobs.columns, "predicted")


def predict_classification(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Train a text classifier and predict each job's classification, to impute those missing from the detail page.

    Writes the model to `classification_model` and its test set accuracy to `classification_scores`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    latest = latest_records(
        read_input(spark, data_dir, "saved_jobs"),
        "title",
        "full_description",
        "classification",
    )
    jobs = common.with_split(
        latest, is_filled("classification"), common.CHRONOLOGICAL_ORDER
    )
    train_df = common.filter_split(jobs, common.TRAIN)
    if train_df.isEmpty():
        scored = jobs.withColumn("predicted", lit(None).cast("string"))
    else:
        common.save_model(
            spark, train_classifier(train_df), f"{out_dir}/classification_model"
        )
        scored = classify(
            common.load_model(spark, f"{out_dir}/classification_model"), jobs
        )

    correct = (col("predicted") == col("classification")).cast("int")
    metrics = common.filter_split(scored, common.TEST).agg(
        count("*").alias("jobs"), avg(correct).alias("accuracy")
    )
    publish(metrics, f"{out_dir}/classification_scores")
    return scored.select("job_id", "split", "classification", "predicted")
