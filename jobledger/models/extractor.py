"""A local requirement extractor trained on the hosted model's stored responses.

The extractor has two parts: a lookup table of skills seen in responses, used to find mentions in a
description, and a classifier that predicts from a mention's context whether a response would include it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    least,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from jobledger.functions.columns import once
from jobledger.functions.items import join_items
from jobledger.functions.text import is_filled
from jobledger.models import common
from jobledger.operators.enrichment import apply_per_description
from jobledger.operators.records import latest_records, with_skills
from jobledger.operators.rules import find_phrases, tokens
from jobledger.operators.skew import most_frequent
from jobledger.sources import files
from jobledger.sources.inputs import read_input
from jobledger.sources.scratch import materialize, resolve_output_folder
from jobledger.sources.tables import VersionedFolder, publish

_MODEL = "requirements_model"
_PHRASES_SCHEMA = "phrase array<string>, skill string"
# Ads with few mentions usually have no requirements section, in which case skills listed under duties count.
_MANY_MENTIONS = 6


def _find_skill_mentions(
    jobs: DataFrame, phrases: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per mention of a known `skill` in a description, with its context features in `terms`."""
    tokenized = jobs.select(
        "job_id", *extra_cols, once(tokens("full_description")).alias("words")
    )

    def word_at(offset: int) -> Column:
        return get("words", col("at") + offset)

    mentions = find_phrases(
        tokenized,
        phrases,
        word_at(-2).alias("second_before"),
        word_at(-1).alias("before"),
    )
    capped_mention_count = least(
        count("*").over(Window.partitionBy("job_id")), lit(_MANY_MENTIONS)
    )
    terms = common.value_features(
        skill="skill",
        before="before",
        two_before=concat_ws(" ", "second_before", "before"),
        before_among=concat_ws(" ", "before", capped_mention_count.cast("string")),
    )
    return mentions.select("job_id", *extra_cols, "skill", terms.alias("terms"))


@dataclass(frozen=True)
class LearnedExtractor:
    """`phrases` maps token sequences to skills. `classifier` is None if the training data had no mentions."""

    phrases: DataFrame
    classifier: PipelineModel | None

    @classmethod
    def train(cls, jobs: DataFrame) -> LearnedExtractor:
        """Train on jobs with `job_id`, `full_description` and the `skills` from the hosted model's response."""
        skill_counts = (
            jobs.select(explode("skills").alias("skill")).groupBy("skill").count()
        )
        by_phrase = skill_counts.groupBy(tokens("skill").alias("phrase"))
        phrases = materialize(
            by_phrase.agg(most_frequent("skill", "count").alias("skill"))
        )
        label = array_contains("skills", col("skill")).cast("double")
        examples = materialize(
            _find_skill_mentions(jobs, phrases, "skills").select(
                "terms", label.alias("label")
            )
        )
        if examples.isEmpty():
            return cls(phrases, None)
        estimator = LogisticRegression(
            family="binomial", regParam=0.0002, standardization=False, maxIter=20
        )
        return cls(
            phrases,
            Pipeline(stages=[common.build_hashing_tf(), estimator]).fit(examples),
        )

    def save(self, path: str) -> None:
        """Save the phrase table and classifier together as the latest version under `path`."""

        def write(folder: str) -> None:
            self.phrases.write.parquet(f"{folder}/phrases")
            if self.classifier:
                self.classifier.save(f"{folder}/classifier")

        VersionedFolder(self.phrases.sparkSession, path).commit(write)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LearnedExtractor:
        """Load the latest committed extractor under `path`."""
        folder = VersionedFolder(spark, path).latest()
        classifier_path = f"{folder}/classifier"
        classifier = (
            PipelineModel.load(classifier_path)
            if files.exists(spark, classifier_path)
            else None
        )
        return cls(
            spark.read.schema(_PHRASES_SCHEMA).parquet(f"{folder}/phrases"), classifier
        )

    def extract(self, jobs: DataFrame) -> DataFrame:
        """Add `predicted`, a sorted array of requirements. `jobs` needs a unique `job_id` and a `full_description`."""
        empty_array = array().cast("array<string>")
        if self.classifier is None:
            return jobs.withColumn("predicted", empty_array)
        classified = self.classifier.transform(_find_skill_mentions(jobs, self.phrases))
        predicted_skills = collect_set(when(col("prediction") == 1, col("skill")))
        predictions = classified.groupBy("job_id").agg(
            sort_array(predicted_skills).alias("predicted")
        )
        return jobs.join(predictions, "job_id", "left").withColumn(
            "predicted", coalesce("predicted", empty_array)
        )

    def answer(self, jobs: DataFrame) -> DataFrame:
        """Implement `enrichment.Extractor`, processing each distinct description once. `model_error` is always null."""

        def extract_answers(descriptions: DataFrame) -> DataFrame:
            extracted = self.extract(descriptions.withColumn("job_id", col("text_id")))
            return extracted.select("text_id", join_items("predicted").alias("answer"))

        return apply_per_description(
            jobs, "full_description", extract_answers
        ).withColumn("model_error", lit(None).cast("string"))


def load_or_train_extractor(
    spark: SparkSession, data_dir: str, out_dir: str
) -> LearnedExtractor:
    """Load the extractor from `out_dir`, first training it on the tables in `data_dir` if none exists."""
    path = f"{out_dir}/{_MODEL}"
    if not VersionedFolder(spark, path).exists():
        LearnedExtractor.train(
            common.filter_split(_load_labelled_jobs(spark, data_dir), common.TRAIN)
        ).save(path)
    return LearnedExtractor.load(spark, path)


def agreement(jobs: DataFrame) -> DataFrame:
    """Return one row with the micro-averaged precision, recall and F1 score of `predicted` against `skills`."""
    true_positives = F.sum(size(array_intersect("predicted", "skills")))
    num_predicted = F.sum(size("predicted"))
    num_actual = F.sum(size("skills"))
    return jobs.agg(
        count("*").alias("jobs"),
        try_divide(true_positives, num_predicted).alias("precision"),
        try_divide(true_positives, num_actual).alias("recall"),
        try_divide(2 * true_positives, num_predicted + num_actual).alias("f1"),
    )


def _load_labelled_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_records(
        read_input(spark, data_dir, "saved_jobs"),
        "full_description",
        "core_requirements",
    )
    jobs = with_skills(latest.where(is_filled("full_description")))
    return common.with_split(jobs, size("skills") > 0, common.CHRONOLOGICAL_ORDER)


def learn_requirements(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Train a local extractor on stored responses, so new ads need no call to the hosted model.

    Writes the model to `requirements_model` and its test set precision and recall to
    `requirements_scores`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    jobs = _load_labelled_jobs(spark, data_dir)
    LearnedExtractor.train(common.filter_split(jobs, common.TRAIN)).save(
        f"{out_dir}/{_MODEL}"
    )
    extracted = LearnedExtractor.load(spark, f"{out_dir}/{_MODEL}").extract(jobs)
    scored = materialize(extracted.select("job_id", "split", "skills", "predicted"))
    publish(
        agreement(common.filter_split(scored, common.TEST)),
        f"{out_dir}/requirements_scores",
    )
    return scored.drop("skills")
