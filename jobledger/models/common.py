"""Shared helpers for train/test splits, text feature hashing and model persistence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    transform,
    when,
)

from jobledger.functions.columns import to_column
from jobledger.functions.text import null_to_blank
from jobledger.operators.ordering import OrderedGroups
from jobledger.operators.rules import tokens
from jobledger.sources.scratch import materialize
from jobledger.sources.tables import VersionedFolder

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
CHRONOLOGICAL_ORDER = ("last_seen", "job_id")

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASHED_FEATURES = 1 << 15

_TEST_SPLIT_DIVISOR = 5


def with_split(
    df: DataFrame,
    is_labelled: Column,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add `split`, holding out the last 20% of each group's labelled rows because models are applied to later data."""
    groups = OrderedGroups.of(
        df.withColumn("_labelled", is_labelled), [*group_by, "_labelled"], order_by
    )
    numbered = groups.scan(totals={"_number": lit(1)}, overall={"_size": lit(1)}).rows
    is_test = col("_size") - col("_number") < floor(col("_size") / _TEST_SPLIT_DIVISOR)
    split = when(~col("_labelled"), UNLABELLED).when(is_test, TEST).otherwise(TRAIN)
    return materialize(numbered.select(*df.columns, split.alias("split")))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.where(col("split") == split)


def word_features(prefix: str, text: Column | str) -> Column:
    """Build an array with one `prefix:word` feature per word in `text`."""
    return transform(
        tokens(null_to_blank(text)), lambda word: concat(lit(f"{prefix}:"), word)
    )


def value_features(**values: Column | str) -> Column:
    """Build an array of categorical `name=value` features. Null is treated as its own category."""
    return array(
        *(
            concat_ws("=", lit(name), to_column(value).cast("string"))
            for name, value in values.items()
        )
    )


def build_hashing_tf() -> HashingTF:
    """Build the pipeline stage that hashes the feature names in `terms` into a `features` vector."""
    return HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model as the latest version under `path`."""
    VersionedFolder(spark, path).commit(model.save)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest committed model under `path`."""
    return PipelineModel.load(VersionedFolder(spark, path).latest())
