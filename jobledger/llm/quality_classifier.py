"""A document quality classifier: an additive model that uses only text features.

The model is trained on a bounded sample of the labelled documents, with features computed on the
executors. Scoring takes a single pass over the corpus and needs no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    explode,
    get,
    isnull,
    lit,
    octet_length,
    pmod,
    when,
)

from jobledger.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    Term,
    fit_additive_model,
)
from jobledger.llm.arrays import to_utf8_bytes
from jobledger.llm.corpus import bounded_sample, texts_by_id
from jobledger.llm.counterexamples import CORRUPTIONS, corrupt_text
from jobledger.llm.text_features import FEATURES, MIN_NGRAM_BYTES, text_features
from jobledger.sources.scratch import materialize

MAX_TRAINING_ROWS = 50_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a model to predict `labels` (`doc_id`, `quality`) from the text of at most `max_rows` documents.

    About half of the positive examples are also corrupted with `corrupt_text` and added as negatives.

    Labels other than 0 and 1, and labels of unknown documents, are ignored. Conflicting labels resolve
    to 0. With no labels, as with empty input, every score is 0.5. Rows are deduplicated with
    `deduplicate_by_key`, and the model is independent of row order and partitioning.
    """
    docs = texts_by_id(docs)
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    training_df = _with_counterexamples(
        docs.join(
            broadcast(bounded_sample(matched_labels, "doc_id", max_rows)), "doc_id"
        )
    )

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, corruptions: pa.Array) -> pa.Array:
        examples = [
            corrupt_text(text, method) if method else text
            for text, method in zip(to_utf8_bytes(texts), corruptions.to_pylist())
        ]
        return pa.array(
            list(text_features(pa.array(examples, pa.large_binary()))),
            pa.list_(pa.float64()),
        )

    features_df = training_df.select(
        "doc_id", "quality", extract_features("text", "spoiling").alias("features")
    )
    table = features_df.toArrow().sort_by(
        [("doc_id", "ascending"), ("quality", "ascending")]
    )
    feature_matrix = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, table["quality"].to_numpy(), boosting)


def _with_counterexamples(labelled_docs: DataFrame) -> DataFrame:
    """Add copies of some positive rows with `quality` 0 and a corruption type in `spoiling` (null for originals)."""
    sampled_corruption = get(
        lit(list(CORRUPTIONS)), pmod(F.hash("doc_id"), lit(2 * len(CORRUPTIONS)))
    )
    corruption = when(
        (col("quality") == 1) & (octet_length("text") >= MIN_NGRAM_BYTES),
        sampled_corruption,
    )
    examples = labelled_docs.withColumn(
        "spoiling", explode(array_distinct(array(lit(None), corruption)))
    )
    return examples.withColumn(
        "quality", when(isnull("spoiling"), col("quality")).otherwise(0)
    )


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the probability, from 0 to 1, that a text is high quality.

    Null, empty or blank text scores 0, unless the model has no terms, in which case all texts score the same.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        feature_matrix = text_features(texts)
        should_score = (feature_matrix[:, FEATURES.index("words")] > 0) | (
            not model.terms
        )
        return pa.array(model.probabilities(feature_matrix) * should_score)

    return score(text)


def model_to_rows(model: AdditiveModel) -> pa.Table:
    """Serialize the model for storage or inspection as a table of each term's `features`, bin `edges` and `log_odds`."""
    terms = [Term((), (), np.array(model.intercept)), *model.terms]
    columns = {
        "features": pa.array(
            [[FEATURES[idx] for idx in term.features] for term in terms],
            pa.list_(pa.string()),
        ),
        "edges": pa.array(
            [list(term.edges) for term in terms], pa.list_(pa.list_(pa.float64()))
        ),
        "log_odds": [term.table.ravel() for term in terms],
    }
    return pa.table({"term": range(len(terms)), **columns})


def model_from_rows(rows: pa.Table) -> AdditiveModel:
    """Deserialize a model from the output of `model_to_rows`."""
    intercept_row, *term_rows = rows.sort_by("term").to_pylist()
    terms = [
        Term(
            tuple(map(FEATURES.index, row["features"])),
            tuple(map(np.array, row["edges"])),
            np.reshape(row["log_odds"], [len(edges) + 1 for edges in row["edges"]]),
        )
        for row in term_rows
    ]
    return AdditiveModel(intercept_row["log_odds"][0], terms)
