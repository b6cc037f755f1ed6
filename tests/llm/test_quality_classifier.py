"""Tests for the additive model and the quality classifier built on it, evaluated by held-out accuracy."""

import base64
import re

import numpy as np
import pyarrow as pa
import pytest

from jobledger.llm.additive_model import BoostingConfig, fit_additive_model
from jobledger.llm.counterexamples import CORRUPTIONS, corrupt_text
from jobledger.llm.quality_classifier import (
    fit_quality_model,
    model_from_rows,
    model_to_rows,
    quality_score,
)
from jobledger.llm.text_features import FEATURES, text_features
from jobledger.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    make_dirty_documents,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_pairwise_terms_learn_interactions_that_main_effects_cannot():
    features = np.random.default_rng(15).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0.3) ^ (features[:, 3] > 0)).astype(int)

    def accuracy(model):
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    pairwise_model = fit_additive_model(
        features[:3000], labels[:3000], BoostingConfig(pairs=1, pair_cycles=60)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(pairwise_model) > 0.9
    assert (
        accuracy(
            fit_additive_model(features[:3000], labels[:3000], BoostingConfig(pairs=0))
        )
        < 0.7
    )


def test_features_cover_full_text_and_are_independent_of_batching():
    texts = [
        *EDGE_CASE_TEXTS,
        "Ab ab ab ab\nAb ab ab ab\n#1!",
        "plain " * 100_000 + "#" * 600_000,
    ]
    batch_features = text_features(pa.array(texts))
    assert np.array_equal(
        batch_features,
        np.vstack([text_features(pa.array([text], pa.string())) for text in texts]),
    )
    assert (
        not batch_features[0].any()
        and batch_features[-1][FEATURES.index("symbol_share")] == 0.5
    )
    actual = dict(zip(FEATURES, batch_features[-2]))
    expected = {
        "words": 9,
        "top_word_share": 6 / 9,
        "distinct_trigram_share": 5 / 7,
        "distinct_line_share": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_character_ngram_features_match_brute_force():
    def index_of_coincidence(codes, width):
        ngrams = [
            codes[start : start + width] for start in range(len(codes) - width + 1)
        ]
        return np.mean(
            [ngram == other for i, ngram in enumerate(ngrams) for other in ngrams[:i]]
        )

    text = TextGenerator(20).prose(80)
    unigram, bigram, trigram = (
        index_of_coincidence([byte % 32 for byte in text.encode()], width)
        for width in (1, 2, 3)
    )
    assert text_features(pa.array([text]))[0, -3:] == pytest.approx(
        [unigram, bigram / unigram**2, trigram / unigram**3]
    )


@pytest.mark.parametrize("spoiling", CORRUPTIONS)
def test_corruption_changes_latin_and_cyrillic_text_deterministically(spoiling):
    for text in (
        TextGenerator(21).prose(80).encode(),
        "слово и ещё одно ".encode() * 20,
    ):
        assert (
            text.decode()
            != corrupt_text(text, spoiling).decode()
            == corrupt_text(text, spoiling).decode()
        )


def test_rejects_non_text_without_labeled_examples_of_it(spark):
    generator = TextGenerator(22)
    texts = {
        doc_id: (generator.prose if doc_id % 4 else generator.junk)(5 + doc_id % 200)
        for doc_id in range(600)
    }
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in texts], LABEL_SCHEMA
    )
    model = fit_quality_model(documents(spark, texts), labels_df)
    # Synthetic, deliberately corrupted texts.
    consonants = re.sub(
        "[a-z]",
        lambda _: generator.random.choice("bcdfghjklmnpqrstvwxz"),
        generator.prose(150),
    )
    invalid_texts = [
        None,
        "",
        " \n",
        "x" * 5000,
        consonants,
        base64.encodebytes(generator.random.randbytes(900)).decode(),
    ]
    held_out_df = documents(
        spark,
        dict(
            enumerate(
                [
                    *invalid_texts,
                    *(generator.prose(count) for count in (8, 20, 60, 150, 2000)),
                ]
            )
        ),
    )
    predictions = collect_by_doc_id(
        held_out_df.withColumn("accepted", quality_score(model) >= 0.3), "accepted"
    )
    assert predictions == {
        doc_id: (doc_id >= len(invalid_texts),) for doc_id in predictions
    }


def test_reloaded_model_classifies_held_out_documents(spark):
    generator = TextGenerator(16)
    is_high_quality = {doc_id: doc_id % 4 > 0 for doc_id in range(400)}
    texts = {
        doc_id: (generator.prose if label else generator.junk)(30 + doc_id % 90)
        for doc_id, label in is_high_quality.items()
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 1000))
    labels = [(doc_id, int(is_high_quality[doc_id])) for doc_id in range(300)]
    labels += [(1, 1), (2, None), (None, 0), (5000, 0), (3, 7)]
    model = fit_quality_model(
        make_dirty_documents(spark, texts),
        spark.createDataFrame(labels, LABEL_SCHEMA),
        max_rows=200,
    )
    reloaded_model = model_from_rows(
        materialize(spark.createDataFrame(model_to_rows(model))).toArrow()
    )
    scored_df = documents(spark, texts).withColumns(
        {"score": quality_score(model), "again": quality_score(reloaded_model)}
    )
    scores = collect_by_doc_id(scored_df, "score", "again")
    assert all(
        0 <= score == reloaded_score <= 1 for score, reloaded_score in scores.values()
    )
    assert all(
        (scores[doc_id][0] >= 0.3) == is_high_quality[doc_id]
        for doc_id in range(300, 400)
    )


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(
        documents(spark, {}), spark.createDataFrame([], LABEL_SCHEMA)
    )
    scored_df = documents(spark, {1: "text", 2: None}).withColumn(
        "score", quality_score(model)
    )
    assert collect_by_doc_id(scored_df, "score") == {1: (0.5,), 2: (0.5,)}
