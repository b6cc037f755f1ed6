"""Tests for base metrics against a pure-Python reference, and for the likelihood ratio on synthetic low-quality text."""

from collections import Counter

from jobledger.llm.quality_rules import QualityRules, apply_quality_rules
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    split_words,
    make_dirty_documents,
    assign_doc_ids,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_applies_only_base_rules_without_trusted_documents(spark):
    generator = TextGenerator(13)
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words,
        unique_words[1:],
        unique_words + ["x"] * 50,
        unique_words + ["x"] * 51,
    ]
    edge_cases = ["a b c a b c", "a a a a", "a b a b", "<a>\n<a>\n<a> \n \n \n#|"]
    edge_cases += [generator.prose(200_000), *map(" ".join, boundary_cases)]
    texts = assign_doc_ids([*generator.repetitive_corpus(), *edge_cases])
    result_df = apply_quality_rules(
        make_dirty_documents(spark, texts), documents(spark, {})
    )
    actual = collect_by_doc_id(result_df, *METRIC_COLUMNS, "log_ratio", "kept")
    expected = {doc_id: brute_force(text) for doc_id, text in texts.items()}
    assert actual == {
        doc_id: (*metrics, 0.0, not metrics[-1]) for doc_id, metrics in expected.items()
    }


def test_rejects_low_quality_text_and_keeps_held_out_prose(spark):
    generator = TextGenerator(14)
    texts = {
        doc_id: generator.junk(200) if doc_id % 8 == 0 else generator.prose(300)
        for doc_id in range(400)
    }
    docs_df = documents(spark, texts).cache()
    actual = collect_by_doc_id(
        apply_quality_rules(docs_df, docs_df.where("doc_id % 8 IN (1, 2, 3)")), "kept"
    )
    assert actual == {doc_id: (doc_id % 8 != 0,) for doc_id in texts}


def test_log_ratio_threshold_is_inclusive(spark):
    docs_df = documents(spark, {1: TextGenerator(1).prose(80)})
    rules = QualityRules(min_log_ratio=0.0)
    assert collect_by_doc_id(
        apply_quality_rules(docs_df, docs_df, rules), "log_ratio", "kept"
    ) == {1: (0.0, True)}


def test_handles_empty_input(spark):
    assert (
        apply_quality_rules(
            documents(spark, {}), documents(spark, {1: "trusted"})
        ).count()
        == 0
    )
