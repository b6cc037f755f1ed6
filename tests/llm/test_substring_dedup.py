"""Tests for substring deduplication against a brute-force reference that tracks every sliding window."""

import random

import numpy as np
import pytest

from jobledger.llm import substring_dedup
from jobledger.llm.packed_shuffle import ShuffleLayout, pack, unpack
from jobledger.llm.substring_dedup import AnchorConfig, remove_repeated_passages
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    find_contiguous_ranges,
    split_words,
    make_dirty_documents,
    assign_doc_ids,
)

UNCAPPED_OPTIONS = {"max_references": 10**6, "max_chunk_hits": 10**6}


def brute_force(texts, window):
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        expected[doc_id] = (
            len(words),
            find_contiguous_ranges(removed_positions),
            [word for i, word in enumerate(words) if i not in removed_positions],
        )
    return expected


def run_deduplication(docs_df, anchoring):
    results = collect_by_doc_id(
        remove_repeated_passages(docs_df, anchoring), "n_words", "spans", "text"
    )
    return {
        doc_id: (n_words, spans, split_words(text))
        for doc_id, (n_words, spans, text) in results.items()
    }


@pytest.mark.parametrize(
    "settings",
    [{}, UNCAPPED_OPTIONS, {"max_references": 0}],
    ids=["mixed", "extended", "crowded"],
)
def test_all_code_paths_match_brute_force(spark, settings):
    generator = TextGenerator(3)
    long_text = generator.prose(30_000)
    texts = [*generator.repetitive_corpus(), long_text, long_text[50_001:90_000]]
    for offset in range(11):
        for length in (19, 20):
            passage = " ".join(generator.words(length))
            texts += [
                f"{'pre ' * offset}{passage} post",
                f"{'other ' * (offset % 3)}{passage}",
            ]
    texts = assign_doc_ids(texts)
    assert run_deduplication(
        make_dirty_documents(spark, texts), AnchorConfig(**settings)
    ) == brute_force(texts, 20)


def test_handles_odd_window_size_with_small_vocabulary(spark):
    rng = random.Random(4)
    texts = assign_doc_ids(
        " ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(60)
    )
    assert run_deduplication(
        documents(spark, texts), AnchorConfig(window=7)
    ) == brute_force(texts, 7)


def test_verifies_candidate_matches_before_removing_words(spark, monkeypatch):
    passage = TextGenerator(7).prose(60)
    docs_df = documents(
        spark, {**dict.fromkeys(range(10), passage), 10: TextGenerator(8).prose(60)}
    )
    # Simulate a hash collision by injecting a false positive alongside a true match.
    hits_df = spark.createDataFrame(
        [(10, 10, 0, 10), (1, 10, 0, 10)], substring_dedup._HITS_SCHEMA
    )
    monkeypatch.setattr(substring_dedup, "_pair_crowded", lambda *_: hits_df)
    spans = {
        doc_id: spans
        for doc_id, (_, spans, _) in run_deduplication(
            docs_df.coalesce(1), AnchorConfig()
        ).items()
        if spans
    }
    assert spans == {1: [(1, 30)]}


def test_handles_frequent_passage_and_periodic_text_across_many_partitions(
    spark, many_partitions
):
    generator = TextGenerator(9)
    passage = generator.prose(50)
    texts = [
        generator.prose(i % 23) + passage + generator.prose(i % 7) for i in range(600)
    ]
    texts = assign_doc_ids([*texts, "la " * 50_000, "tick tock " * 5_000])
    assert run_deduplication(
        documents(spark, texts).repartition(13), AnchorConfig()
    ) == brute_force(texts, 20)


@pytest.mark.parametrize("counts", [[], [1], [3, 1, 1, 40], [1] * 5000])
def test_pack_unpack_round_trip(counts):
    entry_dtype = np.dtype([("key", "u4"), ("doc", "i8"), ("mark", "u1")])
    entries = np.frombuffer(
        random.Random(1).randbytes(sum(counts) * entry_dtype.itemsize), entry_dtype
    )
    packed = pack(entries, np.array(counts, np.int64))
    assert np.array_equal(unpack(packed, entry_dtype), entries)
    assert np.array_equal(unpack(packed[1:], entry_dtype), entries[sum(counts[:1]) :])


def test_task_count_scales_with_partition_count(spark):
    small, large = (
        ShuffleLayout.of(spark.range(0), num_partitions)
        for num_partitions in (10**5, 10**6)
    )
    assert large.tasks == 10 * small.tasks and large.parts >= 10**6


def test_preserves_whitespace_in_retained_text(spark):
    docs_df = documents(spark, {1: "a b c", 2: " x\ty\na  b\nc z\n", 3: None})
    actual = collect_by_doc_id(
        remove_repeated_passages(docs_df, AnchorConfig(window=3)), "text"
    )
    assert actual == {1: ("a b c",), 2: (" x\ty\nz\n",), 3: (None,)}


def test_handles_empty_input(spark):
    assert run_deduplication(documents(spark, {}), AnchorConfig()) == {}
