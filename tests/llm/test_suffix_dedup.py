"""Tests for suffix-array deduplication against a brute-force count of every byte window."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobledger.llm.suffix_dedup import remove_repeated_bytes
from jobledger.llm.suffix_sort import ByteStrings, multikey_quicksort
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    find_contiguous_ranges,
    make_dirty_documents,
    assign_doc_ids,
)


def brute_force(texts, length):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    windows = {
        doc_id: [data[i : i + length] for i in range(len(data) - length + 1)]
        for doc_id, data in encoded.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    expected = {}
    for doc_id, data in encoded.items():
        starts = {i for i, window in enumerate(windows[doc_id]) if counts[window] > 1}
        removed = {
            i
            for start, end in find_contiguous_ranges(starts)
            for i in range(start, end + length - 1)
        }
        expected[doc_id] = (
            len(data),
            find_contiguous_ranges(removed),
            bytes(b for i, b in enumerate(data) if i not in removed),
        )
    return expected


@given(st.lists(st.text("\x00ab", max_size=20).map(str.encode)))
def test_multikey_quicksort_matches_builtin_sort(strings):
    assert [
        strings[i] for i in multikey_quicksort(ByteStrings(strings).tokens)
    ] == sorted(strings)


def test_matches_brute_force_with_dirty_rows_long_text_and_threshold_length_repeats(
    spark,
):
    generator = TextGenerator(1)
    at_threshold, below_threshold = (
        "".join(generator.random.choices("abcdefgh", k=length)) for length in (200, 199)
    )
    long_text = generator.prose(60_000)
    boundary_texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        at_threshold[:100],
        at_threshold[100:],
    ]
    texts = assign_doc_ids(
        [
            *generator.repetitive_corpus(),
            *boundary_texts,
            long_text,
            long_text[100_000:280_000],
        ]
    )
    result_df = remove_repeated_bytes(
        make_dirty_documents(spark, texts), bucket_size=150
    )
    assert collect_by_doc_id(result_df, "n_bytes", "spans", "kept") == brute_force(
        texts, 200
    )


def test_handles_shared_prefixes_spanning_many_buckets(spark):
    rng = random.Random(2)
    noise = ["".join(rng.choices("ab", k=rng.randint(0, 30))) for _ in range(800)]
    texts = assign_doc_ids(
        f"{left}[the very same twenty-nine b]{right}"
        for left, right in zip(noise[::2], noise[1::2])
    )
    result_df = remove_repeated_bytes(documents(spark, texts), 37, bucket_size=60)
    assert collect_by_doc_id(result_df, "n_bytes", "spans", "kept") == brute_force(
        texts, 37
    )


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_handles_empty_input_and_null_text(spark, texts):
    assert collect_by_doc_id(
        remove_repeated_bytes(documents(spark, texts)), "n_bytes", "spans", "kept"
    ) == brute_force(texts, 200)
