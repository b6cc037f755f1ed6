"""Test sparse products against dense ones, and token alignment against a reference built on the library tokenizers."""

from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pytest

from jobledger.llm import alignment, queries, sparse
from jobledger.llm.alignment import link_scores, pair_counts, token_groups, token_links
from jobledger.llm.paired_tokens import SentencePieceEncoder, paired_tokens
from jobledger.llm.sparse import IncidenceMatrix
from jobledger.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_dirty_documents,
    assign_doc_ids,
)
from tests.llm.tokenized import (
    make_edge_case_texts,
    byte_pairs,
    make_fuzz_texts,
    encode_with_library,
    library_pieces,
    library_tokenizer,
    pieces,
)
from tests.support import values

TOKEN_SCHEMA = "doc_id bigint, a_ids array<int>, b_ids array<int>"
# The token with ID n is n bytes long.
LENGTH_VOCABULARY = Vocabulary([b"x" * length for length in range(4)])


@cache
def aligned_by_hand(text):
    """Return the reference alignment: both tokenizers' IDs, the linked ID pairs in order, and each group's IDs."""
    if not text or "▁" in text:
        return [], [], [], []
    model = library_pieces()
    a_ids = encode_with_library(f" {text}", match_special=False)
    b_ids = model.encode(text)
    a_lengths = [len(library_tokenizer().id_to_token(token)) for token in a_ids]
    b_lengths = [
        model.is_byte(token) or len(model.id_to_piece(token).replace("▁", " ").encode())
        for token in b_ids
    ]
    byte_to_token_maps = (
        [index for index, length in enumerate(lengths) for _ in range(length)]
        for lengths in (a_lengths, b_lengths)
    )
    links = [
        (a_ids[a_index], b_ids[b_index])
        for a_index, b_index in dict.fromkeys(zip(*byte_to_token_maps, strict=True))
    ]
    shared_boundaries = set(accumulate(a_lengths)) & set(accumulate(b_lengths))

    def format_groups(ids, lengths):
        serialized = "".join(
            f"{token}{';' if end in shared_boundaries else ','}"
            for token, end in zip(ids, accumulate(lengths))
        )
        return serialized.split(";")[:-1]

    return (
        a_ids,
        b_ids,
        links,
        list(
            zip(
                format_groups(a_ids, a_lengths),
                format_groups(b_ids, b_lengths),
                strict=True,
            )
        ),
    )


def test_sparse_product_matches_dense_for_any_block_size(monkeypatch):
    def to_sparse(dense):
        return IncidenceMatrix(
            np.append(0, np.cumsum(dense.sum(axis=1))),
            np.nonzero(dense)[1],
            dense.shape[1],
        )

    rng = np.random.default_rng(3)
    for max_terms, density in product([1, 7, 10_000], [0, 0.05, 0.3, 1]):
        monkeypatch.setattr(sparse, "MAX_TERMS", max_terms)
        left, right = (
            (rng.random((num_rows, 17)) < density).astype(int) for num_rows in (23, 11)
        )
        actual = np.zeros((23, 11), int)
        for row, column, value in to_sparse(left).times(to_sparse(right).transposed()):
            assert value.all() and not actual[row, column].any()
            actual[row, column] = value
        assert (actual == left @ right.T).all()


def test_per_word_sentencepiece_encoding_matches_full_text_encoding():
    texts = make_fuzz_texts(3000)
    assert SentencePieceEncoder(pieces())(
        [f" {text}".encode() for text in texts]
    ).to_pylist() == library_pieces().encode(texts)


def test_links_groups_and_pair_counts_match_known_values(spark):
    rows = [(1, [2, 2, 1], [1, 2, 1, 1]), (2, None, []), (3, [3], [3])]
    args = (
        spark.createDataFrame(rows, TOKEN_SCHEMA).selectExpr(
            "*", "0 AS pair", "0 AS count"
        ),
        LENGTH_VOCABULARY,
        LENGTH_VOCABULARY,
    )
    expected_overlaps = [
        (1, 0, 0, 1),
        (1, 0, 1, 1),
        (1, 1, 1, 1),
        (1, 1, 2, 1),
        (1, 2, 3, 1),
        (3, 0, 0, 3),
    ]
    assert (
        values(token_links(*args), "doc_id", "a_at", "b_at", "shared")
        == expected_overlaps
    )
    expected_group_links = [*product([1], [0, 1], [0, 1, 2]), (1, 2, 3), (3, 0, 0)]
    assert (
        values(token_links(*args, by_group=True), "doc_id", "a_at", "b_at")
        == expected_group_links
    )
    expected_groups = [
        (1, 3, 4, 2, 7, "2,2|1,2,1;1|1"),
        (2, 0, 0, 0, 0, ""),
        (3, 1, 1, 1, 1, "3|3"),
    ]
    assert values(token_groups(*args)) == expected_groups
    assert values(pair_counts(*args)) == [
        (1, 1, 1, False),
        (2, 1, 2, True),
        (2, 2, 2, True),
        (3, 3, 1, True),
    ]


def test_tied_pairs_all_rank_best_and_unseen_pairs_score_zero(spark):
    rows_to_count = [(1, [1, 2], [3])]
    rows_to_score = [(1, [1, 2], [3]), (2, [3], [3])]
    counts = pair_counts(
        spark.createDataFrame(rows_to_count, TOKEN_SCHEMA),
        LENGTH_VOCABULARY,
        LENGTH_VOCABULARY,
    )
    scores = link_scores(
        spark.createDataFrame(rows_to_score, TOKEN_SCHEMA),
        counts,
        LENGTH_VOCABULARY,
        LENGTH_VOCABULARY,
    )
    assert values(scores) == [(1, 2, 2, 2), (2, 1, 0, 0)]


@pytest.mark.parametrize(
    "a_ids, message",
    [([1], "same bytes"), ([0, 2], "at least one byte"), ([9], "be known")],
)
def test_unalignable_token_sequences_raise(spark, a_ids, message):
    with pytest.raises(Exception, match=message):
        token_groups(
            spark.createDataFrame([(1, a_ids, [2])], TOKEN_SCHEMA),
            LENGTH_VOCABULARY,
            LENGTH_VOCABULARY,
        ).collect()


def test_paired_tokens_match_both_libraries_on_dirty_input(spark):
    texts = assign_doc_ids(make_edge_case_texts())
    actual = collect_by_doc_id(
        paired_tokens(make_dirty_documents(spark, texts), byte_pairs(), pieces()),
        "a_ids",
        "b_ids",
    )
    assert actual == {
        doc_id: aligned_by_hand(text)[:2] for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("broadcast_pairs", [alignment.MAX_BROADCAST_PAIRS, 40])
def test_alignment_matches_reference_for_any_broadcast_limit(
    spark, tmp_path, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(alignment, "MAX_BROADCAST_PAIRS", broadcast_pairs)
    texts = assign_doc_ids(make_edge_case_texts())
    counts = Counter(
        link for text in texts.values() for link in aligned_by_hand(text)[2]
    )
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    def compute_expected(text):
        a_ids, b_ids, links, groups = aligned_by_hand(text)
        num_best_links = sum(counts[link] == max_counts[link[1]] for link in links)
        total_count = sum(counts[link] for link in links)
        digest = (
            sha256(";".join(map("|".join, groups)).encode()).hexdigest()
            if groups
            else ""
        )
        return (
            len(a_ids),
            len(b_ids),
            len(groups),
            len(links),
            num_best_links,
            total_count,
            digest,
        )

    documents(spark, texts).coalesce(3).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.tokenizer_alignment(spark, str(tmp_path))
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == {
        doc_id: compute_expected(text) for doc_id, text in texts.items()
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, {}).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.tokenizer_alignment(spark, str(tmp_path)).count() == 0
