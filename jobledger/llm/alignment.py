"""Align two tokenizations of the same texts using sparse incidence matrix products.

A and B are the token-to-byte incidence matrices of the two sides, so A·Bᵀ holds the number of shared
bytes for each pair of overlapping tokens. Token boundaries common to both sides split a text into groups, and
the same product over token-to-group matrices links tokens in the same group. Each task batches many documents
into one block-diagonal matrix.

The functions take a `tokens_df` with one row per `doc_id`, whose `a_ids` and `b_ids` decode to the same bytes,
such as the output of `paired_tokens`. Null arrays are treated as empty. The job fails if the decoded lengths
differ or an id is null, unknown or maps to zero bytes. Other columns are ignored, long texts are multiplied in
row blocks, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    length,
    lit,
    when,
)

from jobledger.llm.sparse import IncidenceMatrix, ProductRows
from jobledger.llm.vocabulary import Vocabulary, list_offsets, list_slices
from jobledger.operators.skew import adaptive_skew_join

MAX_BROADCAST_PAIRS = 1 << 20
_CHUNK_TOKENS = 1 << 15


class _TokenBatch:
    """One side's tokens for a batch of documents. Document `d` has the tokens `ids[first[d]:first[d + 1]]`."""

    def __init__(self, id_lists: pa.Array, token_lengths: np.ndarray):
        self.ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        self.first = list_offsets(id_lists)
        lengths = token_lengths.take(self.ids, mode="clip")
        if ((self.ids < 0) | (self.ids >= len(token_lengths)) | (lengths == 0)).any():
            raise ValueError(
                "Every token must be known and stand for at least one byte"
            )
        self.offsets = np.append(0, np.cumsum(lengths))

    def by_byte(self) -> IncidenceMatrix:
        """Return the token-to-byte incidence matrix."""
        return IncidenceMatrix.of_ranges(self.offsets)


class _AlignedBatch:
    """Both tokenizations of a batch of documents."""

    def __init__(
        self, chunk: pa.RecordBatch, a_lengths: np.ndarray, b_lengths: np.ndarray
    ):
        self.doc_ids = chunk["doc_id"]
        self.a = _TokenBatch(chunk["a_ids"], a_lengths)
        self.b = _TokenBatch(chunk["b_ids"], b_lengths)
        if (self.a.offsets[self.a.first] != self.b.offsets[self.b.first]).any():
            raise ValueError("Both sides of a document must spell the same bytes")

    def groups(self) -> tuple[IncidenceMatrix, IncidenceMatrix]:
        """Return the group-to-token incidence matrix for each side."""
        boundary_counts = np.zeros(self.a.offsets[-1] + 1, np.uint8)
        for side in (self.a, self.b):
            boundary_counts[side.offsets] += 1
        a_bounds, b_bounds = (
            np.flatnonzero(boundary_counts[side.offsets] == 2)
            for side in (self.a, self.b)
        )
        return IncidenceMatrix.of_ranges(a_bounds), IncidenceMatrix.of_ranges(b_bounds)

    def overlap_links(self) -> Iterator[ProductRows]:
        return self.a.by_byte().times(self.b.by_byte().transposed())

    def group_links(self) -> Iterator[ProductRows]:
        a_groups, b_groups = self.groups()
        return a_groups.transposed().times(b_groups)


def _map_aligned(
    tokens_df: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    map_fn: Callable[[_AlignedBatch], Iterator[dict]],
    schema: str,
) -> DataFrame:
    lengths = a.lengths, b.lengths

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in list_slices(batch["a_ids"], _CHUNK_TOKENS):
                yield from map(
                    pa.record_batch, map_fn(_AlignedBatch(batch[row_slice], *lengths))
                )

    id_cols = (col(side).cast("array<int>") for side in ("a_ids", "b_ids"))
    return tokens_df.select(col("doc_id").cast("long"), *id_cols).mapInArrow(
        align, schema
    )


def token_links(
    tokens_df: DataFrame, a: Vocabulary, b: Vocabulary, *, by_group: bool = False
) -> DataFrame:
    """Return one row per link: `doc_id`, zero-based positions `a_at` and `b_at`, `a_id`, `b_id` and `shared`.

    Overlapping tokens are linked, and `shared` is the overlap in bytes. With `by_group`, tokens in the same
    group are linked and `shared` is 1; use `token_groups` to get the resulting row count in advance.
    """

    def build_links(aligned: _AlignedBatch) -> Iterator[dict]:
        for a_idx, b_idx, shared in (
            aligned.group_links() if by_group else aligned.overlap_links()
        ):
            doc_idx = np.searchsorted(aligned.a.first, a_idx, "right") - 1
            yield {
                "doc_id": aligned.doc_ids.take(doc_idx),
                "a_at": a_idx - aligned.a.first[doc_idx],
                "b_at": b_idx - aligned.b.first[doc_idx],
                "a_id": aligned.a.ids[a_idx],
                "b_id": aligned.b.ids[b_idx],
                "shared": shared,
            }

    schema = (
        "doc_id bigint, a_at bigint, b_at bigint, a_id int, b_id int, shared bigint"
    )
    return _map_aligned(tokens_df, a, b, build_links, schema)


def token_groups(tokens_df: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Return `n_a`, `n_b`, `n_groups`, `n_group_links` and `groups` for each `doc_id`.

    `groups` is formatted as 'a1,a2|b1;a3|b2,b3'. A document without tokens gets zero counts and ''.
    """
    id_strings = pa.array(np.arange(max(a.size, b.size))).cast(pa.string())

    def format_groups(side: _TokenBatch, groups: IncidenceMatrix) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(groups.starts, id_strings.take(side.ids)), ","
        )

    def summarize_groups(aligned: _AlignedBatch) -> Iterator[dict]:
        a_groups, b_groups = aligned.groups()
        group_offsets = np.searchsorted(a_groups.starts, aligned.a.first)
        link_offsets = np.append(
            0, np.cumsum(np.diff(a_groups.starts) * np.diff(b_groups.starts))
        )
        formatted = pc.binary_join_element_wise(
            format_groups(aligned.a, a_groups), format_groups(aligned.b, b_groups), "|"
        )
        yield {
            "doc_id": aligned.doc_ids,
            "n_a": np.diff(aligned.a.first),
            "n_b": np.diff(aligned.b.first),
            "n_groups": np.diff(group_offsets),
            "n_group_links": np.diff(link_offsets[group_offsets]),
            "groups": pc.binary_join(
                pa.ListArray.from_arrays(group_offsets, formatted), ";"
            ),
        }

    schema = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_group_links bigint, groups string"
    return _map_aligned(tokens_df, a, b, summarize_groups, schema)


def _linked_pairs(tokens_df: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Return one row per overlap link, with its `doc_id` and both token ids packed into a `pair` key."""
    b_size = b.size

    def encode_pairs(aligned: _AlignedBatch) -> Iterator[dict]:
        for a_idx, b_idx, _ in aligned.overlap_links():
            pair_keys = (
                aligned.a.ids[a_idx].astype(np.int64) * b_size + aligned.b.ids[b_idx]
            )
            pairs_by_doc = pa.ListArray.from_arrays(
                np.searchsorted(a_idx, aligned.a.first), pair_keys
            )
            yield {"doc_id": aligned.doc_ids, "pairs": pairs_by_doc}

    pairs_df = _map_aligned(
        tokens_df, a, b, encode_pairs, "doc_id bigint, pairs array<bigint>"
    )
    return pairs_df.select("doc_id", explode("pairs").alias("pair"))


def pair_counts(tokens_df: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Build the vocabulary mapping: the `count` of overlap links per `a_id` and `b_id` across all documents.

    `is_best` flags the highest count for each `b_id`, including ties. Links are partially aggregated within
    each task, and each `b_id` has at most one row per entry of `a`.
    """
    counts_df = _linked_pairs(tokens_df, a, b).groupBy("pair").count()
    id_cols = expr(f"int(pair DIV {b.size}) AS a_id"), expr(
        f"int(pair % {b.size}) AS b_id"
    )
    return counts_df.select(*id_cols, "count").withColumn(
        "is_best", expr("count = max(count) OVER (PARTITION BY b_id)")
    )


def link_scores(
    tokens_df: DataFrame, counts_df: DataFrame, a: Vocabulary, b: Vocabulary
) -> DataFrame:
    """Score each non-empty document against stored `pair_counts`, returning `n_links`, `n_best` and `count_sum`.

    Up to `MAX_BROADCAST_PAIRS` of the most frequent pairs are broadcast, so nearly all links are matched
    map-side. Only links of rarer pairs are shuffled. Pairs missing from `counts_df` count only toward `n_links`.
    """
    lookup_df = counts_df.select(
        (col("a_id").cast("long") * b.size + col("b_id")).alias("pair"),
        "count",
        "is_best",
    )
    is_frequent = col("count") >= _min_broadcast_count(counts_df)
    links_df = _linked_pairs(tokens_df, a, b).join(
        broadcast(lookup_df.where(is_frequent)), "pair", "left"
    )
    # Give already matched links a sentinel join key that matches no pair. It varies by document to avoid skew.
    join_key = when(isnull("count"), col("pair")).otherwise(
        col("doc_id").bitwiseOR(-(2**63))
    )
    partials_df = links_df.groupBy("doc_id", join_key.alias("pair")).agg(
        count("*").alias("links"),
        count_if("is_best").alias("best"),
        F.sum("count").alias("summed"),
    )
    return (
        adaptive_skew_join(partials_df, lookup_df.where(~is_frequent), ["pair"], "left")
        .groupBy("doc_id")
        .agg(
            F.sum("links").alias("n_links"),
            F.sum(when(col("is_best"), col("links")).otherwise(col("best"))).alias(
                "n_best"
            ),
            F.sum(coalesce("summed", col("links") * col("count"), lit(0))).alias(
                "count_sum"
            ),
        )
    )


def _min_broadcast_count(counts_df: DataFrame) -> int:
    """Return the smallest power-of-two count threshold that selects at most `MAX_BROADCAST_PAIRS` pairs."""
    total_pairs = 0
    for bit_length, num_pairs in sorted(
        counts_df.groupBy(length(F.bin("count"))).agg(count("*")).collect(),
        reverse=True,
    ):
        total_pairs += num_pairs
        if total_pairs > MAX_BROADCAST_PAIRS:
            return 1 << bit_length
    return 1
