"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) over the word shingles of texts.

In each tree, a text has a label of `LABEL_DEPTH` one-byte MinHash values. The sorted labels represent the
tree's prefix trie: a node is a contiguous range of labels with a common prefix. Two texts with similarity
`s` share a node at depth `d` in a given tree with probability at least `s**d`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    posexplode,
    shiftright,
    xxhash64,
)

from jobledger.llm import arrays
from jobledger.operators.skew import adaptive_skew_join

LABEL_DEPTH = 8

_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class ForestConfig:
    """A forest of `trees` prefix tries over shingles of `shingle_words` words. A shorter text is one shingle."""

    trees: int = 32
    shingle_words: int = 5

    def recall(self, similarity: float, depth: int) -> float:
        """Return the minimum probability that two texts of this `similarity` share a node at `depth` in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def labels(self, text: Column | str) -> Column:
        """Return the text's label in each tree, with the first MinHash value in the most significant byte."""
        return self._per_text(self._labels, text)

    def shingle_set(self, text: Column | str) -> Column:
        """Return the distinct 64-bit hashes of the text's shingles."""
        return self._per_text(self._shingle_sets, text)

    @staticmethod
    def _per_text(func, text: Column | str) -> Column:
        @arrow_udf("array<bigint>")
        def hash_texts(texts: pa.Array) -> pa.Array:
            chunks = (
                func(arrays.to_utf8_bytes(texts[rows]))
                for rows in arrays.chunk_slices(texts, _CHUNK_BYTES)
            )
            return pa.array(
                [values.view(np.int64) for chunk in chunks for values in chunk],
                pa.list_(pa.int64()),
            )

        return hash_texts(text)

    def _shingles(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all shingle hashes and each text's start offset in it."""
        words = arrays.HashedWords(texts)
        counts = np.maximum(words.counts - self.shingle_words + 1, 1)
        offsets = np.cumsum(counts) - counts
        text_idx, positions = arrays.expand_counts(counts)
        hashes = words.rolling(self.shingle_words)[words.first[text_idx] + positions]
        short_idx = np.flatnonzero(words.counts < self.shingle_words)
        hashes[offsets[short_idx]] = words.stretch(
            short_idx, np.zeros_like(short_idx), self.shingle_words
        )
        return hashes, offsets

    def _shingle_sets(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        hashes, offsets = self._shingles(texts)
        sorted_hashes = map(np.sort, np.split(hashes, offsets[1:]))
        return (shingles[arrays.run_start_mask(shingles)] for shingles in sorted_hashes)

    def _labels(self, texts: Sequence[bytes]) -> np.ndarray:
        hashes, offsets = self._shingles(texts)
        shingles = hashes.astype(np.uint32)
        labels = np.zeros((self.trees, len(texts)), np.uint64)
        permutations = arrays.hash_multipliers(self.trees * LABEL_DEPTH, seed=1).astype(
            np.uint32
        )
        for level in permutations.reshape(LABEL_DEPTH, self.trees):
            minhashes = np.array(
                [
                    np.minimum.reduceat(shingles * permutation, offsets)
                    for permutation in level
                ]
            )
            labels = labels << 8 | arrays.splitmix64(minhashes) >> 56
        return np.ascontiguousarray(labels.T)


def unused_bits(depth: int) -> int:
    """Return the number of bits to right-shift a label by to get its prefix at `depth`."""
    return 8 * (LABEL_DEPTH - depth)


def build_sorted_tries(texts: DataFrame) -> DataFrame:
    """Explode `texts` (`doc_id`, `labels`) into sorted trie leaves (`tree`, `label`, `doc_id`).

    Each leaf also gets a `fork` depth, beyond which it is guaranteed to be the only leaf in its node.
    """
    sort_columns = ("tree", "label", "doc_id")
    leaves = texts.select(posexplode("labels").alias("tree", "label"), "doc_id")
    sorted_leaves = leaves.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return sorted_leaves.mapInArrow(
        _add_fork_depths, "tree int, label bigint, doc_id bigint, fork int"
    )


def _add_fork_depths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        diff_bits = labels[1:] ^ labels[:-1]
        prefix_lengths = sum(
            diff_bits >> unused_bits(depth) == 0 for depth in range(1, LABEL_DEPTH + 1)
        )
        # Adjacent labels outside the batch are unknown, so conservatively assume they are equal.
        fork_depths = np.maximum(
            np.append(LABEL_DEPTH, prefix_lengths),
            np.append(prefix_lengths, LABEL_DEPTH),
        )
        yield batch.append_column("fork", pa.array(fork_depths, pa.int32()))


def shared_nodes(tries: DataFrame, depth: int) -> DataFrame:
    """Return a row per `doc_id` in each multi-text `node` at `depth`, with the node's lowest ID as `least`."""
    node = xxhash64("tree", shiftright("label", unused_bits(depth))).alias("node")
    leaves = tries.where(col("fork") >= depth).select(node, "doc_id")
    nodes = leaves.groupBy("node").agg(
        F.min("doc_id").alias("least"), count("*").alias("texts")
    )
    return adaptive_skew_join(
        leaves, nodes.where(col("texts") > 1).drop("texts"), ["node"]
    )
