"""Build a suffix array for one bucket of suffixes and use it to find repeated substrings."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from jobledger.llm.arrays import expand_counts


class ByteStrings:
    """Byte strings encoded as rows of 8-byte `tokens` that preserve lexicographic order."""

    def __init__(self, strings: Sequence[bytes]):
        self.lengths = np.array([len(string) for string in strings], np.int64)
        width = 8 * (self.lengths.max(initial=0) // 8 + 1)
        self.bytes = (
            np.array(strings, f"S{width}").view(np.uint8).reshape(len(strings), width)
        )
        # Padding is indistinguishable from zero bytes, so append the length as a tiebreaker.
        self.tokens = np.column_stack(
            [self.bytes.view(">u8"), self.lengths.astype(np.uint64)]
        )

    def common_prefix(self, rows_a: np.ndarray, rows_b: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length in bytes of `rows_a` and `rows_b`, element-wise."""
        mismatches = self.bytes[rows_a] != self.bytes[rows_b]
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1),
            np.minimum(self.lengths[rows_a], self.lengths[rows_b]),
        )


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of `tokens` (Bentley and Sedgewick, 1997).

    Rows in a partition are equal up to its depth. Each iteration splits all active partitions three ways
    on the token at that depth, and only rows equal to the pivot advance to the next token.
    """
    order = np.arange(len(tokens))
    rng = np.random.default_rng(0)
    start, size, depth = np.array([[0], [len(tokens)], [0]])
    while (is_active := (size > 1) & (depth < tokens.shape[1])).any():
        start = start[is_active]
        size = size[is_active]
        depth = depth[is_active]
        partition, offset = expand_counts(size)
        positions = start[partition] + offset
        rows = order[positions]
        token = tokens[rows, depth[partition]]
        pivot = tokens[order[start + rng.integers(size)], depth][partition]
        subpartition = 3 * partition + (token >= pivot) + (token > pivot)
        order[positions] = rows[np.argsort(subpartition, kind="stable")]
        split_sizes = np.bincount(subpartition, minlength=3 * len(size)).reshape(-1, 3)
        start = (start[:, None] + split_sizes.cumsum(axis=1) - split_sizes).ravel()
        size = split_sizes.ravel()
        depth = (depth[:, None] + (0, 1, 0)).ravel()
    return order


class SuffixArray:
    """A suffix array (`order`) and its LCP array (`common`), the bytes each suffix shares with its predecessor."""

    def __init__(self, suffixes: Sequence[bytes]):
        self.suffixes = ByteStrings(suffixes)
        self.order = multikey_quicksort(self.suffixes.tokens)
        self.common = np.append(
            0, self.suffixes.common_prefix(self.order[:-1], self.order[1:])
        )

    def repeats(
        self, left_contexts: Sequence[bytes], lead: int, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return how far repeats of `length` bytes extend to the left and right of each suffix's start.

        `left_contexts` holds the bytes preceding each suffix. Only suffixes that share their first `lead`
        bytes are compared. LCP intervals are traversed top-down. All suffixes in an interval match up to
        its depth, so the best match for each is the one with the longest common left context, which is
        adjacent to it when sorted by reversed left context.
        """
        reversed_contexts = ByteStrings([context[::-1] for context in left_contexts])
        rank = np.argsort(multikey_quicksort(reversed_contexts.tokens))
        left, right = np.zeros((2, len(left_contexts)), np.int32)
        rows = self.order
        lcp = np.where(self.common >= lead, self.common, 0)
        while lcp.any():
            has_match = (lcp > 0) | np.append(lcp[1:] > 0, False)
            rows, lcp = rows[has_match], lcp[has_match]
            is_start = lcp == 0
            interval = np.cumsum(is_start) - 1
            depth = np.minimum.reduceat(
                np.where(is_start, length, lcp), np.flatnonzero(is_start)
            )[interval]
            ranked = rows[np.argsort(interval * len(rank) + rank[rows])]
            pair_ends = np.flatnonzero(~is_start)
            left_lcp = reversed_contexts.common_prefix(
                ranked[pair_ends - 1], ranked[pair_ends]
            )
            is_repeat = left_lcp + depth[pair_ends] >= length
            pair_ends = pair_ends[is_repeat]
            left_lcp = left_lcp[is_repeat]
            for matched in (ranked[pair_ends - 1], ranked[pair_ends]):
                left[matched], right[matched] = (
                    np.maximum(left[matched], left_lcp),
                    depth[pair_ends],
                )
            lcp = np.where(lcp > depth, lcp, 0)
        return left, right

    def boundary_reach(self) -> np.ndarray:
        """Return each suffix's maximum LCP with the first or last suffix, which bounds its LCP outside the bucket."""
        rows = np.arange(len(self.order))
        return np.maximum(
            *(
                self.suffixes.common_prefix(rows, self.order[[boundary]])
                for boundary in (0, -1)
            )
        )
