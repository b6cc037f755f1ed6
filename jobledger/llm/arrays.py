"""Executor-side NumPy helpers for hashing, ranges, spans and vectorized word splitting."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

SPANS_TYPE = "array<struct<start: int, end: int>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed uint64 values with the bijective SplitMix64 mixer."""
    increment, multiplier1, multiplier2 = _SPLITMIX
    mixed = values.astype(np.uint64) + increment
    mixed = (mixed ^ (mixed >> 30)) * multiplier1
    mixed = (mixed ^ (mixed >> 27)) * multiplier2
    return mixed ^ (mixed >> 31)


def hash_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Return deterministic odd multipliers for combining a sequence of hashes with a dot product."""
    return splitmix64(np.arange(count) + (seed << 32)) | 1


def widen_to_fit(values: np.ndarray, max_result: int) -> np.ndarray:
    """Upcast to arbitrary-precision integers if `max_result` would overflow int64."""
    return values if max_result < 2**63 else values.astype(object)


def max_abs(values: np.ndarray) -> int:
    """Return the maximum absolute value."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within the group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always True."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return is_run_start


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes in order of first occurrence."""
    # Arrow's default pool would retain the hash table's memory for the lifetime of the worker.
    return pc.dictionary_encode(
        pa.array(values), memory_pool=pa.system_memory_pool()
    ).indices.to_numpy()


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][has_gap]), np.append(
        ends[:-1][has_gap], ends[-1:]
    )


def remove_spans(data: bytes, starts: Iterable[int], ends: Iterable[int]) -> bytes:
    """Remove the given spans from `data`. Spans must be sorted and disjoint."""
    return b"".join(
        data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
    )


def spans_column(spans: Iterable[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """Build a `SPANS_TYPE` column from each row's start and end offsets."""
    return pa.array(
        [list(zip(starts.tolist(), ends.tolist())) for starts, ends in spans],
        _ARROW_SPANS_TYPE,
    )


def to_numpy_arrays(values: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert a numeric list column to one NumPy array per row. Null lists become empty arrays."""
    flat = pc.list_flatten(values).to_numpy()
    ends = np.cumsum(pc.list_value_length(values).fill_null(0).to_numpy())
    return [flat[start:end] for start, end in pairwise([0, *ends.tolist()])]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes. Nulls become empty byte strings."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return row slices of about `chunk_bytes` each to bound intermediate array sizes. Texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    chunk_starts = np.flatnonzero(
        run_start_mask((np.cumsum(lengths) - lengths) // chunk_bytes)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying `chunk_slices` to their `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"], chunk_bytes)
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


class Words:
    """The words of a batch of texts, stored in flat arrays.

    Text `t` has `counts[t]` words, starting at index `first[t]`. Word `w` is `data[starts[w]:ends[w]]`, and text
    `t` begins at `data[text_starts[t]]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        word_offsets = np.searchsorted(self.starts, self.text_starts)
        self.first = word_offsets[:-1]
        self.counts = np.diff(word_offsets)


class HashedWords(Words):
    """`Words` with a 64-bit hash per word, used to compute n-gram hashes."""

    def __init__(self, texts: Sequence[bytes]):
        super().__init__(texts)
        lengths = self.ends - self.starts
        self.hashes = self._cell_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        group_idx, block_idx = expand_counts((lengths[long_words] - 1) // 8)
        word_idx = long_words[group_idx]
        offset = 8 * (block_idx + 1)
        np.add.at(
            self.hashes,
            word_idx,
            self._cell_hashes(
                self.starts[word_idx] + offset, lengths[word_idx] - offset
            ),
        )

    def _cell_hashes(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash blocks of up to eight bytes, mixing in each block's distance from the end of its word."""
        remaining = remaining.astype(np.uint64)
        blocks = sliding_uint64_view(self.data)[starts] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        return splitmix64(blocks + remaining * _SPLITMIX[0])

    def rolling(self, width: int) -> np.ndarray:
        """Hash the window of `width` words starting at each word. Windows may cross text boundaries."""
        padded = np.append(self.hashes, np.zeros(width, np.uint64))
        return splitmix64(sliding_window_view(padded, width) @ hash_multipliers(width))

    def stretch(
        self, text_idx: np.ndarray, start: np.ndarray, width: int, seed: int = 0
    ) -> np.ndarray:
        """Hash `width` words from position `start` in each given text. Out-of-range positions are zero-padded."""
        padded = np.append(self.hashes, np.uint64(0))
        first_word = self.first[text_idx]
        num_words = self.counts[text_idx]
        hashes = np.zeros(len(text_idx), np.uint64)
        for offset, multiplier in enumerate(hash_multipliers(width, seed)):
            pos = start + offset
            hashes += (
                padded[np.where((pos >= 0) & (pos < num_words), first_word + pos, -1)]
                * multiplier
            )
        return splitmix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and text-relative start position of every window of `width` words."""
        return expand_counts(np.maximum(self.counts - width + 1, 0))
