"""Substring deduplication: remove word sequences seen earlier in the corpus, using fixed-block anchors.

See Bentley and McIlroy, "Data Compression Using Long Common Strings" (1999). Every document is split into
non-overlapping reference blocks of half a window, so any window contains a whole block. The blocks are indexed
by hash, and every rolling block of every document probes that index. A hit on an earlier block is extended
word by word against that block's document to the maximal exact repeat.

A high-frequency ("crowded") block is a hot key that would pair each of its hits with many references. Its
references are instead indexed by the windows they anchor, and a hit is extended only against an earlier
reference that shares one of those windows. Hashes are used only to select candidates: every removed word
has been compared directly with an earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    greatest,
    isnull,
    lit,
    octet_length,
    struct,
)

from jobledger.llm import arrays
from jobledger.llm.corpus import texts_by_id, total
from jobledger.llm.packed_shuffle import CHUNK_BYTES, ShuffleLayout, shuffle_and_apply
from jobledger.operators.skew import hint_shuffle_join, adaptive_skew_join
from jobledger.sources.scratch import materialize

# A task's arrays use roughly 30 times as much memory as the text in one partition.
_TEXT_BYTES_PER_PART = 1 << 21
_WINDOWS_PER_PART = 1 << 20
# Hits on the same diagonal are extended together, up to this many words at a time.
_MAX_SEGMENT_WORDS = 256

# A word sequence starting at word offset `at` in `doc`. Equal sequences share a `key` and a partition.
_SEQUENCE_FIELDS = [("key", "u4"), ("detail", "u8"), ("doc", "i8"), ("at", "i4")]
_PROBE_DTYPE = np.dtype([*_SEQUENCE_FIELDS, ("crowded", "?")])
_WINDOW_DTYPE = np.dtype(
    [*_SEQUENCE_FIELDS, ("matched", "?"), ("source", "i8"), ("source_at", "i4")]
)

# A hit: the block at word offset `at` in `doc_id` has the same hash as an earlier reference block.
_HITS_SCHEMA = "doc_id bigint, at int, source_id bigint, source_at int"


@dataclass(frozen=True)
class AnchorConfig:
    """Anchoring settings, where `window` is the minimum repeat length in words.

    The other settings affect only candidate selection, never the result. A block is crowded if its references
    have more than `max_references` distinct contexts, or if it has more than `max_chunk_hits` hits in one chunk
    (the few megabytes that a task reads at a time).
    """

    window: int = 20
    max_references: int = 4
    max_chunk_hits: int = 4

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("A window has at least one word")

    @property
    def block(self) -> int:
        """The largest block size for which every window contains a whole block."""
        return (self.window + 1) // 2


def remove_repeated_passages(
    docs: DataFrame, anchoring: AnchorConfig = AnchorConfig()
) -> DataFrame:
    """Remove every word in a window that also occurs in a lower `doc_id` or starts earlier in the same text.

    Windows are matched against the original input and compared word by word, ignoring whitespace differences.
    Returns `doc_id`, `n_words`, the maximal removed `spans` (half-open word offsets) and the remaining `text`
    with its formatting preserved. A null text has no words and stays null. Other columns are dropped,
    rows are deduplicated by `deduplicate_by_key`, and empty input produces an empty DataFrame.
    """
    docs = texts_by_id(docs)
    layout = ShuffleLayout.of(
        docs, total(docs, octet_length("text")) / _TEXT_BYTES_PER_PART
    )
    build_probes = partial(_build_probes, anchoring=anchoring)
    match_probes = partial(_match_probes, anchoring=anchoring)
    hits = materialize(
        shuffle_and_apply(
            docs, build_probes, _PROBE_DTYPE, layout, match_probes, _HITS_SCHEMA
        )
    )
    is_crowded = isnull("source_id")
    paired = hits.where(~is_crowded).union(
        _pair_crowded(docs, hits.where(is_crowded), layout, anchoring)
    )
    segments = _get_source_segments(
        docs, materialize(_merge_hits_into_diagonals(paired, anchoring)), layout
    )
    joined = _join_collected_list(
        docs, segments, "stretches", struct("at", "words"), layout, "left"
    )
    schema = f"doc_id bigint, n_words bigint, spans {arrays.SPANS_TYPE}, text string"
    return joined.mapInArrow(
        partial(_extend_and_remove_matches, window=anchoring.window), schema
    )


def _join_collected_list(
    docs: DataFrame,
    items_df: DataFrame,
    name: str,
    item: Column,
    layout: ShuffleLayout,
    how: str,
) -> DataFrame:
    """Collect `item` into a list per `doc_id` and join it to `docs`, with partitions sized for the text volume."""
    collected = (
        items_df.repartition(layout.tasks, "doc_id")
        .groupBy("doc_id")
        .agg(collect_list(item).alias(name))
    )
    return docs.repartition(layout.tasks, "doc_id").join(
        hint_shuffle_join(collected), "doc_id", how
    )


def _pair_crowded(
    docs: DataFrame,
    crowded_hits: DataFrame,
    layout: ShuffleLayout,
    anchoring: AnchorConfig,
) -> DataFrame:
    """Pair hits on crowded blocks with one earlier reference per shared window."""
    docs_with_hits = _join_collected_list(
        docs, crowded_hits, "places", col("at"), layout, "inner"
    )
    window_layout = ShuffleLayout.of(
        docs, crowded_hits.count() * anchoring.block / _WINDOWS_PER_PART
    )
    build_windows = partial(_build_candidate_windows, anchoring=anchoring)
    find_hits = partial(_find_window_hits, anchoring=anchoring)
    return shuffle_and_apply(
        docs_with_hits,
        build_windows,
        _WINDOW_DTYPE,
        window_layout,
        find_hits,
        _HITS_SCHEMA,
    )


def _merge_hits_into_diagonals(hits: DataFrame, anchoring: AnchorConfig) -> DataFrame:
    """Merge hits by diagonal: `doc_id` may repeat words `start` to `end` of `source_id`, offset by `shift` words."""
    shift = (col("at") - col("source_at")).alias("shift")
    segment_idx = floor(col("source_at") / _MAX_SEGMENT_WORDS).alias("page")
    merged = hits.groupBy("doc_id", "source_id", shift, segment_idx).agg(
        greatest(F.min("source_at") - (anchoring.block - 1), lit(0)).alias("start"),
        (F.max("source_at") + anchoring.window).alias("end"),
    )
    return merged.drop("page")


def _get_source_segments(
    docs: DataFrame, diagonals: DataFrame, layout: ShuffleLayout
) -> DataFrame:
    """Return each diagonal's source `words` and the word offset `at` where they align in `doc_id`."""
    # Deduplicate requests so each segment is extracted once and each list is bounded by its document's length.
    requests = diagonals.select(
        col("source_id").alias("doc_id"), "start", "end"
    ).distinct()
    sources = _join_collected_list(
        docs, requests, "requests", struct("start", "end"), layout, "inner"
    )
    segments = sources.mapInArrow(
        _extract_segments, "source_id bigint, start bigint, end bigint, words binary"
    )
    cast_diagonals = diagonals.withColumns(
        {name: col(name).cast("long") for name in ("start", "end")}
    )
    joined = adaptive_skew_join(
        cast_diagonals, hint_shuffle_join(segments), ["source_id", "start", "end"]
    )
    return joined.select("doc_id", (col("start") + col("shift")).alias("at"), "words")


def _entries(
    chunk: pa.RecordBatch, text: np.ndarray, at: np.ndarray, layout: np.dtype
) -> np.ndarray:
    entries = np.zeros(len(at), layout)
    entries["doc"], entries["at"] = chunk["doc_id"].to_numpy()[text], at
    return entries


def _count_occurrences(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's occurrence count and whether it appears earlier in the array."""
    codes = arrays.factorize(hashes)
    return np.bincount(codes)[codes], ~arrays.run_start_mask(
        np.maximum.accumulate(codes)
    )


def _salted_hashes(entries: np.ndarray) -> np.ndarray:
    """Return salted hashes to avoid skew. Only for resolved entries, which need not be co-located with duplicates."""
    return arrays.splitmix64(
        arrays.splitmix64(entries["doc"]) + entries["at"].astype(np.uint64)
    )


def _build_probes(
    chunk: pa.RecordBatch, anchoring: AnchorConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Build a hash and a probe for every rolling block. Reference blocks store a context hash in `detail`."""
    block_size = anchoring.block
    words = arrays.HashedWords(arrays.to_utf8_bytes(chunk["text"]))
    text_idx, at = words.windows(block_size)
    hashes = words.rolling(block_size)[words.first[text_idx] + at]
    entries = _entries(chunk, text_idx, at, _PROBE_DTYPE)
    aligned = np.flatnonzero(at % block_size == 0)
    context_hashes = words.stretch(
        text_idx[aligned],
        at[aligned] - (block_size - 1),
        anchoring.window + block_size - 1,
    )
    entries["detail"][aligned] = context_hashes | 1
    counts, is_duplicate = _count_occurrences(hashes)
    entries["crowded"] = is_crowded = counts > anchoring.max_chunk_hits
    hashes[is_crowded & is_duplicate] = _salted_hashes(
        entries[is_crowded & is_duplicate]
    )
    return hashes, entries


def _match_probes(entries: np.ndarray, anchoring: AnchorConfig) -> pa.Table:
    """Pair each probe with the earlier references of its block. Hits on crowded blocks get a null source."""
    entries = entries[(_count_occurrences(entries["key"])[0] > 1) | entries["crowded"]]
    entries = entries[np.lexsort((entries["at"], entries["doc"], entries["key"]))]
    block_ids = np.cumsum(arrays.run_start_mask(entries["key"])) - 1

    # Keep only the earliest reference per context, since it matches everything the later ones do.
    aligned = np.flatnonzero(entries["detail"])
    references = aligned[
        ~_count_occurrences(entries["detail"][aligned] + entries["key"][aligned])[1]
    ]
    reference_counts = np.bincount(
        block_ids[references], minlength=block_ids.max(initial=0) + 1
    )
    is_crowded = reference_counts > anchoring.max_references
    is_crowded[block_ids[entries["crowded"]]] = True

    probe_idx, reference_rank = arrays.expand_counts(
        np.where(is_crowded, 0, reference_counts)[block_ids]
    )
    source_idx = references[
        (np.cumsum(reference_counts) - reference_counts)[block_ids[probe_idx]]
        + reference_rank
    ]
    crowded_idx = np.flatnonzero(is_crowded[block_ids])
    probe_idx, source_idx = (
        np.append(rows[source_idx < probe_idx], crowded_idx)
        for rows in (probe_idx, source_idx)
    )
    return pa.table(
        {
            "doc_id": entries["doc"][probe_idx],
            "at": entries["at"][probe_idx],
            "source_id": pa.array(
                entries["doc"][source_idx], mask=source_idx == probe_idx
            ),
            "source_at": pa.array(
                entries["at"][source_idx], mask=source_idx == probe_idx
            ),
        }
    )


def _build_candidate_windows(
    chunk: pa.RecordBatch, anchoring: AnchorConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Build hashes and entries for the windows that crowded hits can anchor, with a second hash in `detail`."""
    chunk = chunk.sort_by("doc_id")
    words = arrays.HashedWords(arrays.to_utf8_bytes(chunk["text"]))
    hit_offsets = np.concatenate(
        [
            first + at
            for first, at in zip(words.first, arrays.to_numpy_arrays(chunk["places"]))
        ]
    )
    is_candidate = np.zeros(len(words.hashes), bool)
    for lookback in range(anchoring.block):
        is_candidate[np.maximum(hit_offsets - lookback, 0)] = True
    text_idx, at = words.windows(anchoring.window)
    window_mask = is_candidate[words.first[text_idx] + at]
    text_idx, at = text_idx[window_mask], at[window_mask]
    hashes = words.stretch(text_idx, at, anchoring.window)
    entries = _entries(chunk, text_idx, at, _WINDOW_DTYPE)
    entries["detail"] = words.stretch(text_idx, at, anchoring.window, seed=1)
    return _match_windows_locally(hashes, entries, anchoring.block)


def _match_windows_locally(
    hashes: np.ndarray, entries: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Match a chunk's ordered windows map-side, so only first occurrences need matching after the shuffle.

    A window's source is its previous occurrence, which keeps periodic text on a single diagonal.
    """
    order = np.argsort(hashes, kind="stable")
    repeats = np.flatnonzero(
        ~arrays.run_start_mask(hashes[order], entries["detail"][order])
    )
    current = order[repeats]
    previous = order[repeats - 1]
    entries["source"][current], entries["source_at"][current] = (
        entries["doc"][previous],
        entries["at"][previous],
    )
    entries["matched"][current], entries["detail"][current] = True, 0
    hashes[current] = _salted_hashes(entries[current])
    is_new = ~entries["matched"] | arrays.run_start_mask(
        entries["matched"], *_to_anchor_hits(entries, block_size).values()
    )
    return hashes[is_new], entries[is_new]


def _to_anchor_hits(windows: np.ndarray, block_size: int) -> dict[str, np.ndarray]:
    """Convert matched windows to hits (`_HITS_SCHEMA`) on the first reference block in each source window."""
    offset = -windows["source_at"] % block_size
    return {
        "doc_id": windows["doc"].copy(),
        "at": windows["at"] + offset,
        "source_id": windows["source"].copy(),
        "source_at": windows["source_at"] + offset,
    }


def _find_window_hits(entries: np.ndarray, anchoring: AnchorConfig) -> pa.Table:
    """Return hits for windows that occur earlier. Those not yet matched use the earliest occurrence as their source."""
    unmatched = entries[~entries["matched"]]
    unmatched = unmatched[
        np.lexsort(
            (unmatched["at"], unmatched["doc"], unmatched["detail"], unmatched["key"])
        )
    ]
    is_first = arrays.run_start_mask(unmatched["key"], unmatched["detail"])
    earliest = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
    unmatched["source"], unmatched["source_at"] = (
        unmatched["doc"][earliest],
        unmatched["at"][earliest],
    )
    return pa.table(
        _to_anchor_hits(
            np.append(entries[entries["matched"]], unmatched[~is_first]),
            anchoring.block,
        )
    )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for chunk in arrays.text_chunks(batches, CHUNK_BYTES):
        for doc_id, text, requests in zip(
            chunk["doc_id"].to_pylist(),
            arrays.to_utf8_bytes(chunk["text"]),
            chunk["requests"],
        ):
            words = text.split()
            for request in requests.as_py():
                segment = b" ".join(words[request["start"] : request["end"]])
                rows.append({"source_id": doc_id, **request, "words": segment})
                buffered_bytes += len(segment)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _find_exact_repeats(
    words: list[bytes], at: int, source_words: list[bytes], window: int
) -> Iterator[tuple[int, int]]:
    """Find the maximal spans of at least `window` words where `words`, from offset `at`, match `source_words`."""
    at, source_words = max(at, 0), source_words[max(-at, 0) :]
    target_words = words[at : at + len(source_words)]
    mismatches = [
        pos
        for pos, (word, source_word) in enumerate(zip(target_words, source_words), at)
        if word != source_word
    ]
    runs = zip(
        [at, *(pos + 1 for pos in mismatches)], [*mismatches, at + len(target_words)]
    )
    return ((start, end) for start, end in runs if end - start >= window)


def _remove_word_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove spans of words along with their trailing whitespace."""
    if not len(starts):
        return text
    words = arrays.Words([text])
    offsets = np.append(words.starts - words.text_starts[0], len(text))
    return arrays.remove_spans(text, offsets[starts], offsets[ends])


def _extend_and_remove_matches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.text_chunks(batches, CHUNK_BYTES):
        word_counts, spans, deduped_texts = [], [], []
        for text, segments in zip(
            arrays.to_utf8_bytes(chunk["text"]), chunk["stretches"].to_pylist()
        ):
            words = text.split()
            repeats = [
                repeat
                for segment in segments or ()
                for repeat in _find_exact_repeats(
                    words, segment["at"], segment["words"].split(), window
                )
            ]
            removed_spans = arrays.merge_spans(
                *np.array(repeats, np.int64).reshape(-1, 2).T
            )
            word_counts.append(len(words))
            spans.append(removed_spans)
            deduped_texts.append(_remove_word_spans(text, *removed_spans))
        texts = pa.array(deduped_texts, pa.string(), mask=chunk["text"].is_null())
        columns = {
            "n_words": word_counts,
            "spans": arrays.spans_column(spans),
            "text": texts,
        }
        yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})
