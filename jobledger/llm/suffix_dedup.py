"""Remove every long byte string that occurs more than once, using a distributed sparse suffix array.

A window is a substring of the minimum repeat length. Sorting one suffix per window would shuffle hundreds of
times the corpus size, so each window selects one anchor based only on its own bytes (a minimizer; see
Grabowski and Raniszewski, "Sampling the Suffix Array with Minimizers", 2015). Equal windows select the same
anchor and adjacent windows usually share one, so about one suffix in 85 represents all of them, and
the result is still exact.

1. Filter out anchors whose prefix (`lead`) is unique, since they cannot be part of a repeat.
2. Range-partition the remaining suffixes, each with its preceding bytes, using sampled splitters.
3. Sort each bucket's suffixes with multikey quicksort and find repeats by comparing bytes.
4. A window can have a duplicate in another bucket only if its suffix shares a prefix with the boundary suffix,
   as happens for very frequent passages. Only these windows are compared across boundaries: they are
   reversed and sorted again, and the few that still match a boundary are sorted as individual windows.
   This avoids ever having to collect all occurrences of a passage in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, flatten, isnotnull

from jobledger.llm import arrays
from jobledger.llm.corpus import estimate_num_partitions, texts_by_id
from jobledger.llm.suffix_sort import SuffixArray
from jobledger.operators.skew import lookup_join, hint_shuffle_join, adaptive_skew_join
from jobledger.sources.scratch import materialize

SUFFIXES_PER_BUCKET = 50_000

_CHUNK_BYTES = 1 << 22
_STEP_BITS = 17

# A suffix starts at byte offset `at` in a document and represents all windows within `before` + `suffix`.
# Every window in the corpus belongs to exactly one suffix, so a window never matches itself.
_SUFFIX_SCHEMA = "doc_id bigint, at int, before binary, suffix binary"
_ARROW_SUFFIX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "at": pa.int32(),
        "before": pa.binary(),
        "suffix": pa.binary(),
    }
)
# A bucket emits repeated spans (`at` to `end`) and suffixes to re-sort, with their boundary prefix in `lead`.
_SEARCH_RESULT_SCHEMA = f"{_SUFFIX_SCHEMA}, end int, lead binary, bucket int"
_ARROW_SEARCH_RESULT_SCHEMA = pa.schema(
    [
        *_ARROW_SUFFIX_SCHEMA,
        ("end", pa.int32()),
        ("lead", pa.binary()),
        ("bucket", pa.int32()),
    ]
)

_SuffixPart = tuple[int, bytes, bytes]


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, *, bucket_size: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `length` bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or share a document, but never span two.
    Returns `doc_id`, `n_bytes`, the maximal removed `spans` (half-open byte offsets) and the `kept` bytes,
    which are binary because a span can split a multi-byte character. Null text is treated as empty. Other columns
    are dropped, rows are deduplicated by `deduplicate_by_key`, and empty input produces an empty DataFrame.
    """
    docs = texts_by_id(docs)
    spans = find_repeated_spans(docs, length, bucket_size).groupBy("doc_id")
    spans_by_doc = spans.agg(
        collect_list("at").alias("starts"), collect_list("end").alias("ends")
    )
    joined = docs.join(hint_shuffle_join(spans_by_doc), "doc_id", "left")
    return joined.mapInArrow(
        _remove_spans_from_batches,
        f"doc_id bigint, n_bytes bigint, spans {arrays.SPANS_TYPE}, kept binary",
    )


def find_repeated_spans(docs: DataFrame, length: int, bucket_size: int) -> DataFrame:
    """Return overlapping spans (`doc_id`, `at`, `end`) covering exactly the repeated windows of `docs`, whose ids must be unique."""
    if length < 8:
        raise ValueError("A repeat must be at least 8 bytes long")
    lead = 8 * max(length // 48, 1)
    schema = "doc_id bigint, start int, at int, end int, echo_end int, lead_hash bigint"
    anchors = materialize(
        docs.mapInArrow(partial(_find_anchors, length=length, lead=lead), schema)
    )
    span_dfs = [
        anchors.where(col("echo_end") > col("end")).select(
            "doc_id", "start", "echo_end"
        )
    ]
    suffixes = materialize(_suffixes_with_shared_lead(docs, anchors))

    # After the first sort, the text is reversed and offsets are negated.
    span_cols = col("at"), col("end")
    for prefix_length, recut in (
        (lead, _reverse_suffix),
        (lead, _split_into_windows),
        (length, _split_into_windows),
    ):
        num_suffixes = suffixes.count()
        if not num_suffixes:
            break
        buckets = suffixes.repartitionByRange(
            estimate_num_partitions(docs, num_suffixes, bucket_size),
            "suffix",
            "doc_id",
            "at",
        )
        search = partial(_search_bucket, length=length, lead=prefix_length, recut=recut)
        search_results = materialize(buckets.mapInArrow(search, _SEARCH_RESULT_SCHEMA))
        span_dfs.append(
            search_results.where(isnotnull("end")).select("doc_id", *span_cols)
        )
        suffixes = _find_cross_bucket_suffixes(search_results)
        span_cols = (-col("end"), -col("at"))
    # The remaining suffixes are single windows duplicated across a bucket boundary.
    span_dfs.append(
        suffixes.withColumn("end", col("at") + length).select("doc_id", *span_cols)
    )
    return reduce(DataFrame.union, span_dfs).toDF("doc_id", "at", "end")


def _suffixes_with_shared_lead(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    duplicate_hashes = (
        anchors.groupBy("lead_hash").count().where(col("count") > 1).select("lead_hash")
    )
    candidates = adaptive_skew_join(
        anchors, duplicate_hashes, ["lead_hash"], "left_semi"
    )
    offsets_by_doc = candidates.groupBy("doc_id").agg(
        flatten(collect_list(array("start", "at", "end"))).alias("cuts")
    )
    return docs.join(hint_shuffle_join(offsets_by_doc), "doc_id").mapInArrow(
        _extract_suffixes, _SUFFIX_SCHEMA
    )


def _find_cross_bucket_suffixes(search_results: DataFrame) -> DataFrame:
    """Return the suffixes to re-sort whose `lead` also occurs in another bucket (at most two prefixes per bucket)."""
    boundary_suffixes = search_results.where(isnotnull("lead"))
    prefixes = boundary_suffixes.groupBy("lead").agg(
        (F.min("bucket") < F.max("bucket")).alias("crosses")
    )
    return lookup_join(
        boundary_suffixes, prefixes.where("crosses"), ["lead"], "left_semi"
    ).select(_ARROW_SUFFIX_SCHEMA.names)


def _find_anchors(
    batches: Iterator[pa.RecordBatch], length: int, lead: int
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's byte offset `at`, the `start` of its first window and the `end` of its last.

    In periodic text, consecutive anchors cover identical bytes. Only the first is kept, and its
    `echo_end` marks the end of the range known to be repeated.
    """
    for chunk in arrays.text_chunks(batches, _CHUNK_BYTES):
        texts = arrays.to_utf8_bytes(chunk["text"])
        data = b"".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        for offset in range(0, len(data) - length + 1, 1 << _STEP_BITS):
            segment = data[offset : offset + (1 << _STEP_BITS) + length - 1]
            start, at, end, lead_hash = _find_minimizers(
                np.frombuffer(segment, np.uint8), length, lead
            )
            doc_idx = np.searchsorted(bounds, at + offset, "right") - 1
            doc_start = bounds[doc_idx] - offset
            start = np.maximum(start, doc_start)
            end = np.minimum(end, bounds[doc_idx + 1] - offset)

            is_duplicate = ~arrays.run_start_mask(doc_idx, lead_hash)
            for row in np.flatnonzero(is_duplicate):
                is_duplicate[row] = (
                    segment[start[row] : end[row]]
                    == segment[start[row - 1] : end[row - 1]]
                )
            run_starts = np.flatnonzero(~is_duplicate)
            repeat_end = np.maximum.reduceat(end, run_starts)
            has_window = (end - start)[run_starts] >= length
            rows = run_starts[has_window]
            positions = {
                "start": start[rows],
                "at": at[rows],
                "end": end[rows],
                "echo_end": repeat_end[has_window],
            }
            doc_offsets = {
                name: (pos - doc_start[rows]).astype(np.int32)
                for name, pos in positions.items()
            }
            doc_id = chunk["doc_id"].take(doc_idx[rows])
            yield pa.record_batch(
                {
                    "doc_id": doc_id,
                    **doc_offsets,
                    "lead_hash": lead_hash[rows].view(np.int64),
                }
            )


def _find_minimizers(
    data: np.ndarray, length: int, lead: int
) -> tuple[np.ndarray, ...]:
    """Return (start, at, end, hash) per anchor. A window's anchor is its leftmost minimum-hash `lead`-byte substring."""
    uint64_words = arrays.sliding_uint64_view(data).copy()
    num_positions = len(data) - lead + 1
    hashes = np.zeros(num_positions, np.uint64)
    for word_idx, multiplier in enumerate(arrays.hash_multipliers(lead // 8)):
        hashes += uint64_words[8 * word_idx : 8 * word_idx + num_positions] * multiplier

    position_bits = num_positions.bit_length()
    minima = hashes >> position_bits << position_bits | np.arange(
        num_positions, dtype=np.uint64
    )
    covered, num_candidates = 1, length - lead + 1
    while covered < num_candidates:
        stride = min(covered, num_candidates - covered)
        minima = np.minimum(minima[:-stride], minima[stride:])
        covered += stride
    start = np.flatnonzero(arrays.run_start_mask(minima))
    at = (minima[start] & ((1 << position_bits) - 1)).astype(np.int64)
    return start, at, np.append(start[1:], len(minima)) - 1 + length, hashes[at]


def _extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.text_chunks(batches, _CHUNK_BYTES):
        documents = zip(
            chunk["doc_id"].to_pylist(),
            arrays.to_utf8_bytes(chunk["text"]),
            arrays.to_numpy_arrays(chunk["cuts"]),
        )
        rows = [
            (doc_id, at, text[start:at], text[at:end])
            for doc_id, text, offsets in documents
            for start, at, end in offsets.reshape(-1, 3).tolist()
        ]
        yield pa.record_batch(list(zip(*rows)), schema=_ARROW_SUFFIX_SCHEMA)


def _search_bucket(
    batches: Iterator[pa.RecordBatch],
    length: int,
    lead: int,
    recut: Callable[..., Iterator[_SuffixPart]],
) -> Iterator[pa.RecordBatch]:
    input_batches = list(batches)
    if not input_batches:
        return
    bucket = pa.Table.from_batches(input_batches)
    doc_id = bucket["doc_id"].to_numpy()
    at = bucket["at"].to_numpy()
    before = bucket["before"].to_pylist()
    suffix = bucket["suffix"].to_pylist()
    suffix_array = SuffixArray(suffix)
    left, right = suffix_array.repeats(before, lead, length)
    is_repeated = right > 0
    yield _build_result_batch(
        doc_id=doc_id[is_repeated],
        at=(at - left)[is_repeated],
        end=(at + right)[is_repeated],
    )

    # Equal windows have already been reported as repeats, so deduplicate them before the next sort.
    boundary_lcp = suffix_array.boundary_reach()
    unresolved = {
        (before[row], suffix[row][: boundary_lcp[row]]): row
        for row in np.flatnonzero(boundary_lcp >= lead)
        if len(before[row]) + boundary_lcp[row] >= length
    }
    parts = {
        (part_before, part_suffix): (doc_id[row], part_at, suffix[row][:lead])
        for texts, row in unresolved.items()
        for part_at, part_before, part_suffix in recut(at[row], *texts, length, lead)
    }
    if parts:
        columns = dict(
            zip(
                ("before", "suffix", "doc_id", "at", "lead"),
                [*zip(*parts), *zip(*parts.values())],
            )
        )
        yield _build_result_batch(
            **columns, bucket=[TaskContext.get().partitionId()] * len(parts)
        )


def _build_result_batch(**columns) -> pa.RecordBatch:
    nulls = {
        field.name: pa.nulls(len(columns["doc_id"]), field.type)
        for field in _ARROW_SEARCH_RESULT_SCHEMA
    }
    return pa.record_batch(nulls | columns, schema=_ARROW_SEARCH_RESULT_SCHEMA)


def _reverse_suffix(
    at: int, before: bytes, suffix: bytes, length: int, lead: int
) -> Iterator[_SuffixPart]:
    """Yield a suffix of the reversed text that covers the same windows and starts with the same `lead` bytes, reversed."""
    yield -(at + lead), suffix[lead:][::-1], (before + suffix[:lead])[::-1]


def _split_into_windows(
    at: int, before: bytes, suffix: bytes, length: int, lead: int
) -> Iterator[_SuffixPart]:
    """Yield each window in `before` + `suffix` as a separate suffix."""
    text = before + suffix
    for start in range(len(text) - length + 1):
        yield at - len(before) + start, b"", text[start : start + length]


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.text_chunks(batches, _CHUNK_BYTES):
        texts = arrays.to_utf8_bytes(chunk["text"])
        spans = list(
            map(
                arrays.merge_spans,
                arrays.to_numpy_arrays(chunk["starts"]),
                arrays.to_numpy_arrays(chunk["ends"]),
            )
        )
        deduped_texts = [
            arrays.remove_spans(text, *removed_spans)
            for text, removed_spans in zip(texts, spans)
        ]
        columns = {
            "n_bytes": list(map(len, texts)),
            "spans": arrays.spans_column(spans),
            "kept": deduped_texts,
        }
        yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})
