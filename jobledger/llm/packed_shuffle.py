"""Shuffle small fixed-size entries, roughly one per word of a corpus, in packed binary form.

With one row per entry, row overhead would dominate. Instead, the entries from a chunk of texts are packed
into one binary value per partition, with their bytes transposed so that each compresses to about ten bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from jobledger.llm import arrays

# A task's arrays use about 30 times as much memory as the chunk of texts itself.
CHUNK_BYTES = 1 << 21
_PARTS_PER_TASK = 8


@dataclass(frozen=True)
class ShuffleLayout:
    """The number of logical partitions (`parts`) and `tasks`, in a fixed ratio. Each partition fits in memory."""

    parts: int
    tasks: int

    @classmethod
    def of(cls, df: DataFrame, min_partitions: float) -> ShuffleLayout:
        """Return a layout with at least `min_partitions` partitions and at least one task per core of the session."""
        num_tasks = max(
            df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(min_partitions / _PARTS_PER_TASK),
        )
        return cls(num_tasks * _PARTS_PER_TASK, num_tasks)


def shuffle_and_apply(
    docs: DataFrame,
    make_entries: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    entry_dtype: np.dtype,
    shuffle_layout: ShuffleLayout,
    process_partition: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition the entries of `docs` and apply `process_partition` to each complete logical partition.

    `make_entries` converts a chunk of rows with a `text` column into 64-bit hashes and entries of
    `entry_dtype`. The upper 32 bits of a hash select the partition, and the lower 32 become the entry's `key`.
    """

    def partition_and_pack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.text_chunks(batches, CHUNK_BYTES):
            hashes, entries = make_entries(chunk)
            entries["key"] = hashes.astype(np.uint32)
            partition_ids = ((hashes >> 32) * shuffle_layout.parts >> 32).astype(
                np.min_scalar_type(shuffle_layout.parts)
            )
            order = np.argsort(partition_ids, kind="stable")
            run_starts = np.flatnonzero(arrays.run_start_mask(partition_ids[order]))
            blobs = pack(entries.take(order), np.diff(run_starts, append=len(order)))
            yield pa.record_batch(
                {
                    "part": partition_ids[order[run_starts]].astype(np.int64),
                    "entries": blobs,
                }
            )

    def unpack_and_apply(blobs: pa.Table) -> pa.Table:
        return process_partition(unpack(blobs["entries"], entry_dtype))

    packed_df = docs.mapInArrow(partition_and_pack, "part bigint, entries binary")
    return (
        packed_df.repartition(shuffle_layout.tasks, "part")
        .groupBy("part")
        .applyInArrow(unpack_and_apply, schema)
    )


def pack(entries: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack each run of `counts` entries into one binary value: all first bytes, then all second bytes, and so on."""
    width = entries.itemsize
    raw = entries.view(np.uint8).reshape(-1, width)
    packed = np.empty(entries.nbytes, np.uint8)
    for byte_idx, positions in enumerate(_byte_offsets(counts, width)):
        packed[positions] = raw[:, byte_idx]
    offsets = pa.array(np.append(0, np.cumsum(counts)) * width, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets.buffers()[1], pa.py_buffer(packed)]
    )


def unpack(blobs: pa.Array | pa.ChunkedArray, entry_dtype: np.dtype) -> np.ndarray:
    """Decode binary values produced by `pack` into one array of entries, concatenating the runs in order."""
    width = entry_dtype.itemsize
    packed = np.frombuffer(b"".join(blobs.to_numpy(zero_copy_only=False)), np.uint8)
    planes = np.empty((width, len(packed) // width), np.uint8)
    for plane, positions in zip(
        planes, _byte_offsets(pc.binary_length(blobs).to_numpy() // width, width)
    ):
        plane[:] = packed.take(positions)
    return np.frombuffer(planes.T.tobytes(), entry_dtype)


def _byte_offsets(counts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each of an entry's `width` bytes, yield that byte's offset in the packed buffer for every entry."""
    run_ids, idx_in_run = arrays.expand_counts(counts)
    positions = (np.arange(len(run_ids)) - idx_in_run) * width + idx_in_run
    stride = counts.astype(np.int64)[run_ids]
    for _ in range(width):
        yield positions
        positions = positions + stride
