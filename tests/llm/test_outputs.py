"""Round-trip tests for shard files and training sequences."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from jobledger.llm.queries import training_sequences
from jobledger.llm.shard_files import ShardFiles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    split_words,
    make_dirty_documents,
    assign_doc_ids,
)
from tests.support import crash_before_commit, values

PLACEMENT_SCHEMA = "doc_id bigint, shard int, slot bigint"


def test_shard_files_preserve_slot_order_survive_failed_write_and_detect_corruption(
    spark, tmp_path
):
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *map(TextGenerator(3).prose, range(1, 20))]
    )
    placements = {doc_id: (i % 3, i // 3) for i, doc_id in enumerate(reversed(texts))}
    placements_df = (
        spark.createDataFrame(
            [(doc_id, *placement) for doc_id, placement in placements.items()],
            PLACEMENT_SCHEMA,
        )
        .coalesce(1)
        .cache()
    )
    shards = ShardFiles(spark, f"{tmp_path}/shards")
    shards.write(
        make_dirty_documents(spark, texts), placements_df, documents_per_part=4
    )
    with crash_before_commit("shards"):
        shards.write(documents(spark, {}), placements_df)

    assert collect_by_doc_id(shards.read(), "text", "shard", "slot") == {
        doc_id: (texts[doc_id], *placements[doc_id]) for doc_id in texts
    }
    part_files = sorted(
        Path(shards.versions.latest()).glob("documents/shard=0/part=*/*.parquet")
    )
    slots = [pq.ParquetFile(path).read()["slot"].to_pylist() for path in part_files]
    assert slots == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10]]
    counts, sizes = zip(*values(shards.manifest(), "documents", "text_bytes"))
    assert (sum(counts), sum(sizes)) == (
        len(texts),
        sum(len((text or "").encode()) for text in texts.values()),
    )
    assert values(shards.damaged_parts()) == []

    # Deliberately corrupt a part by duplicating its data file.
    part_files[1].with_name("stray.parquet").write_bytes(part_files[1].read_bytes())
    assert values(shards.damaged_parts()) == [(0, 1)]


def test_shard_files_handle_empty_input(spark, tmp_path):
    shards = ShardFiles(spark, str(tmp_path))
    shards.write(documents(spark, {}), spark.createDataFrame([], PLACEMENT_SCHEMA))
    assert shards.read().count() == shards.manifest().count() == 0


def test_documents_round_trip_through_training_sequences(spark, tmp_path):
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *map(TextGenerator(4).prose, [5000, 2048, 2049, 900, 700, 30]),
        ]
    )
    make_dirty_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    pieces_by_doc = defaultdict(list)
    for sequence in training_sequences(spark, str(tmp_path)).collect():
        words = split_words(sequence.text)
        assert len(words) == sequence.size <= 2048
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id].append(
                (piece.start, words[piece.offset : piece.offset + piece.size])
            )
    reconstructed = {
        doc_id: [word for _, words in sorted(pieces) for word in words]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reconstructed == {
        doc_id: split_words(text) for doc_id, text in texts.items()
    }
