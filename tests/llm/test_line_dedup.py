"""Tests for line deduplication against an in-memory reference, and for the line index lifecycle."""

import re

from jobledger.llm.line_dedup import LineIndex, dedupe_lines
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    make_dirty_documents,
    assign_doc_ids,
)


def brute_force(texts):
    first_doc_by_line, expected = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            dedup_key = re.sub(
                "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
            )
            if (
                len(dedup_key) < 10
                or first_doc_by_line.setdefault(dedup_key, doc_id) == doc_id
            ):
                retained_lines.append(line)
        expected[doc_id] = (
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return expected


def test_keeps_duplicate_lines_only_in_first_document(spark):
    edge_cases = [
        "Ten chars!\nnine char\nTen chars!\nÉCOLE de la rue\n" + "\U0001f600" * 9,
        "\t TEN CHARS!\r\nnine char\n\nten chars!\nécole de la rue\nÉcole DE la rue\n"
        + "\U0001f600" * 9,
        " Ten chars!",
        "\n".join(f"line number {i}" for i in range(30_000)),
        "\n".join(f"line number {i}" for i in range(0, 60_000, 2)),
    ]
    texts = assign_doc_ids([*edge_cases, *TextGenerator(7).repetitive_corpus()])
    docs_df = make_dirty_documents(spark, texts)
    result_df = dedupe_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_lines", "n_dropped"]
    assert collect_by_doc_id(result_df, "text", "n_lines", "n_dropped") == brute_force(
        texts
    )


def test_index_persists_compacts_and_replays_batches_idempotently(spark, tmp_path):
    def ingest_batch(texts):
        index = LineIndex(spark, str(tmp_path), buckets=2)
        deduplicated = collect_by_doc_id(index.dedupe(documents(spark, texts)), "text")
        return deduplicated, [(run.first, run.last) for run in index.runs()]

    second_batch = {2: "the first line\nthe second line"}
    assert ingest_batch({9: "the first line"}) == ({9: ("the first line",)}, [(0, 0)])
    assert ingest_batch(second_batch) == ({2: ("the second line",)}, [(0, 1)])
    assert ingest_batch(second_batch) == ({2: ("the second line",)}, [(2, 2), (0, 1)])
    assert ingest_batch({1: "the second line\nthe first line\nnew"}) == (
        {1: ("new",)},
        [(0, 3)],
    )


def test_handles_empty_input(spark):
    assert dedupe_lines(documents(spark, {})).count() == 0
