"""Tests for which row deduplication keeps per document ID and the query plan it uses."""

import pytest

from jobledger.llm.corpus import deduplicate_by_key
from tests.llm.corpora import collect_by_doc_id

ROW_SCHEMA = "doc_id bigint, text string, _word string, _bits string, count string"


@pytest.mark.parametrize("lone_rows", [0, 200])
def test_keeps_max_text_per_id_at_high_and_low_duplicate_rates(spark, lone_rows):
    unique_docs = {
        doc_id: (f"text {doc_id}", "a", "b", "c")
        for doc_id in range(10, 10 + lone_rows)
    }
    dirty_rows = [(1, "a"), (1, "z"), (1, None), (2, None), (2, None), (None, "no id")]
    rows = [(doc_id, *row) for doc_id, row in unique_docs.items()] + [
        (*row, row[1], None, "c") for row in dirty_rows
    ]
    deduplicated_df = deduplicate_by_key(
        spark.createDataFrame(rows, ROW_SCHEMA).coalesce(2)
    )
    actual = collect_by_doc_id(deduplicated_df, "text", "_word", "_bits", "count")
    assert actual == unique_docs | {
        1: ("z", "z", None, "c"),
        2: (None, None, None, "c"),
    }
    assert (
        "LeftAnti" in deduplicated_df._jdf.queryExecution().optimizedPlan().toString()
    ) == bool(lone_rows)
