"""Tests that source mixing reaches hand-computed targets using exponentially tilted sampling rates."""

import math
import random

import pytest

from jobledger.llm import mixing
from jobledger.llm.mixing import cyclic_weights, mix_sources

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint, rate string"


def make_sized_documents(spark, source_totals):
    """Create randomly sized documents that sum to each source's total, plus a duplicate and rows with nulls."""
    rng, rows = random.Random(9), []
    for source, remaining in source_totals.items():
        while remaining:
            size = min(remaining, rng.randint(1, 60))
            rows.append((len(rows), source, size, "clashes"))
            remaining -= size
    dirty_rows = [rows[0], (-1, "a", None, None), (None, "a", 7, None)]
    return (
        spark.createDataFrame(rows + dirty_rows, SIZED_DOCUMENT_SCHEMA)
        .coalesce(2)
        .cache()
    )


def test_reaches_source_targets_deterministically(spark, monkeypatch):
    docs_df = make_sized_documents(
        spark, {"a": 20_000, "Z": 1_000, "é": 6_000, None: 13_000}
    )
    weights_df = cyclic_weights(docs_df, (3, 1, 2))
    assert dict(weights_df.collect()) == {"Z": 3, "a": 1, "é": 2, None: 3}
    mixed_rows = mix_sources(
        docs_df, weights_df, budget_share=1.0, max_copies=2
    ).collect()
    assert [(row.size, row.copies) for row in mixed_rows if row.doc_id == -1] == [
        (0, 1)
    ]

    # Z is capped at 2,000. Redistributing its excess takes é to its cap of 12,000; the other two share 26,000.
    for source, target in {"Z": 2_000, "é": 12_000, "a": 6_500, None: 19_500}.items():
        rows = [row for row in mixed_rows if row.source == source and row.size]
        assert all(row.target == pytest.approx(target) for row in rows)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-5
        )
        assert abs(sum(row.copies * row.size for row in rows) - target) <= 30
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        tilts = [math.log(row.rate) / row.size for row in rows if row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))

    monkeypatch.setattr(mixing, "ONE_TASK_BYTES", 0)
    rerun_rows = mix_sources(
        docs_df.repartition(5), weights_df, budget_share=1.0, max_copies=2
    ).collect()
    assert sorted(rerun_rows) == sorted(mixed_rows)


def test_handles_unweighted_sources_zero_size_sources_and_unreachable_budget(spark):
    docs_df = spark.createDataFrame(
        [(1, "a", 10**7, None), (2, "b", 5, None), (3, "c", 0, None)],
        SIZED_DOCUMENT_SCHEMA,
    )
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("c", 1.0), ("unknown", 9.0)], "source string, weight double"
    )
    mixed_df = mix_sources(docs_df, weights_df, budget_share=5.0, max_copies=3)
    assert sorted(mixed_df.select("doc_id", "target", "copies").collect()) == [
        (1, 3e7, 3),
        (2, 0, 0),
        (3, 0, 1),
    ]


def test_handles_empty_input(spark):
    docs_df = spark.createDataFrame([], SIZED_DOCUMENT_SCHEMA)
    assert (
        mix_sources(
            docs_df, cyclic_weights(docs_df, (1,)), budget_share=1.5, max_copies=2
        ).count()
        == 0
    )
