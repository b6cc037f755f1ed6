"""Integration tests for the LLM jobs and the corpus pipeline on the sample tables."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import cycle

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from jobledger.llm import queries
from jobledger.llm.corpus import read_table
from jobledger.sources.scratch import materialize
from jobledger.sql_statements import load_statement
from tests.llm import (
    test_jaccard_join,
    test_packing,
    test_quality_rules,
    test_suffix_dedup,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    split_words,
)
from tests.support import assert_tables_equal


@pytest.fixture(scope="module")
def folder(sample_tables):
    return str(sample_tables / "sf0.001")


def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def read_document_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in stored(data_dir, "documents").to_pylist()
    }


def word_counts(rows):
    return Counter(word for row in rows for word in split_words(row.text))


@pytest.mark.parametrize(
    "job", [queries.line_dedup, queries.substring_dedup, queries.top_k_search]
)
def test_job_matches_reference_sql(spark, folder, job):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.register(table_name, stored(folder, table_name))
        expected = connection.sql(load_statement(job.__name__)).to_arrow_table()
    assert expected.num_rows
    assert_tables_equal(job(spark, folder).toArrow(), expected)


def test_sharding_job_reports_document_sizes_and_checksums(spark, folder):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in stored(folder, "documents").to_pylist()
    }
    actual = collect_by_doc_id(
        queries.shard_documents(spark, folder), "size", "text_crc32", "law"
    )
    assert actual == {
        doc_id: (len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    }


def test_jaccard_join_job_matches_brute_force(spark, folder):
    expected = test_jaccard_join.brute_force(read_document_texts(folder))
    assert any(n_links for _, n_links in expected.values())
    assert (
        collect_by_doc_id(queries.jaccard_join(spark, folder), "class_id", "n_links")
        == expected
    )


def test_suffix_array_dedup_job_matches_brute_force(spark, folder):
    expected = {
        doc_id: (
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in test_suffix_dedup.brute_force(
            read_document_texts(folder), 200
        ).items()
    }
    assert any(n_removed for _, n_removed, _, _ in expected.values())
    result_df = queries.suffix_array_dedup(spark, folder)
    assert (
        collect_by_doc_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_quality_rules_job_matches_reference_metrics_and_rejects_failed_documents(
    spark, folder
):
    actual = collect_by_doc_id(
        queries.quality_rules(spark, folder), *test_quality_rules.METRIC_COLUMNS, "kept"
    )
    expected = {
        doc_id: test_quality_rules.brute_force(text)
        for doc_id, text in read_document_texts(folder).items()
    }
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == expected
    assert {base_failed for *_, base_failed, is_kept in actual.values() if is_kept} == {
        False
    }


def test_packing_job_places_every_word_once_and_separates_duplicate_texts(
    spark, folder
):
    texts = read_document_texts(folder)
    word_positions = defaultdict(list)
    for pieces in test_packing.group_by_bin(queries.best_fit_packing(spark, folder)):
        assert [piece.offset for piece in pieces] == [
            0,
            *(piece.offset + piece.size for piece in pieces[:-1]),
        ]
        assert sum(piece.size for piece in pieces) <= 2048
        assert len({texts[piece.doc_id] for piece in pieces}) == len(pieces)
        for piece in pieces:
            word_positions[piece.doc_id] += range(piece.start, piece.start + piece.size)
    expected = {
        doc_id: list(range(len(split_words(text)))) for doc_id, text in texts.items()
    }
    assert {
        doc_id: sorted(positions) for doc_id, positions in word_positions.items()
    } == expected


def test_quality_classifier_job_predicts_held_out_labels(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    predictions = collect_by_doc_id(
        queries.quality_classifier(spark, data_dir), "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, (held_out, _) in predictions.items()
    )
    labels = [
        row
        for row in stored(data_dir, "labels").to_pylist()
        if predictions[row["doc_id"]][0]
    ]
    assert (
        sum(predictions[row["doc_id"]][1] == row["quality"] for row in labels)
        >= 0.95 * len(labels)
        > 0
    )


def test_source_mixing_job_reaches_reference_targets(spark, folder):
    rows = stored(folder, "documents").to_pylist()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row["source"]] += len(split_words(row["text"]))
    weights, targets = dict(zip(sorted(source_sizes), cycle([3, 1, 2]))), {}
    while weights:
        budget_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            name: 2 * source_sizes[name]
            for name, weight in weights.items()
            if weight * budget_per_weight > 2 * source_sizes[name]
        }
        targets |= capped_targets or {
            name: weight * budget_per_weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }

    actual = collect_by_doc_id(
        queries.source_mixing(spark, folder), "size", "source_size", "target", "taken"
    )
    for row in rows:
        size = len(split_words(row["text"]))
        source = row["source"]
        assert actual[row["doc_id"]][:3] == (
            size,
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert actual[row["doc_id"]][3] in (0, size, 2 * size)
        sampled_sizes[source] += actual[row["doc_id"]][3]
    assert all(
        abs(sampled_sizes[name] - target) <= max(actual.values())[0] / 2
        for name, target in targets.items()
    )


def test_each_pipeline_stage_takes_effect(spark, folder):
    sample_df = read_table(spark, folder, "documents")
    quality_labels = {
        row["doc_id"]: row["quality"] for row in stored(folder, "labels").to_pylist()
    }
    # Add a duplicate that shares no lines with its original, so only the Jaccard join can detect it.
    original = next(
        row.text[::-1]
        for row in sample_df.collect()
        if quality_labels.get(row.doc_id) and row.n_chars > 2000
    )
    extra_texts = {
        1000: original,
        1001: original.replace(" ", "\t"),
        **dict(enumerate(EDGE_CASE_TEXTS, 2000)),
    }
    docs_df = sample_df.union(documents(spark, extra_texts)).union(sample_df.limit(3))
    stage_dfs = [
        materialize(
            docs_df.selectExpr(
                "*", *(f"1 AS `{name}`" for name in (*CONFLICTING_COLUMNS, "n_lines"))
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    _, filtered, line_deduped, fuzzy_deduped, mixed, packed = (
        df.collect() for df in stage_dfs
    )
    retained_ids = {row.doc_id for row in filtered}
    assert sum(
        (doc_id in retained_ids) == quality
        for doc_id, quality in quality_labels.items()
    ) >= 0.95 * len(quality_labels)
    assert {row.doc_id for row in line_deduped} == retained_ids >= {1000, 1001}
    assert all(row.n_chars == len(row.text) for row in line_deduped if row.text)
    assert sum(len(row.text or "") for row in line_deduped) < sum(
        len(row.text or "") for row in filtered
    )
    assert {row.doc_id for row in fuzzy_deduped} & {1000, 1001} == {1000}
    assert set(Counter(mixed).values()) == {1, 2} and set(mixed) <= set(fuzzy_deduped)
    deduped_counts, mixed_counts, packed_counts = map(
        word_counts, (fuzzy_deduped, mixed, packed)
    )
    assert mixed_counts.total() == pytest.approx(1.5 * deduped_counts.total(), rel=0.05)
    assert packed_counts == mixed_counts


def test_pipeline_preserves_all_words_of_very_long_document(spark, tmp_path):
    text = TextGenerator(17).prose(300_000)
    documents(spark, {1: text}).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    pieces = (
        corpus_pipeline.run(spark, str(tmp_path))
        .where("copy = 0")
        .orderBy("start")
        .collect()
    )
    assert " ".join(piece.text for piece in pieces).split(" ") == split_words(text)


def test_pipeline_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
