"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the SparkSession, the previous stage's output and the input table directory. All stages
but the last return the `documents` columns and pass extra columns through, regardless of their names.

Every stage processes texts without truncation and returns empty output for empty input. The first four drop
rows with a null `doc_id` and deduplicate on `doc_id`, keeping the row whose text sorts last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from jobledger.llm.corpus import deduplicate_by_key, read_table
from jobledger.llm.jaccard_join import drop_near_duplicates
from jobledger.llm.line_dedup import dedupe_lines
from jobledger.llm.mixing import repeat_documents
from jobledger.llm.packing import with_piece_texts
from jobledger.llm.queries import (
    MIN_QUALITY_SCORE,
    learned_quality_score,
    pack_by_word_count,
    build_weighted_mix,
)
from jobledger.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `labels`. If there are no labels, all pass.

    Null text is scored as an empty string, and the threshold is inclusive.
    """
    docs = deduplicate_by_key(docs)
    return docs.where(
        learned_quality_score(docs, read_table(spark, sf_dir, "labels"))
        >= MIN_QUALITY_SCORE
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute `n_chars`. A document may end up empty.

    Null or empty text is unchanged. A shared line is kept in the document with the lowest `doc_id`.
    """
    # Wrap the other columns in a struct so the operator's count columns cannot overwrite them.
    deduped = dedupe_lines(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("doc")
        )
    )
    updated_doc = (
        col("doc")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return deduped.select(updated_doc.alias("doc")).select("doc.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each cluster of exact and near duplicates.

    Comparison uses the previous stage's output, so a near duplicate whose shared lines were removed no
    longer matches. All empty and blank texts form one cluster, and all rows with null text are kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Null is treated as a separate source, and null or empty text is sampled once. Rate ties are broken by hash.
    """
    return repeat_documents(docs, build_weighted_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its `text`, `bin` and `offset`.

    Duplicate rows are treated as copies and assigned to different bins. Text longer than a bin is split into
    chunks, null or empty text yields one empty chunk, and extra columns are dropped.
    """
    return with_piece_texts(materialize(pack_by_word_count(docs)), docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_class),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
