"""Jobs that run the corpus operators on the `documents`, `labels` and `embeddings` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)

from jobledger.llm.alignment import link_scores, pair_counts, token_groups
from jobledger.llm.bpe import decode_tokens, encode_documents
from jobledger.llm.clustering import cluster_vectors
from jobledger.llm.corpus import (
    deduplicate_by_key,
    read_table,
    texts_by_id,
    total,
    word_count,
    words,
)
from jobledger.llm.jaccard_join import similarity_classes
from jobledger.llm.line_dedup import dedupe_lines
from jobledger.llm.mixing import cyclic_weights, mix_sources
from jobledger.llm.packing import (
    PackingRules,
    build_sequences,
    pack_documents,
    with_piece_texts,
)
from jobledger.llm.paired_tokens import SentencePieceVocabulary, paired_tokens
from jobledger.llm.quality_classifier import fit_quality_model, quality_score
from jobledger.llm.quality_rules import apply_quality_rules
from jobledger.llm.shard_files import DOCUMENTS_PER_PART, ShardFiles
from jobledger.llm.sharding import assign_shards, links_within_groups
from jobledger.llm.substring_dedup import remove_repeated_passages
from jobledger.llm.suffix_dedup import remove_repeated_bytes
from jobledger.llm.top_k import quantized, top_k_inner_products
from jobledger.llm.vocabulary import BytePairVocabulary, read_tokenizer_file
from jobledger.operators.pruning import make_key_filter
from jobledger.session import session_defaults
from jobledger.sources.scratch import materialize, resolve_output_folder

SHARDS = 24
RECORD_HEADER_BYTES = 8
MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
PACKING = PackingRules(source_headroom=1.5)
BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# Token ID rows are several times larger than their text, and Spark's default batches would hold thousands of them.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set that is excluded from classifier training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def learned_quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Train a classifier on the labels outside the holdout set and return its quality score for `text`."""
    return quality_score(fit_quality_model(docs, labels.where(~is_held_out())))


def build_weighted_mix(docs: DataFrame) -> DataFrame:
    """Mix sources to 150% of the corpus word count, with cyclic weights 3, 1, 2 and at most two copies per document."""
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    return mix_sources(
        doc_sizes, cyclic_weights(docs, SOURCE_WEIGHTS), budget_share=1.5, max_copies=2
    )


def pack_by_word_count(docs: DataFrame) -> DataFrame:
    """Pack documents, treating words as tokens and identical texts as a duplicate cluster."""
    doc_sizes = docs.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        xxhash64("text").alias("cluster"),
    )
    return pack_documents(doc_sizes, PACKING)


def _total_span_length(spans: str) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping identical texts in the same shard."""
    nodes = materialize(
        texts_by_id(read_table(spark, data_dir, "documents")).select(
            "doc_id",
            (
                coalesce(octet_length("text"), lit(0)).cast("long")
                + RECORD_HEADER_BYTES
            ).alias("size"),
            crc32(coalesce("text", lit(""))).alias("text_crc32"),
            unhex(sha2("text", 256)).alias("digest"),
        )
    )
    assignments = assign_shards(nodes, links_within_groups(nodes, "digest"), SHARDS)
    balance_strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    joined = assignments.join(nodes.select("doc_id", "text_crc32"), "doc_id")
    return joined.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )


def write_shard_files(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    documents_per_part: int = DOCUMENTS_PER_PART,
) -> DataFrame:
    """Write the texts to `shards` using the assignments from `shard_documents`, and return the manifest."""
    shards = ShardFiles(spark, f"{resolve_output_folder(spark, out_dir)}/shards")
    shards.write(
        read_table(spark, data_dir, "documents"),
        shard_documents(spark, data_dir),
        documents_per_part,
    )
    return shards.manifest()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents. Return line counts and a digest of the remaining text per document."""
    deduped = dedupe_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", digest)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links, at a Jaccard threshold of 0.8 on five-word shingles."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = texts_by_id(read_table(spark, data_dir, "documents"))
    score = learned_quality_score(docs, read_table(spark, data_dir, "labels"))
    scored_docs = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop previously seen 20-word windows. Return word counts and a digest of the remaining words per document."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2(array_join(words("text"), " "), 256).alias("kept_sha256")
    return deduped.select(
        "doc_id", "n_words", _total_span_length("spans").alias("n_removed"), digest
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a sequence of 2,048 words."""
    return pack_by_word_count(read_table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each document once into sequences of 2,048 words. Return the sequence texts and piece positions."""
    docs = read_table(spark, data_dir, "documents")
    return build_sequences(
        with_piece_texts(
            materialize(pack_by_word_count(deduplicate_by_key(docs))), docs
        )
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th embedding, quantized to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized("embedding", 256).alias("vector")
    )
    return top_k_inner_products(vectors.where(col("vec_id") % 50 == 0), vectors, 5)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to `build_weighted_mix`, counting every copy."""
    mix = build_weighted_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return base counts and filter results per document, using high-quality, non-toxic documents as the trusted set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_labels = read_table(spark, data_dir, "labels").where(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    )
    return apply_quality_rules(
        docs, docs.transform(make_key_filter(trusted_labels, "doc_id"))
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated 200-byte substrings. Return byte counts and a digest of the remaining bytes per document."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = BYTE_PAIR_FILE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token IDs and the decoded text."""
    vocabulary = BytePairVocabulary(read_tokenizer_file(tokenizer, tokenizer_dir))
    digests = encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(decode_tokens("ids", vocabulary), 256).alias("decoded_sha256"),
    )
    with session_defaults(spark, _SMALL_BATCH_CONF):
        return materialize(digests)


def centroid_clustering(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 8,
    dimensions: int = 64,
    rounds: int = 10,
    seed: int = 3,
) -> DataFrame:
    """Run k-means on embeddings quantized to steps of 1/1024.

    Returns each vector's cluster and squared distance, along with the per-cluster and total inertia.
    """
    embeddings = read_table(spark, data_dir, "embeddings").where(
        size("embedding") == dimensions
    )
    vectors = embeddings.select("vec_id", quantized("embedding", 1024).alias("vector"))
    assignments, centroids, _ = cluster_vectors(
        vectors, clusters, dimensions=dimensions, rounds=rounds, seed=seed
    )
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
        "centroid_sha256"
    )
    inertias = assignments.groupBy("cluster").agg(
        F.sum("distance").alias("cluster_inertia")
    )
    cluster_stats = materialize(
        inertias.join(broadcast(centroids.select("cluster", digest)), "cluster")
    )
    inertia = lit(total(cluster_stats, "cluster_inertia")).cast("long").alias("inertia")
    enriched = assignments.join(broadcast(cluster_stats), "cluster")
    return enriched.select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia, "centroid_sha256"
    )


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    *,
    byte_pair_tokenizer: str = BYTE_PAIR_FILE,
    piece_tokenizer: str = PIECE_FILE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Align the output of two tokenizers for each document, and score the token links by corpus frequency."""
    vocab_a = BytePairVocabulary(
        read_tokenizer_file(byte_pair_tokenizer, tokenizer_dir)
    )
    vocab_b = SentencePieceVocabulary(
        read_tokenizer_file(piece_tokenizer, tokenizer_dir)
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    with session_defaults(spark, _SMALL_BATCH_CONF):
        tokens = materialize(
            paired_tokens(read_table(spark, data_dir, "documents"), vocab_a, vocab_b)
        )
        scores = link_scores(
            tokens, materialize(pair_counts(tokens, vocab_a, vocab_b)), vocab_a, vocab_b
        )
        groups = (
            token_groups(tokens, vocab_a, vocab_b)
            .withColumn("groups_sha256", digest)
            .drop("groups")
        )
        aligned = materialize(groups.join(scores, "doc_id", "left").fillna(0))
    return aligned.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
