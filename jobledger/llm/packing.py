"""Best-fit bin packing of documents into training sequences, with conflict constraints.

A document is split only if it is longer than a sequence (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The pieces are hash-partitioned into pools of bounded size, and each pool is packed in
one task, longest piece first. Open bins are sorted by remaining capacity and track their sources and
duplicate clusters in bitmaps. Each piece goes to the first bin that has enough capacity and no bitmap
conflict, which is the tightest compatible fit.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from jobledger.functions.columns import let
from jobledger.llm.corpus import texts_by_id, words
from jobledger.operators.skew import hint_shuffle_join
from jobledger.sources.scratch import materialize

_PIECE_COLUMNS = ("doc_id", "copy", "start", "size")


@dataclass(frozen=True)
class PackingRules:
    """Limits for each bin: `capacity` tokens, `max_per_source` pieces per source and one piece per cluster.

    A source may exceed `max_per_source` while its share of the bin is below `source_headroom` times its
    share of the pool. This keeps bins full when one source dominates or texts are short.
    `pool_pieces` bounds the work per task. Each pool leaves a few bins underfilled, so it should be large.
    """

    capacity: int = 2048
    max_per_source: int = 4
    pool_pieces: int = 8192
    source_headroom: float = 0.0

    def __post_init__(self):
        if min(self.capacity, self.max_per_source, self.pool_pieces) < 1:
            raise ValueError("Packing limits must be positive")


def pack_documents(docs: DataFrame, rules: PackingRules = PackingRules()) -> DataFrame:
    """Pack all tokens of `docs` (`doc_id`, `size`, `source`, `cluster`) into bins.

    Returns one row per piece: `doc_id`, `copy`, the piece's `start` in the document and its `size`, then
    `source`, `bin` and its `offset` in the bin. Bin IDs are unique but not consecutive.

    Duplicate rows are treated as intentional copies from mixing: each is packed and numbered by `copy`
    from 0. A null source or cluster never conflicts. A document with a null, zero or negative size becomes
    one empty piece, which never conflicts either. Pieces of equal size are ordered by a hash of their
    columns, and ties between bins go to the one opened first, so the result does not depend on input order
    or partitioning. A null `doc_id` is packed like any other, although its text cannot be looked up. Other
    columns are dropped, and empty input produces empty output.
    """
    doc_length = greatest(col("size").cast("long"), lit(0)).alias("length")
    copy_counts = materialize(
        docs.groupBy("doc_id", doc_length, "source", "cluster").count()
    )
    last_start = greatest(col("length") - 1, lit(0))
    pieces = (
        _explode_copies(copy_counts, rules.pool_pieces)
        .withColumn("start", explode(sequence(lit(0), last_start, lit(rules.capacity))))
        .withColumn("size", least(col("length") - col("start"), lit(rules.capacity)))
        .select(*_PIECE_COLUMNS, "source", "cluster")
    )
    num_pools = max(math.ceil(pieces.count() / rules.pool_pieces), 1)
    piece_hash = xxhash64(*pieces.columns)
    pooled = pieces.withColumns(
        {"draw": piece_hash, "pool": pmod(piece_hash, lit(num_pools))}
    )
    schema = (
        pieces.select(*_PIECE_COLUMNS, "source")
        .schema.add("bin", "long")
        .add("offset", "long")
        .toNullable()
    )
    return pooled.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, rules), schema
    )


def with_piece_texts(pieces: DataFrame, docs: DataFrame) -> DataFrame:
    """Add a `text` column with each piece's words joined by spaces. Piece sizes must be measured in words."""
    spans = pieces.groupBy("doc_id").agg(
        collect_set(struct("start", "size")).alias("cuts")
    )

    def extract_spans(all_words: Column) -> Column:
        def with_text(span: Column) -> Column:
            span_words = F.slice(
                all_words, span["start"].cast("int") + 1, span["size"].cast("int")
            )
            return span.withField("text", array_join(span_words, " "))

        return transform("cuts", with_text)

    texts = texts_by_id(docs).join(hint_shuffle_join(spans), "doc_id")
    span_texts = texts.select("doc_id", inline_outer(let(words("text"), extract_spans)))
    joined = pieces.join(
        hint_shuffle_join(span_texts), ["doc_id", "start", "size"], "left"
    )
    return joined.select(*pieces.columns, "text")


def build_sequences(pieces: DataFrame) -> DataFrame:
    """Build one training sequence (`size`, `pieces`, `text`) per `bin` from the output of `with_piece_texts`.

    `pieces` lists each piece's `offset`, `size`, `doc_id`, `copy` and `start` in order, so a trainer can
    mask attention across documents. `text` joins the piece texts with spaces, skipping empty and null
    ones. A bin only ever contains pieces from a single pool, which bounds their number.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "size", "doc_id", "copy", "start", "text"))
    )
    bins = pieces.groupBy("bin").agg(
        F.sum("size").alias("size"), sorted_pieces.alias("ordered")
    )
    piece_metadata = transform("ordered", lambda piece: piece.dropFields("text"))
    text = array_join(array_remove(col("ordered")["text"], ""), " ")
    return bins.select(
        "bin", "size", piece_metadata.alias("pieces"), text.alias("text")
    )


def _explode_copies(copy_counts: DataFrame, block_size: int) -> DataFrame:
    """Explode each row into `count` rows numbered by `copy`, repartitioning in blocks as counts can be very large."""
    last_copy = col("count") - 1
    blocks = copy_counts.withColumn(
        "first", explode(sequence(lit(0), last_copy, lit(block_size)))
    )
    copy_idx = explode(
        sequence("first", least(col("first") + (block_size - 1), last_copy))
    )
    return blocks.repartition("doc_id", "first").withColumn("copy", copy_idx)


@dataclass
class _Bin:
    """An open bin. The `sources` and `clusters` bitmaps mark those that have reached their limit in it."""

    sources: int = 0
    clusters: int = 0
    pieces: Counter = field(default_factory=Counter)
    tokens: Counter = field(default_factory=Counter)

    def allows(self, source_bit: int, cluster_bit: int) -> bool:
        return not (self.sources & source_bit or self.clusters & cluster_bit)

    def take(
        self,
        size: int,
        source_bit: int,
        cluster_bit: int,
        max_pieces: int,
        token_quota: float,
    ) -> None:
        self.clusters |= cluster_bit
        self.pieces[source_bit] += 1
        self.tokens[source_bit] += size
        if (
            self.pieces[source_bit] >= max_pieces
            and self.tokens[source_bit] >= token_quota
        ):
            self.sources |= source_bit


def _bits(values: pa.ChunkedArray, sizes: list[int]) -> list[int]:
    """Encode each distinct value in the pool as a single-bit mask, using 0 for nulls and empty pieces."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [
        1 << code if size and code is not None else 0
        for code, size in zip(codes, sizes)
    ]


def _pack_pool(pool: pa.Table, rules: PackingRules) -> pa.Table:
    pool = pool.sort_by([("size", "descending"), ("draw", "ascending")])
    sizes = pool["size"].to_pylist()
    source_bits = _bits(pool["source"], sizes)
    source_tokens = Counter()
    for source_bit, size in zip(source_bits, sizes):
        source_tokens[source_bit] += size
    quota_ratio = rules.source_headroom * rules.capacity / max(sum(sizes), 1)
    base_bin_id = pool["pool"][0].as_py() << 32
    bins: list[_Bin] = []
    bins_by_free_space: list[tuple[int, int]] = []
    bin_ids, offsets = [], []
    for size, source_bit, cluster_bit in zip(
        sizes, source_bits, _bits(pool["cluster"], sizes)
    ):
        candidates = range(
            bisect_left(bins_by_free_space, (size, 0)), len(bins_by_free_space)
        )
        best_fit = next(
            (
                i
                for i in candidates
                if bins[bins_by_free_space[i][1]].allows(source_bit, cluster_bit)
            ),
            None,
        )
        if best_fit is None:
            free_space, bin_idx = rules.capacity, len(bins)
            bins.append(_Bin())
        else:
            free_space, bin_idx = bins_by_free_space.pop(best_fit)
        bins[bin_idx].take(
            size,
            source_bit,
            cluster_bit,
            rules.max_per_source,
            source_tokens[source_bit] * quota_ratio,
        )
        insort(bins_by_free_space, (free_space - size, bin_idx))
        bin_ids.append(base_bin_id + bin_idx)
        offsets.append(rules.capacity - free_space)
    pieces = pool.select([*_PIECE_COLUMNS, "source"])
    return pieces.append_column("bin", pa.array(bin_ids)).append_column(
        "offset", pa.array(offsets)
    )
