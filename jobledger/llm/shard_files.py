"""Store a sharded corpus as Parquet files sorted by slot, with a manifest for integrity checks.

A shard can be terabytes in size, so it is split into parts of consecutive slots, each written by one task.
Reading a shard's parts in numeric order yields its documents in slot order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    xxhash64,
)

from jobledger.llm.corpus import texts_by_id
from jobledger.sources.tables import VersionedFolder

DOCUMENTS_PER_PART = 100_000

_PARTITION_COLUMNS = ("shard", "part")
_DOCUMENT_SCHEMA = "doc_id bigint, text string, slot bigint, shard int, part bigint"
_MANIFEST_SCHEMA = (
    "shard int, part bigint, documents bigint, text_bytes bigint, checksum bigint"
)


class ShardFiles:
    """Versioned storage under `path` for `documents/shard=<n>/part=<n>` and its `manifest`.

    Documents and manifest are committed together atomically, and earlier versions remain readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)

    def write(
        self,
        docs: DataFrame,
        assignments: DataFrame,
        documents_per_part: int = DOCUMENTS_PER_PART,
    ) -> None:
        """Write each text in `docs` to its `shard` and `slot` in `assignments`, the output of `assign_shards`.

        Null text is preserved. Unassigned documents and assignments with no matching document are skipped.
        Other columns are dropped, and rows are deduplicated with `deduplicate_by_key`.
        """
        if documents_per_part < 1:
            raise ValueError("A part holds at least one document")
        part = floor(col("slot") / documents_per_part).alias("part")
        sharded_docs = texts_by_id(docs).join(
            assignments.select("doc_id", col("slot").cast("long"), "shard", part),
            "doc_id",
        )

        def write_version(version_dir: str) -> None:
            sorted_docs = sharded_docs.repartition(
                *_PARTITION_COLUMNS
            ).sortWithinPartitions(*_PARTITION_COLUMNS, "slot")
            sorted_docs.write.partitionBy(*_PARTITION_COLUMNS).parquet(
                f"{version_dir}/documents"
            )
            _build_manifest(self._documents(version_dir)).write.parquet(
                f"{version_dir}/manifest"
            )

        self.versions.commit(write_version)

    def read(self) -> DataFrame:
        """Read all documents in the latest version. Filters on `shard` or `part` use partition pruning."""
        return self._documents(self.versions.latest())

    def manifest(self) -> DataFrame:
        """Read the manifest: the `documents` count, `text_bytes` and `checksum` for each `shard` and `part`."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.versions.latest()}/manifest"
        )

    def damaged_parts(self) -> DataFrame:
        """Return each `shard` and `part` with missing, modified or extra rows compared with the manifest."""
        combined = self.manifest().union(_build_manifest(self.read()))
        return (
            combined.groupBy(combined.columns)
            .count()
            .where(col("count") == 1)
            .select(*_PARTITION_COLUMNS)
            .distinct()
        )

    def _documents(self, version_dir: str) -> DataFrame:
        return self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(
            f"{version_dir}/documents"
        )


def _build_manifest(documents: DataFrame) -> DataFrame:
    return documents.groupBy(*_PARTITION_COLUMNS).agg(
        count("*").alias("documents"),
        coalesce(F.sum(octet_length("text")), lit(0)).alias("text_bytes"),
        bit_xor(xxhash64("slot", "doc_id", "text")).alias("checksum"),
    )
