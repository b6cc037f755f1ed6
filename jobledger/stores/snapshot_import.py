"""Import of legacy snapshot files, each a pretty-printed JSON array of job records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    size,
    url_decode,
    when,
)

from jobledger.functions.columns import once
from jobledger.functions.dates import parse_snapshot_timestamp
from jobledger.functions.json_values import json_text, parse_document
from jobledger.sources.files import list_input_files
from jobledger.sources.schemas import INPUT_SCHEMAS, RECORD_FIELDS, string_columns_ddl
from jobledger.sources.tables import Table

OK, EMPTY, BROKEN = "ok", "empty", "broken"
NO_POSITION = -1

_ELEMENTS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}:variant' for name in RECORD_FIELDS)}>>"
)
_IMPORTED_RECORD_SCHEMA = f"file_path string, pos int, status string, sheet_id bigint, saved_at timestamp_ntz, {string_columns_ddl(RECORD_FIELDS)}"


def _normalize_file_uri(uri_col: str) -> Column:
    """Percent-decode a file URI and normalize an empty host from `scheme:///` to `scheme:/`."""
    normalized_uri = regexp_replace(uri_col, r"^(\w+):///", "$1:/")
    return url_decode(replace(normalized_uri, lit("+"), lit("%2B"))).alias("file_path")


def read_snapshot_folder(
    spark: SparkSession, folder: str, sheet_id: int | None = None
) -> DataFrame:
    """Recursively read the UTF-8 `.json` files under `folder` as `file_path`, `sheet_id` and `content`."""
    raw_files = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    contents = raw_files.select(
        _normalize_file_uri("_metadata.file_path"), col("content").cast("string")
    )
    # The scan skips zero-byte files, but they count as corrupt snapshots, so get them from Spark's file listing.
    listed_files = list_input_files(raw_files).select(_normalize_file_uri("uri"))
    files = listed_files.join(contents, "file_path", "left").fillna({"content": ""})
    return files.select(
        "file_path", lit(sheet_id).cast("bigint").alias("sheet_id"), "content"
    )


def with_file_status(files: DataFrame) -> DataFrame:
    """Add `elements` and `status`, which is 'broken' unless the content is one complete JSON array of objects."""
    all_objects = forall("elements", lambda element: element.isNotNull())
    status = when(size("elements") == 0, EMPTY).when(all_objects, OK).otherwise(BROKEN)
    return files.withColumn(
        "elements", once(parse_document("content", _ELEMENTS_SCHEMA))
    ).withColumn("status", status)


def snapshot_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per record. An empty or corrupt file yields one row with `pos` -1 and null fields."""
    elements = posexplode_outer(when(col("status") == OK, col("elements"))).alias(
        "pos", "element"
    )
    return files.select("*", elements).select(
        "file_path",
        coalesce("pos", lit(NO_POSITION)).alias("pos"),
        "status",
        "sheet_id",
        parse_snapshot_timestamp("file_path").alias("saved_at"),
        *(json_text(col("element")[name]).alias(name) for name in RECORD_FIELDS),
    )


class SnapshotImport:
    """Manages the `snapshot_records` table and `broken_snapshots`, which quarantines corrupt files in full."""

    def __init__(self, spark: SparkSession, folder: str):
        self.records = Table(
            spark, f"{folder}/snapshot_records", _IMPORTED_RECORD_SCHEMA
        )
        self.quarantine = Table(
            spark,
            f"{folder}/broken_snapshots",
            INPUT_SCHEMAS["snapshot_files"],
            key=["file_path"],
        )

    def load(self, files: DataFrame) -> None:
        """Import the files not yet imported. Corrupt files are retried, as they may have been repaired."""
        parsed = with_file_status(self._not_imported(files))
        self.records.add(snapshot_records(parsed.where(col("status") != BROKEN)))
        self.quarantine.add(self._not_imported(files))

    def read(self) -> DataFrame:
        """Return all imported records, plus one row for each file that is still corrupt."""
        placeholder_cols = {
            "status": lit(BROKEN),
            "elements": lit(None).cast(_ELEMENTS_SCHEMA),
        }
        corrupt_files = self._not_imported(self.quarantine.read()).withColumns(
            placeholder_cols
        )
        return self.records.read().unionByName(snapshot_records(corrupt_files))

    def _not_imported(self, files: DataFrame) -> DataFrame:
        first_rows = self.records.read().where(col("pos") <= 0)
        return files.join(first_rows, "file_path", "left_anti")
