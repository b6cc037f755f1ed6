"""Line deduplication against an LSM-style index of line hashes, using only DataFrame operations.

The index records the first document to contain each line. Each batch of documents is anti-joined with the
stored sorted runs using a sort-merge join, and the remaining hashes become a new run. Once a level has
`fanout` runs, they are compacted into one run at the next level, so a batch reads a logarithmic number of
runs and a hash is rewritten a logarithmic number of times. Runs use the same bucketing, so they are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from jobledger.functions.columns import let
from jobledger.llm.corpus import WHITESPACE, deduplicate_by_key, estimate_num_partitions
from jobledger.operators.skew import hint_shuffle_join, adaptive_skew_join
from jobledger.session import session_defaults
from jobledger.sources.scratch import materialize, scratch_path
from jobledger.sources.tables import VersionedFolder

MIN_KEY_LENGTH = 10
_HASHES_PER_BUCKET = 4_000_000
_RUN_SCHEMA = "line_hash binary, doc_id bigint"

# Lets a sort-merge join reuse a run's stored sort order instead of sorting it again.
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class Run(NamedTuple):
    """The hashes added by batches `first` through `last`, stored in `buckets` sorted files."""

    first: int
    last: int
    buckets: int
    folder: str


class LineIndex:
    """A persistent index at `path` that maps each `line_hash` seen so far to the `doc_id` that owns it.

    A line is owned by the lowest `doc_id` in the first batch that contains it. Runs are immutable and
    committed atomically, so the index can be reopened at any time. Only a single writer is supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int, fanout: int = 2):
        if fanout < 2:
            raise ValueError("A compaction merges at least two runs")
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self.buckets = buckets
        self.fanout = fanout

    def runs(self) -> list[Run]:
        """Return the runs that have not been superseded by a compaction, newest first."""
        active_runs: list[Run] = []
        for version, label in zip(self.versions.newest_first(), self.versions.labels()):
            run = Run(*map(int, label.split("x")), self.versions.folder_of(version))
            if not active_runs or run.last < active_runs[-1].first:
                active_runs.append(run)
        return active_runs

    def dedupe(self, docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
        """Index one batch of documents and return it as `dedupe_lines` does. Replaying a batch is safe."""
        docs = deduplicate_by_key(docs)
        lines = materialize(_hashed_lines(docs, min_length))
        return _keep_owned_lines(docs, lines, self.add(lines))

    def add(self, lines: DataFrame) -> DataFrame:
        """Write the hashes in `lines` not already owned by another document as a new run, and return its rows."""
        runs = self.runs()
        candidates = (
            lines.groupBy("line_hash")
            .agg(F.min("doc_id").alias("doc_id"))
            .repartition(self.buckets, "line_hash")
        )
        for run in runs:
            existing = self._read(run).toDF("known_hash", "owner")
            has_other_owner = (col("line_hash") == col("known_hash")) & (
                col("doc_id") != col("owner")
            )
            candidates = candidates.join(
                existing.hint("merge"), has_other_owner, "left_anti"
            )
        batch_id = runs[0].last + 1 if runs else 0
        new_run = self._write(candidates, batch_id, batch_id)
        self._compact([new_run, *runs])
        return self.spark.read.schema(_RUN_SCHEMA).parquet(new_run.folder)

    def _compact(self, runs: list[Run]) -> None:
        """Merge the newest `fanout` runs while they are at the same level, i.e. span the same number of batches."""
        while (
            len(newest := runs[: self.fanout]) == self.fanout
            and len({run.last - run.first for run in newest}) == 1
        ):
            merged = reduce(_merge_runs, map(self._read, newest))
            runs = [
                self._write(merged, newest[-1].first, newest[0].last),
                *runs[self.fanout :],
            ]

    def _write(self, hashes: DataFrame, first: int, last: int) -> Run:
        def write_run(path: str) -> None:
            writer = hashes.write.bucketBy(self.buckets, "line_hash").sortBy(
                "line_hash"
            )
            with self._external_table() as table_name, session_defaults(
                self.spark, _BUCKET_ORDERING_CONF
            ):
                writer.saveAsTable(table_name, format="parquet", path=path)

        return Run(
            first,
            last,
            self.buckets,
            self.versions.commit(write_run, f"{first}x{last}x{self.buckets}"),
        )

    def _read(self, run: Run) -> DataFrame:
        bucket_spec = (
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS"
        )
        with self._external_table() as table_name:
            ddl = (
                f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet {bucket_spec}"
            )
            self.spark.sql(ddl + " LOCATION {folder}", folder=run.folder)
            return self.spark.table(table_name)

    @contextmanager
    def _external_table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its files in place.

        The table is needed because Spark only reads bucketing metadata from the catalog.
        """
        table_name = f"line_run_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _merge_runs(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Merge two runs bucket by bucket. A hash is in both only after a replayed batch, with the same owner."""
    merged = newer.join(
        older.toDF("line_hash", "owner").hint("merge"), "line_hash", "full"
    )
    return merged.select("line_hash", coalesce("owner", "doc_id").alias("doc_id"))


def dedupe_lines(
    docs: DataFrame, *, min_length: int = MIN_KEY_LENGTH, batches: int = 3
) -> DataFrame:
    """Drop each line that also appears in a document with a lower `doc_id`.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z. Lines
    shorter than `min_length` code points after trimming are always kept, as are repeats within the
    document that owns the line. The corpus is added to a new `LineIndex` in `batches` ranges of `doc_id`;
    the number of batches does not affect the result.

    Returns `docs` with the retained lines as `text`, plus `n_lines` (the original count) and `n_dropped`,
    overwriting any existing columns with those names. A null or empty text counts as one empty line and is
    left unchanged. Rows are deduplicated with `deduplicate_by_key`, and empty input produces empty output.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_key(docs)
    lines = materialize(_hashed_lines(docs, min_length))
    quantiles = [batch_id / batches for batch_id in range(1, batches + 1)]
    num_lines, upper_bounds = lines.agg(
        count("*"), percentile_approx("doc_id", quantiles)
    ).first()
    boundaries = sorted(set((upper_bounds or [])[:-1]))
    batch_id = sum(
        ((col("doc_id") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    index = LineIndex(
        spark,
        scratch_path(spark, "line-index"),
        estimate_num_partitions(lines, num_lines, _HASHES_PER_BUCKET),
    )
    owners = [index.add(lines.where(batch_id == i)) for i in range(len(boundaries) + 1)]
    return _keep_owned_lines(docs, lines, reduce(DataFrame.union, owners))


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return `doc_id`, `line_no` and a 128-bit `line_hash` for each line of at least `min_length` after trimming."""
    lines = docs.select(
        col("doc_id").cast("long"),
        posexplode(split("text", "\n")).alias("line_no", "line"),
    )
    stripped = btrim("line", lit(WHITESPACE))
    line_hash = unhex(substring(sha2(_lower_ascii(stripped), 256), 1, 32))
    return lines.where(length(stripped) >= min_length).select(
        "doc_id", "line_no", line_hash.alias("line_hash")
    )


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ASCII text uses `lower`, which gives the same result and is several times faster."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, letters.upper(), letters)
    )


def _keep_owned_lines(
    docs: DataFrame, lines: DataFrame, owners: DataFrame
) -> DataFrame:
    duplicate_lines = adaptive_skew_join(
        lines, owners, ["line_hash", "doc_id"], "left_anti"
    )
    dropped_by_doc = duplicate_lines.groupBy("doc_id").agg(
        collect_list("line_no").alias("dropped")
    )
    joined = docs.select(struct("*").alias("doc")).join(
        hint_shuffle_join(dropped_by_doc), col("doc.doc_id") == col("doc_id"), "left"
    )
    text = col("doc.text")

    def remove_dropped_lines(doc_lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(doc_lines) - 1), "dropped"
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: doc_lines[line_no]), "\n"
        )

    updated_columns = {
        "text": when(isnull("dropped"), text).otherwise(
            let(split(text, "\n"), remove_dropped_lines)
        ),
        "n_lines": coalesce(array_size(split(text, "\n")), lit(1)).cast("long"),
        "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("long"),
    }
    columns = {name: col("doc")[name] for name in docs.columns} | updated_columns
    return joined.select(*(value.alias(name) for name, value in columns.items()))
