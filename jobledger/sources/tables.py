"""Versioned outputs with atomic commits on plain files.

Each write goes to a new numbered folder and becomes visible only once its commit marker exists. Readers
never see a partial write, and existing files are never overwritten or deleted. Each output supports
one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from jobledger.operators.skew import lookup_join
from jobledger.sources import files

log = logging.getLogger(__name__)

VERSION = "version"
COMMIT_MARKER = "_COMMITTED"
MAX_UNMERGED_VERSIONS = 32
ROWS_PER_CLUSTERED_PAGE = 1000

# A compacted version of kind `from<number>` replaces all versions from that number up to its own.
_FULL, _DELTA, _MERGED = "full", "delta", "from"
_DELETED = "_deleted"


class VersionName(NamedTuple):
    """The components of a version name. `attempt` is unique across versions."""

    number: str
    kind: str
    label: str
    attempt: str

    @classmethod
    def of(cls, version: str) -> VersionName:
        return cls(*version.split("."))

    @property
    def first_number(self) -> str:
        return (
            self.kind.removeprefix(_MERGED)
            if self.kind.startswith(_MERGED)
            else self.number
        )


class VersionedFolder:
    """Manages an output's committed versions, stored in `version=<number>.<kind>.<label>.<attempt>` folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def newest_first(self) -> Iterator[str]:
        """Iterate over committed version names, newest first. Commit markers are checked lazily."""
        return filter(self._is_committed, self._attempts())

    def _attempts(self) -> Iterator[str]:
        return (
            name.partition("=")[2]
            for name in files.list_names_descending(
                self.spark, self.path, f"{VERSION}="
            )
        )

    def _is_committed(self, version: str) -> bool:
        return files.exists(self.spark, f"{self.folder_of(version)}/{COMMIT_MARKER}")

    def newest(self) -> str | None:
        """Return the name of the latest version, or None if nothing has been committed."""
        return next(self.newest_first(), None)

    def labels(self) -> list[str]:
        """Return the labels of all committed versions."""
        return [VersionName.of(version).label for version in self.newest_first()]

    def newest_label(self) -> str | None:
        """Return the label of the latest version, or None if nothing has been committed."""
        return (version := self.newest()) and VersionName.of(version).label

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.newest() is not None

    def folder_of(self, version: str) -> str:
        """Return the folder path for `version`."""
        return f"{self.path}/{VERSION}={version}"

    def latest(self) -> str:
        """Return the folder path of the latest version."""
        version = self.newest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        return self.folder_of(version)

    def commit(
        self, write_fn: Callable[[str], object], label: str = "write", kind: str = _FULL
    ) -> str:
        """Call `write_fn` on a new folder, commit it as the latest version and return its path."""
        if not label.isalnum():
            raise ValueError(
                f"A version label holds only letters and digits: {label!r}"
            )
        base_version = self.newest()
        number = int(VersionName.of(base_version).number) + 1 if base_version else 1
        folder = self.folder_of(
            ".".join(VersionName(f"{number:09d}", kind, label, uuid4().hex[:8]))
        )
        write_fn(folder)
        if self.newest() != base_version:
            raise RuntimeError(
                f"Another job has written to {self.path} in the meantime"
            )
        files.create_marker(self.spark, f"{folder}/{COMMIT_MARKER}")
        log.info("Committed %s", folder)
        return folder


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class Table(VersionedFolder):
    """A merge-on-read Parquet table consisting of the latest full version plus subsequent deltas.

    With a `key`, new rows supersede all earlier rows with the same key, so upserts are idempotent and
    write only the changes. Key columns must not be null. With `compact`, long chains of deltas are
    compacted to keep reads fast. Compaction is size-tiered: only versions of similar size are merged,
    so small deltas never trigger a rewrite of a large table. With `cluster_by`, rows are sorted by those
    columns and stored in small Parquet pages, so filters on the first column can skip most other data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str] = (),
        *,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        compact: bool = True,
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = tuple(key)
        self.partition_by = tuple(partition_by)
        self.cluster_by = tuple(cluster_by)
        self.compact = compact

    def replace(self, rows: DataFrame, label: str = "write") -> DataFrame:
        """Replace the table's contents with `rows` and return the stored rows."""
        return self._store(rows, label, _FULL)

    def add(
        self,
        rows: DataFrame,
        label: str = "write",
        *,
        deleting: DataFrame | None = None,
    ) -> DataFrame:
        """Append `rows`, or upsert them if the table has a key, and return the stored rows.

        Existing rows whose key appears in `deleting` are deleted in the same commit.
        """
        if (
            self.compact
            and len(live_versions := self._live_versions()) > MAX_UNMERGED_VERSIONS
        ):
            self._merge_newest(live_versions)
        if deleting is not None:
            tombstones = deleting.select(*self.key, lit(True).alias(_DELETED))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        return self._store(rows, label, _DELTA)

    def read(
        self, filter_fn: Callable[[DataFrame], DataFrame] = _identity
    ) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame.

        `filter_fn` is applied to every scan, so for each key it must keep either all rows or none.
        """
        return _drop_deleted_rows(self._current(self._live_versions(), filter_fn)).drop(
            VERSION
        )

    def read_in_place(self) -> DataFrame:
        """Read the table, comparing keys first to avoid shuffling full rows. Suits wide, rarely superseded rows."""
        versions = self._live_versions()
        rows = self._scan(versions)
        if self.key and len(versions) > 1:
            keys = rows.select(*self.key, VERSION).distinct()
            newest = F.max(VERSION).over(Window.partitionBy(*self.key))
            superseded = (
                keys.withColumn("_newest", newest)
                .where(col(VERSION) < col("_newest"))
                .drop("_newest")
            )
            rows = lookup_join(rows, superseded, keys.columns, "left_anti").select(
                rows.columns
            )
        return _drop_deleted_rows(rows).drop(VERSION)

    def read_with_version(self) -> DataFrame:
        """Return a snapshot of the table, including the `version` that contains each row."""
        return _drop_deleted_rows(self._current(self._live_versions()))

    def read_versions(self, versions: Sequence[str]) -> DataFrame:
        """Return the rows written by `versions`, including superseded rows, with a `version` column."""
        return _drop_deleted_rows(self._scan(versions))

    def keys_changed_after(self, is_known: Callable[[str], bool]) -> DataFrame | None:
        """Return keys written or deleted since the latest `is_known` version if only deltas follow it, else None."""
        later_versions = []
        for version in self.newest_first():
            if is_known(version):
                return self._scan(later_versions).select(*self.key)
            if VersionName.of(version).kind != _DELTA:
                break
            later_versions.append(version)
        return None

    def _scan(self, versions: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(_DELETED, "boolean")
            .add(VERSION, "string")
        )
        if not versions:
            return self.spark.createDataFrame([], schema).limit(0)
        folders = [self.folder_of(version) for version in versions]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _current(
        self,
        versions: Sequence[str],
        filter_fn: Callable[[DataFrame], DataFrame] = _identity,
    ) -> DataFrame:
        """Return the rows and tombstones in `versions` that are not superseded within those versions."""
        if not self.key or len(versions) < 2:
            return filter_fn(self._scan(versions))
        # The latest version cannot be superseded, so its rows bypass the anti-join.
        rows = filter_fn(self._scan(versions[:-1]))
        latest_rows = filter_fn(self._scan(versions[-1:]))
        newer_keys = (
            filter_fn(self._scan(versions[1:])).select(*self.key, VERSION).distinct()
        )
        same_key = [col(f"stored.{name}") == col(f"newer.{name}") for name in self.key]
        is_superseded = [*same_key, col(f"stored.{VERSION}") < col(f"newer.{VERSION}")]
        return (
            rows.alias("stored")
            .join(newer_keys.alias("newer"), is_superseded, "left_anti")
            .unionByName(latest_rows)
        )

    def _live_versions(self) -> list[str]:
        """Return the latest full version and any later versions not replaced by compaction, oldest first."""
        live_versions, merged_from = [], None
        for version in self._attempts():
            name = VersionName.of(version)
            if (merged_from and name.number >= merged_from) or not self._is_committed(
                version
            ):
                continue
            live_versions.append(version)
            if name.kind == _FULL:
                break
            merged_from = name.first_number
        return live_versions[::-1]

    def _merge_newest(self, versions: Sequence[str]) -> None:
        """Compact the newer half of `versions`, adding older ones while each is no larger than all newer combined."""
        sizes = [
            files.size(self.spark, self.folder_of(version)) for version in versions
        ]
        start = len(versions) // 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        if start:
            self._store(
                self._current(versions[start:]),
                "compaction",
                _MERGED + VersionName.of(versions[start]).first_number,
            )
        else:
            self.replace(self.read(), "compaction")

    def _store(self, rows: DataFrame, label: str, kind: str) -> DataFrame:
        casts = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self.schema
        ]
        rows = rows.selectExpr(*casts, *{_DELETED}.intersection(rows.columns))
        options = {}
        if self.cluster_by:
            # Deltas are not worth a shuffle; they are range-partitioned later, during compaction.
            rows = rows if kind == _DELTA else rows.repartitionByRange(*self.cluster_by)
            rows = rows.sortWithinPartitions(*self.cluster_by)
            options = {"parquet.page.row.count.limit": ROWS_PER_CLUSTERED_PAGE}
        writer = rows.write.options(**options).partitionBy(*self.partition_by)
        schema = StructType(list(self.schema)).add(_DELETED, "boolean")
        return _drop_deleted_rows(
            self.spark.read.schema(schema).parquet(
                self.commit(writer.parquet, label, kind)
            )
        )


def _drop_deleted_rows(rows: DataFrame) -> DataFrame:
    return rows.where(isnull(_DELETED)).drop(_DELETED)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at `path` with `rows` and return the stored rows."""
    return Table(rows.sparkSession, path, rows.schema).replace(rows)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version published at `path`."""
    return spark.read.parquet(VersionedFolder(spark, path).latest())
