"""Outbox of range writes that propagate tracker merges to the live sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobledger.operators.range_writes import build_range_writes
from jobledger.sources.tables import Table, VersionName
from jobledger.stores.tracker import TrackerStore

_SHEET_WRITE_SCHEMA = (
    "batch bigint, sheet_id bigint, row_no bigint, cell_range string, cells array<string>, "
    "first_row bigint, first_column int"
)
_SEND_ORDER_COLUMNS = ("sheet_id", "batch", "first_row", "first_column", "row_no")
_PUBLISHED_MERGE = "publish"


class SheetOutbox:
    """Manages the `sheet_writes` table in a folder: one `batch` of writes per merge, numbered by tracker version.

    Each merge records its changed cells in the tracker, and the writes are derived from that record. If a run is
    interrupted between the two steps, the next call stores the missing writes. No batch is stored twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spans = Table(
            spark,
            f"{folder}/sheet_writes",
            _SHEET_WRITE_SCHEMA,
            cluster_by=_SEND_ORDER_COLUMNS,
        )

    def merge_and_store(self, tracker: TrackerStore, rows: DataFrame) -> DataFrame:
        """Merge `rows` into the tracker, then store and return writes for published merges not yet in the outbox."""
        labels = (
            VersionName.of(version).label for version in self._spans.newest_first()
        )
        last_stored_batch = int(next(filter(str.isdigit, labels), 0))
        tracker.merge(rows, _PUBLISHED_MERGE)
        for batch, merged_rows in tracker.writes_after(
            last_stored_batch, _PUBLISHED_MERGE
        ):
            writes = build_range_writes(merged_rows).withColumn("batch", lit(batch))
            self._spans.add(writes.hint("rebalance", "sheet_id"), str(batch))
        return self.read(after=last_stored_batch)

    def read(self, after: int = 0) -> DataFrame:
        """Return the range writes with a batch number greater than `after`."""
        return self._spans.read().where(col("batch") > after)

    def for_sheet(self, sheet_id: int, after: int = 0) -> DataFrame:
        """Return one sheet's range writes in send order: by batch, then range, then row."""
        return (
            self.read(after)
            .where(col("sheet_id") == sheet_id)
            .orderBy(*_SEND_ORDER_COLUMNS)
        )
