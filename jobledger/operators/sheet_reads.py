"""Reconcile the stored copy of a sheet with a read of the live sheet to pick up its owner's edits."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnull, lit, when

from jobledger.functions.text import null_to_blank
from jobledger.operators import tracker
from jobledger.operators.ordering import number_rows
from jobledger.operators.skew import adaptive_skew_join
from jobledger.sources.schemas import CELL_COLUMNS, ROW_KEY, TEXT_CELL_COLUMNS
from jobledger.sources.scratch import materialize

ADDED = "added"
EDITED = "edited"
REMOVED = "removed"

_OLD_KEY = ["sheet_id", "old_row_no"]


class ReconciliationResult(NamedTuple):
    """Rows present in the read (`shows`), stored rows appended after them (`kept`) and deleted rows (`removed`)."""

    shows: DataFrame
    kept: DataFrame
    removed: DataFrame


def get_unprocessed_reads(
    sheet_reads: DataFrame, processed_reads: DataFrame
) -> DataFrame:
    """Return the distinct rows of each sheet's latest read, if it is newer than that sheet's `processed_reads`."""
    latest = sheet_reads.groupBy("sheet_id").agg(F.max("read_at").alias("read_at"))
    watermarks = processed_reads.groupBy("sheet_id").agg(
        F.max("read_at").alias("known")
    )
    unprocessed = latest.join(watermarks, "sheet_id", "left").where(
        isnull("known") | (col("read_at") > col("known"))
    )
    return adaptive_skew_join(
        sheet_reads, unprocessed, ["sheet_id", "read_at"], "left_semi"
    ).distinct()


def reconcile(
    stored_rows: DataFrame,
    live_rows: DataFrame,
    *,
    is_later: Column,
    may_be_later: Column,
) -> ReconciliationResult:
    """Reconcile `stored_rows` with the `live_rows` from one read per sheet, adding `action` and `old_row_no`.

    Owners sort and delete rows, so rows are matched by URL in order of occurrence. A live row keeps its
    row number and cells, and inherits all other columns from its match. Stored rows newer than the read
    (`is_later`) are excluded from matching and kept. Unmatched rows that satisfy `may_be_later` are also kept.
    """
    old_rows = stored_rows.withColumn("old_row_no", col("row_no")).drop(
        "row_no", "action"
    )
    pairs = materialize(_match_rows(stored_rows.where(~is_later), live_rows))
    matched = pairs.join(
        old_rows.withColumn("_cells", _comparable_cells()).drop(*CELL_COLUMNS), _OLD_KEY
    )
    is_unchanged = col("_cells") == _comparable_cells()
    action = (
        when(isnull("old_row_no"), ADDED)
        .when(is_unchanged, tracker.UNCHANGED)
        .otherwise(EDITED)
    )
    merged = (
        live_rows.select(*ROW_KEY, *CELL_COLUMNS)
        .join(matched, list(ROW_KEY), "left")
        .withColumn("action", action)
    )

    unmatched = old_rows.join(pairs, _OLD_KEY, "left_anti")
    should_retain = is_later | may_be_later
    retained = tracker.assign_row_numbers(
        unmatched.where(should_retain),
        tracker.find_next_free_row(live_rows),
        ["old_row_no"],
    )
    removed = unmatched.where(~should_retain).withColumns(
        {"row_no": col("old_row_no"), "action": lit(REMOVED)}
    )
    return ReconciliationResult(
        merged.drop("_cells"), retained.withColumn("action", lit(tracker.KEPT)), removed
    )


def _comparable_cells() -> Column:
    """Normalize cells for comparison, as a live sheet does not distinguish null from '' or an unchecked checkbox."""
    apply_flag = coalesce("apply", lit(False)).cast("string")
    return array(apply_flag, *map(null_to_blank, TEXT_CELL_COLUMNS))


def _match_rows(stored_rows: DataFrame, live_rows: DataFrame) -> DataFrame:
    keys = (*ROW_KEY, null_to_blank("url").alias("url"))
    combined = stored_rows.select(*keys, lit(False).alias("is_read")).union(
        live_rows.select(*keys, lit(True))
    )
    by_occurrence = number_rows(
        combined, ["sheet_id", "url", "is_read"], ["row_no"], "turn"
    ).groupBy("sheet_id", "url", "turn")
    pairs = by_occurrence.agg(
        F.max(when(col("is_read"), col("row_no"))).alias("row_no"),
        F.max(when(~col("is_read"), col("row_no"))).alias("old_row_no"),
    )
    return pairs.select(*ROW_KEY, "old_row_no").dropna()
