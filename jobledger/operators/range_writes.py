"""Group changed tracker cells into rectangular ranges for spreadsheet writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bitwise_not,
    char,
    col,
    concat,
    concat_ws,
    getbit,
    inline,
    lit,
    shiftleft,
    shiftright,
)

from jobledger.operators.ordering import OrderedGroups
from jobledger.operators.skew import adaptive_skew_join
from jobledger.operators.tracker import inert_cell
from jobledger.sources.schemas import CELL_COLUMNS, ROW_KEY

_HEADER_ROWS = 1
_COLUMN_SPAN_KEY = ["sheet_id", "first_column", "last_column"]


def find_changed_spans(df: DataFrame) -> DataFrame:
    """Return one row per maximal span of adjacent changed `cells`, with zero-based `first_column` and `last_column`.

    `changed_cells` is a bitmask in which bit n is set if the row's n-th cell has changed.
    """
    mask = col("changed_cells")
    start = col("first_column")
    end = col("last_column")

    def find_edges(neighbour_mask: Column, name: str) -> Column:
        edge_mask = mask.bitwiseAND(bitwise_not(neighbour_mask))
        return F.filter(
            lit(list(range(len(CELL_COLUMNS)))), lambda i: getbit(edge_mask, i) == 1
        ).alias(name)

    edges = find_edges(shiftleft(mask, 1), "first_column"), find_edges(
        shiftright(mask, 1), "last_column"
    )
    cells = F.slice(
        array(*map(inert_cell, CELL_COLUMNS)), start + 1, end - start + 1
    ).alias("cells")
    return (
        df.where(mask != 0)
        .select("*", inline(arrays_zip(*edges)))
        .select(*ROW_KEY, start, end, cells)
    )


def build_range_writes(df: DataFrame) -> DataFrame:
    """Return the spans from `find_changed_spans` with their write's `first_row` and `cell_range`, such as 'A5:P9'.

    A write is a maximal run of spans covering the same columns in consecutive rows. Runs are found with the
    gaps-and-islands technique: the row number minus the running span count is constant within a run. Even a
    write covering an entire sheet does not have to be processed by a single task.
    """
    numbered = (
        OrderedGroups.of(find_changed_spans(df), _COLUMN_SPAN_KEY, ["row_no"])
        .scan(totals={"turn": lit(1)})
        .rows
    )
    spans = numbered.withColumn("write", col("row_no") - col("turn"))
    write_key = [*_COLUMN_SPAN_KEY, "write"]
    row_bounds = spans.groupBy(write_key).agg(
        F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row")
    )
    cell_range = concat_ws(
        ":",
        _cell_address("first_column", "first_row"),
        _cell_address("last_column", "last_row"),
    )
    spans_with_range = adaptive_skew_join(
        spans, row_bounds.withColumn("cell_range", cell_range), write_key
    )
    return spans_with_range.select(
        *ROW_KEY, "cell_range", "cells", "first_row", "first_column"
    )


def _cell_address(column: str, row_no: str) -> Column:
    return concat(
        char(col(column) + ord("A")), (col(row_no) + _HEADER_ROWS).cast("string")
    )
