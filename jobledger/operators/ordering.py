"""Running totals and previous/next non-null values over ordered groups of any size.

A plain window processes each group in a single task. Here rows are first range-partitioned into slices
of roughly equal size, and windows run within each slice. Groups that cross a slice boundary are
completed with small carry-over aggregates from the other slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from jobledger.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows sorted ascending (nulls first) by `order`, which must be unique within each group."""

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition `df`. Boundaries are sampled, so the slices are materialized to keep them stable."""
        sliced = df.repartitionByRange(*group_cols, *order_cols).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
        return cls(materialize(sliced), group_cols, order_cols)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows without repartitioning."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(
        self,
        *,
        totals: Mapping[str, Column] | None = None,
        overall: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> OrderedGroups:
        """Add one column per mapping entry, computed over each ordered group.

        `totals` are running sums that include the current row, and `overall` are sums over the whole group.
        `previous` and `following` are the nearest non-null values before and after the current row.
        """
        slice_window = Window.partitionBy(*self.group, _SLICE_COLUMN)
        group_window = Window.partitionBy(*self.group)
        slice_aggs, carry_exprs, output_cols = [], [], {}

        for name, value in (totals or {}).items():
            slice_aggs.append(F.sum(value).alias(name))
            carry_exprs.append(
                F.sum(name)
                .over(_preceding_window(group_window, [_SLICE_COLUMN], asc))
                .alias(name)
            )
            running_window = slice_window.orderBy(*self.order).rowsBetween(
                Window.unboundedPreceding, 0
            )
            output_cols[name] = F.sum(value).over(running_window) + coalesce(
                col("_carry")[name], lit(0)
            )

        for name, value in (overall or {}).items():
            slice_aggs.append(F.sum(value).alias(name))
            carry_exprs.append(F.sum(name).over(group_window).alias(name))
            output_cols[name] = coalesce(
                col("_carry")[name], F.sum(value).over(slice_window)
            )

        for values, direction, boundary_agg in (
            (previous, asc, max_by),
            (following, desc, min_by),
        ):
            for name, value in (values or {}).items():
                slice_aggs.append(
                    boundary_agg(
                        value, when(value.isNotNull(), struct(*self.order))
                    ).alias(name)
                )
                carry_exprs.append(
                    last(name, True)
                    .over(_preceding_window(group_window, [_SLICE_COLUMN], direction))
                    .alias(name)
                )
                nearest_in_slice = last(value, True).over(
                    _preceding_window(slice_window, self.order, direction)
                )
                output_cols[name] = coalesce(nearest_in_slice, col("_carry")[name])

        # Only a slice's first and last groups can span slices, so at most two rows per slice are broadcast.
        join_key = struct(*self.group, _SLICE_COLUMN)
        carry_df = (
            self.sliced.groupBy(*self.group, _SLICE_COLUMN)
            .agg(*slice_aggs)
            .select(
                join_key.alias("_part"),
                count("*").over(group_window).alias("_slices"),
                *carry_exprs,
            )
            .where(col("_slices") > 1)
            .select("_part", struct(*output_cols).alias("_carry"))
        )
        joined = self.sliced.join(broadcast(carry_df), join_key == col("_part"), "left")
        return replace(
            self, sliced=joined.withColumns(output_cols).drop("_part", "_carry")
        )


def _preceding_window(
    window: WindowSpec, order_cols: Sequence[str], direction
) -> WindowSpec:
    """Return a window over all rows strictly before the current row when sorted in `direction`."""
    return window.orderBy(*map(direction, order_cols)).rowsBetween(
        Window.unboundedPreceding, -1
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a bigint column `output_col` that numbers each group's rows consecutively from 1."""
    return (
        OrderedGroups.of(df, group_cols, order_cols)
        .scan(totals={output_col: lit(1)})
        .rows
    )
