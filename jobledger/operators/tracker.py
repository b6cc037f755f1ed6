"""Tracker sheet transformations: mapping jobs to cells, and numbering, upserting and compacting rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    floor,
    lit,
    max_by,
    regexp_replace,
    row_number,
    struct,
    transform,
    try_element_at,
    typeof,
    upper,
    when,
)

from jobledger.functions.columns import let
from jobledger.functions.dates import posted_date_label
from jobledger.functions.text import blank_to_null, is_filled, null_to_blank
from jobledger.operators.ordering import OrderedGroups, number_rows
from jobledger.operators.skew import salted_join, adaptive_skew_join
from jobledger.settings import SITE, SiteProfile
from jobledger.sources.schemas import (
    CELL_COLUMNS,
    HEADERS,
    LISTING_ORDER,
    TEXT_CELL_COLUMNS,
    header_to_column_name,
)

KEPT = "kept"
APPENDED = "appended"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Cells populated from the site. The others identify the row or are maintained by the sheet owner.
SCRAPED_CELLS = (
    "posted_date",
    "company",
    "role",
    "city",
    "salary",
    "core_requirements",
)

_ROWS_PER_PART = 10_000
_CELL_BITMASKS = {name: 1 << index for index, name in enumerate(CELL_COLUMNS)}


def standard_mapping(site: SiteProfile = SITE) -> dict[str, Column]:
    """Map each header to its value in a new row. Unmapped headers are left for the owner to fill in."""
    return {
        "Apply": lit(False),
        "Posted Date": posted_date_label("posted"),
        "Company": col("company"),
        "Role": col("title"),
        "City": col("location"),
        "Source": lit(site.source_label),
        "Salary": col("salary"),
        "Core Requirements": col("core_requirements"),
        "URL": col("url"),
    }


def tracker_rows(
    jobs: DataFrame,
    mapping: Mapping[str, Column],
    keep_cols: Sequence[str],
    headers: Sequence[str] = HEADERS,
) -> DataFrame:
    """Select `keep_cols`, then one column per header holding its mapped value, or '' if unmapped."""
    return jobs.select(
        *keep_cols,
        *(
            mapping.get(header, lit("")).alias(header_to_column_name(header))
            for header in headers
        ),
    )


def filter_known_sheets(df: DataFrame, sheets: DataFrame) -> DataFrame:
    """Keep the rows whose `sheet_id` exists in `sheets`."""
    return adaptive_skew_join(df, sheets, ["sheet_id"], "left_semi")


def failed_uploads(uploads: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the uploads whose sheet does not exist, with `reason` set to 'unknown_sheet'."""
    return adaptive_skew_join(uploads, sheets, ["sheet_id"], "left_anti").withColumn(
        "reason", lit("unknown_sheet")
    )


def build_tracker_rows(
    jobs: DataFrame,
    sheets: DataFrame,
    site: SiteProfile = SITE,
    order: Sequence[str] = LISTING_ORDER,
) -> DataFrame:
    """Map the jobs of known sheets to the standard layout, keeping `sheet_id`, `run_id` and the `order` columns."""
    return filter_known_sheets(
        tracker_rows(jobs, standard_mapping(site), ["sheet_id", "run_id", *order]),
        sheets,
    )


def cell_text(value: Column) -> Column:
    """Format a value as spreadsheet text, with booleans as TRUE and FALSE."""
    text = value.cast("string")
    return when(typeof(value) == "boolean", upper(text)).otherwise(text)


def inert_cell(cell: str) -> Column:
    """Format a cell as text, escaping a leading =, +, - or @ with an apostrophe to prevent formula injection."""
    return regexp_replace(null_to_blank(cell_text(col(cell))), r"\A([=+\-@])", "'$1")


def apply_owner_layout(
    jobs: DataFrame, sheets: DataFrame, mapping: Mapping[str, Column]
) -> DataFrame:
    """Add `cells` to the jobs of known sheets: one string per header, in that sheet's header order."""
    values = create_map(
        *(
            item
            for header, value in mapping.items()
            for item in (lit(header), cell_text(value))
        )
    )
    layouts = sheets.select(
        "sheet_id", coalesce("headers", lit(list(HEADERS))).alias("_headers")
    )

    def build_cells(values_by_header: Column) -> Column:
        return transform(
            "_headers",
            lambda header: when(
                header.isin(*mapping), try_element_at(values_by_header, header)
            ).otherwise(""),
        )

    cells = let(values.cast("map<string, string>"), build_cells)
    return (
        adaptive_skew_join(jobs, layouts, ["sheet_id"])
        .withColumn("cells", cells)
        .drop("_headers")
    )


def has_company() -> Column:
    """Check that `company` is non-empty, which usually marks a row in use. Uploads start after the last such row."""
    return is_filled("company")


def find_next_free_row(
    tracker: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return `next_row` per non-empty sheet: one past the last row matching `condition` (by default, any row)."""
    matching_row_no = (
        col("row_no") if condition is None else when(condition, col("row_no"))
    )
    return tracker.groupBy("sheet_id").agg(
        (coalesce(F.max(matching_row_no), lit(0)) + 1).alias("next_row")
    )


def summarize_upload_positions(sheets: DataFrame, tracker: DataFrame) -> DataFrame:
    """Report where each sheet's next upload starts, where its rows end, and how many used rows lie in between."""
    bounds = find_next_free_row(tracker, has_company()).join(
        find_next_free_row(tracker).withColumnRenamed("next_row", "after_last"),
        "sheet_id",
    )
    in_use = col("apply") | is_filled(concat_ws("", *TEXT_CELL_COLUMNS))
    rows_without_company = tracker.where(~has_company() & in_use).select(
        "sheet_id", "row_no"
    )
    at_risk_counts = (
        salted_join(rows_without_company, bounds, ["sheet_id"], spread_by=["row_no"])
        .where(col("row_no") >= col("next_row"))
        .groupBy("sheet_id")
        .agg(count("*").alias("rows_at_risk"))
    )
    summary = (
        sheets.select("sheet_id")
        .join(bounds, "sheet_id", "left")
        .join(at_risk_counts, "sheet_id", "left")
    )
    return summary.fillna({"next_row": 1, "after_last": 1, "rows_at_risk": 0})


def assign_row_numbers(
    df: DataFrame, next_rows: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Add a consecutive `row_no`, starting at each sheet's `next_row`, or at 1 if it has none.

    The `order` columns must be non-null and the last must be an integer. Rows are numbered within small
    window partitions, such as result pages, and only the partition counts are sorted to compute offsets.
    The input is read twice and shuffled once.
    """
    partition_cols = ["sheet_id", *order[:-1], "_block"]
    df = df.withColumn("_block", floor(col(order[-1]) / _ROWS_PER_PART))
    counts = df.groupBy(*partition_cols).count().join(next_rows, "sheet_id", "left")
    running_totals = (
        OrderedGroups.of(counts, partition_cols[:1], partition_cols[1:])
        .scan(totals={"end": col("count")})
        .rows
    )
    offsets = running_totals.select(
        *partition_cols,
        (coalesce("next_row", lit(1)) - 1 + col("end") - col("count")).alias("row_no"),
    )
    local_row_no = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(order[-1])
    )
    return (
        df.join(offsets, partition_cols)
        .withColumn("row_no", col("row_no") + local_row_no)
        .drop("_block")
    )


def deduplicate_by_url(df: DataFrame) -> DataFrame:
    """Keep the last row in listing order for each sheet and URL."""
    value_cols = [name for name in df.columns if name not in ("sheet_id", "url")]
    deduplicated = df.groupBy("sheet_id", "url").agg(
        max_by(struct(*value_cols), struct(*LISTING_ORDER)).alias("last")
    )
    return deduplicated.select("sheet_id", "url", "last.*")


def upsert_by_url(tracker: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows to upsert, each with its `action`. `incoming` must have one row per sheet and URL.

    Matched rows take the non-empty scraped cells and keep the owner's edits. New jobs are appended after
    the sheet's last row, used or not. Bit n of `changed_cells` is set if the n-th cell is new or has changed.
    """
    join_keys = ["sheet_id", "url"]
    updates = incoming.select(*join_keys, struct(*SCRAPED_CELLS).alias("fresh"))
    merged_cells = {
        name: coalesce(blank_to_null(col("fresh")[name]), name)
        for name in SCRAPED_CELLS
    }
    change_mask = sum(
        when(new_value.eqNullSafe(col(name)), 0).otherwise(_CELL_BITMASKS[name])
        for name, new_value in merged_cells.items()
    )
    matched = salted_join(
        tracker, updates, join_keys, spread_by=["row_no"]
    ).withColumns(
        {
            **merged_cells,
            "action": when(change_mask == 0, UNCHANGED).otherwise(UPDATED),
            "changed_cells": change_mask,
        }
    )
    new_jobs = incoming.join(
        tracker.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    inserted = assign_row_numbers(
        new_jobs, find_next_free_row(tracker), LISTING_ORDER
    ).withColumns(
        {"action": lit(INSERTED), "changed_cells": lit(sum(_CELL_BITMASKS.values()))}
    )
    return matched.drop("fresh").unionByName(inserted, allowMissingColumns=True)


def sheet_job_key() -> list[Column]:
    """Return the grouping key for a sheet's jobs: rows are grouped by URL, and rows without one stay separate."""
    return [
        col("sheet_id"),
        blank_to_null("url").alias("job_url"),
        when(~is_filled("url"), col("row_no")).alias("lone_row"),
    ]


def compact_sheets(tracker: DataFrame) -> DataFrame:
    """Deduplicate each sheet to one row per job and renumber the rows.

    Each text cell takes its latest non-empty value, and `apply` is true if it is set on any duplicate.
    """

    def get_latest_non_empty(name: str) -> Column:
        return null_to_blank(max_by(name, when(is_filled(name), col("row_no")))).alias(
            name
        )

    jobs = tracker.groupBy(*sheet_job_key()).agg(
        F.min("row_no").alias("first_row_no"),
        count("*").alias("copies"),
        (count_if("apply") > 0).alias("apply"),
        *map(get_latest_non_empty, TEXT_CELL_COLUMNS),
    )
    output_cols = ("first_row_no", "copies", *CELL_COLUMNS)
    numbered = number_rows(
        jobs.select("sheet_id", *output_cols), ["sheet_id"], ["first_row_no"], "row_no"
    )
    return numbered.select("sheet_id", "row_no", *output_cols)
