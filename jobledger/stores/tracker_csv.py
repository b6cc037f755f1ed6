"""Export of tracker sheets as CSV files that a spreadsheet can import safely.

Output is partitioned as `sheet_id=<id>/part=<n>`, with one file per part. Splitting a large sheet into
parts spreads it across tasks and keeps each file within spreadsheet size limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, floor, monotonically_increasing_id, row_number

from jobledger.functions.text import null_to_blank
from jobledger.operators.ordering import number_rows
from jobledger.operators.skew import get_shuffle_partitions
from jobledger.operators.tracker import inert_cell
from jobledger.sources.schemas import CELL_COLUMNS, HEADERS

LINES_PER_FILE = 100_000

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_sheets(
    tracker: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write each sheet's rows to CSV in order, with the 16 standard headers."""
    part = floor((col("line_no") - 1) / lines_per_file)
    lines = number_rows(
        tracker.select("sheet_id", "row_no", *CELL_COLUMNS),
        ["sheet_id"],
        ["row_no"],
        "line_no",
    )
    sorted_lines = (
        lines.withColumn("part", part)
        .repartition(get_shuffle_partitions(tracker), "sheet_id", "part")
        .sortWithinPartitions("sheet_id", "part", "line_no")
        .select(
            "sheet_id",
            "part",
            *(
                inert_cell(cell).alias(header)
                for cell, header in zip(CELL_COLUMNS, HEADERS)
            ),
        )
    )
    writer = sorted_lines.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=0
    )
    writer.partitionBy("sheet_id", "part").csv(folder)


def read_sheets(
    spark: SparkSession, folder: str, lines_per_file: int = LINES_PER_FILE
) -> DataFrame:
    """Read the exported cells, deriving `sheet_id` and `line_no` from each record's partition and position."""
    schema = (
        ", ".join(f"`{header}` string" for header in HEADERS)
        + ", sheet_id bigint, part bigint"
    )
    # Multiline CSV files are not splittable, so the generated IDs increase in record order within each file.
    records = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
        .csv(folder)
    )
    records = records.withColumn("read_order", monotonically_increasing_id())
    line_in_file = row_number().over(
        Window.partitionBy("sheet_id", "part").orderBy("read_order")
    )
    return records.select(
        "sheet_id",
        (col("part") * lines_per_file + line_in_file).alias("line_no"),
        *(
            null_to_blank(header).alias(cell)
            for cell, header in zip(CELL_COLUMNS, HEADERS)
        ),
    )
