"""Readers for input tables, stored in one folder as `<name>.parquet` or `<name>.jsonl` files or subfolders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.sources import files
from jobledger.sources.schemas import INPUT_SCHEMAS, ROW_KEY
from jobledger.sources.tables import Table

# Key columns of the input tables that jobs also update.
MAINTAINED_TABLE_KEYS = {"tracker": ROW_KEY, "saved_jobs": ("run_id",)}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. A JSON line that does not match the schema fails the job.

    If the folder contains a job-maintained table with the same name, that newer table is read instead.
    """
    if name in MAINTAINED_TABLE_KEYS:
        table = Table(
            spark,
            f"{data_dir}/{name}",
            INPUT_SCHEMAS[name],
            MAINTAINED_TABLE_KEYS[name],
        )
        if table.exists():
            return table.read()
    reader = spark.read.schema(INPUT_SCHEMAS[name])
    jsonl_path = f"{data_dir}/{name}.jsonl"
    if files.exists(spark, jsonl_path):
        return reader.json(jsonl_path, mode="FAILFAST")
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_input(spark, data_dir, name) for name in names]
