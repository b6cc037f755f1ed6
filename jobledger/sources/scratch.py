"""Intermediate results, stored in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from jobledger.concurrency import run_concurrently
from jobledger.session import is_local, session_defaults
from jobledger.sources import files

# A step's shuffle files are no longer needed once its output is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    """Return a temporary folder for local sessions with no checkpoint folder, without changing the Spark config."""
    return tempfile.mkdtemp(prefix="jobledger-")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing else uses, under `<spark.checkpoint.dir>/jobledger/<application id>`."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark).rstrip('/')}/jobledger/{app_id}/{prefix}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if set, otherwise a new scratch path for a trial run."""
    return out_dir or scratch_path(spark, "output")


def materialize(rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Write `rows` to Parquet and read them back so they are computed only once.

    This truncates the lineage and, unlike caching, allows downstream column pruning and gives the planner
    accurate size statistics.
    """
    return _store(rows, scratch_path(rows.sparkSession, "step"), rows_per_file)


def _store(rows: DataFrame, path: str, rows_per_file: int = 0) -> DataFrame:
    with session_defaults(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


class IterationCheckpointer:
    """Checkpoints the state of an iterative computation, keeping only the latest checkpoint on disk."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._newest: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state, then delete this instance's previous checkpoint."""
        path = scratch_path(self._spark, "step")
        checkpointed = _store(rows, path)
        if self._newest:
            file_system, previous_path = files.resolve_hadoop_path(
                self._spark, self._newest
            )
            file_system.delete(previous_path, True)
        self._newest = path
        return checkpointed
