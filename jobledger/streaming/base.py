"""Shared streaming infrastructure: the file source, checkpoints, and backfill by replaying a stored table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from functools import reduce
from typing import ClassVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from jobledger.functions.dates import epoch_seconds
from jobledger.session import use_stream_defaults
from jobledger.sources.inputs import read_input
from jobledger.sources.schemas import INPUT_SCHEMAS
from jobledger.sources.scratch import resolve_output_folder

Sink = tuple[DataFrame, Callable[[DataFrame], object]]
"""A streaming DataFrame and the handler for the rows that each micro-batch adds or updates."""

SOURCE_FILE = "source_file"
MAX_FILES_PER_BATCH = 10_000
REPLAY_DELIVERIES = 3
LANDED_ROW_GROUP_BYTES = 4 << 20

_EVENT_TIME_COLUMNS = {
    "searches": "started_at",
    "captures": "captured_at",
    "saved_jobs": "saved_at",
}


def with_source_file(stream_df: DataFrame) -> DataFrame:
    """Add each row's source file path, so that large columns can be dropped and reread later."""
    return stream_df.withColumn(SOURCE_FILE, col("_metadata.file_path"))


def split_into_deliveries(
    tables: Mapping[str, DataFrame], count: int = REPLAY_DELIVERIES
) -> list[dict[str, DataFrame]]:
    """Split the named input tables at shared event-time boundaries into roughly equal deliveries, oldest first."""
    seconds = {name: epoch_seconds(_EVENT_TIME_COLUMNS[name]) for name in tables}
    all_seconds = reduce(
        DataFrame.union,
        (df.select(seconds[name].alias("second")) for name, df in tables.items()),
    )
    bounds = all_seconds.approxQuantile(
        "second", [index / count for index in range(1, count)], 0.01
    )

    def get_split(name: str, index: int) -> DataFrame:
        return tables[name].where(
            sum(((seconds[name] > bound).cast("int") for bound in bounds), lit(0))
            == index
        )

    return [
        {name: get_split(name, index) for name in tables}
        for index in range(len(bounds) + 1)
    ]


def write_to_landing(df: DataFrame, folder: str) -> None:
    """Append a delivery to a landing folder, using small row groups so that many tasks can read one file.

    The rows in one time range come from few input files, which would otherwise limit parsing parallelism.
    """
    df.write.mode("append").option(
        "parquet.block.size", LANDED_ROW_GROUP_BYTES
    ).parquet(folder)


class FileStream(ABC):
    """Base class for jobs that stream the input table `source` from a folder of Parquet files."""

    name: ClassVar[str]
    source: ClassVar[str]

    def __init__(self, spark: SparkSession, out_dir: str | None):
        self.spark = spark
        self.out_dir = resolve_output_folder(spark, out_dir)
        self.batch_ids: dict[str, int] = {}

    @abstractmethod
    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        """Return the job's sinks by name. Each has its own checkpoint, and its current batch ID in `batch_ids`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    def follow(self, source: str, folder: str, max_files: int) -> DataFrame:
        """Read an input table as a stream of the files landing in `folder`."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[source]).option(
            "maxFilesPerTrigger", max_files
        )
        # Effectively disable the age limit, so files copied in with an old modification time are still processed.
        return reader.option("maxFileAge", "36500d").parquet(folder)

    def arrivals(self, landing_dir: str, max_files: int) -> DataFrame:
        """Return the input stream passed to `sinks`."""
        return self.follow(self.source, landing_dir, max_files)

    def start(
        self, landing_dir: str, max_files: int = MAX_FILES_PER_BATCH, **trigger
    ) -> list[StreamingQuery]:
        """Start or resume streaming from `landing_dir`, with an optional trigger like `processingTime="1 minute"`."""
        sinks = self.sinks(self.arrivals(landing_dir, max_files))
        with use_stream_defaults(self.spark):
            return [
                self._start_sink(name, *sink, trigger) for name, sink in sinks.items()
            ]

    def catch_up(self, landing_dir: str, max_files: int = MAX_FILES_PER_BATCH) -> None:
        """Process the files that have landed since the checkpoint, then stop."""
        queries = self.start(landing_dir, max_files, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def replay(self, df: DataFrame, num_deliveries: int = REPLAY_DELIVERIES) -> None:
        """Backfill by landing `df` in roughly equal deliveries, oldest first, resuming the stream after each."""
        landing_dir = f"{self.out_dir}/landing/{self.name}"
        for delivery in split_into_deliveries({self.source: df}, num_deliveries):
            write_to_landing(delivery[self.source], landing_dir)
            self.catch_up(landing_dir)

    def run(self, data_dir: str, landing_dir: str | None) -> DataFrame:
        """Process new files in `landing_dir` if given, otherwise replay the table in `data_dir`. Return the result."""
        if landing_dir:
            self.catch_up(landing_dir)
        else:
            self.replay(read_input(self.spark, data_dir, self.source))
        return self.result()

    def reread(self, df: DataFrame) -> DataFrame:
        """Reread the source files of `df`. Only paths are collected to the driver, which lists them for any scan."""
        paths = [unquote(uri) for (uri,) in df.select(SOURCE_FILE).distinct().collect()]
        return self.spark.read.schema(INPUT_SCHEMAS[self.source]).parquet(*paths)

    def _start_sink(
        self, name: str, stream_df: DataFrame, handler: Callable, trigger: dict
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.batch_ids[name] = batch_id
            handler(batch_df)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        writer = writer.option(
            "checkpointLocation", f"{self.out_dir}/checkpoints/{name}"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()
