"""Streams over incoming snapshots. Spark's state store holds the keys, so a micro-batch processes only its own rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
    unix_micros,
    when,
)

from jobledger.functions.dates import to_utc_date, week_start
from jobledger.functions.items import parse_skills
from jobledger.sources.schemas import RECORD_ORDER
from jobledger.sources.tables import Table, VersionName
from jobledger.streaming.base import FileStream, Sink


class NewJobs(FileStream):
    """Maintains the earliest record per sheet and job. An earlier record that arrives late replaces it."""

    name = "new_jobs"
    source = "saved_jobs"
    schema = (
        "sheet_id bigint, job_id string, first_seen timestamp_ntz, "
        "run_id string, title string, company string, url string"
    )

    def __init__(self, spark: SparkSession, out_dir: str | None):
        super().__init__(spark, out_dir)
        self.feed = Table(
            spark,
            f"{self.out_dir}/{self.name}",
            self.schema,
            key=["sheet_id", "job_id"],
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        earliest_record = F.min(struct(*RECORD_ORDER, "title", "company", "url"))
        earliest_per_job = stream_df.groupBy("sheet_id", "job_id").agg(
            earliest_record.alias("first")
        )
        updates = earliest_per_job.select(
            "sheet_id", "job_id", "first.*"
        ).withColumnRenamed("saved_at", "first_seen")
        return {self.name: (updates, self.feed.add)}

    def result(self) -> DataFrame:
        return self.feed.read()


class SkillDemand(FileStream):
    """Exact distinct count of jobs requiring each skill, over sliding windows that start at every midnight.

    The state has one entry per job, skill and week, holding the version of the batch that first covered each
    of that week's windows. It is an aggregate, so a promoted job's rows are combined before the shuffle. Each
    batch adds its newly covered windows to the stored counts, which record its batch ID to make replays
    idempotent. A batch version is the batch timestamp prefixed with the commit count at stream start, so
    versions increase even if the system clock has moved backwards after a restart.
    """

    name = "skill_demand"
    source = "saved_jobs"
    schema = "window_start date, skill string, jobs bigint, batch_id bigint"

    def __init__(self, spark: SparkSession, out_dir: str | None, window_days: int = 7):
        super().__init__(spark, out_dir)
        self.window_days = window_days
        self.counts = Table(
            spark,
            f"{self.out_dir}/{self.name}",
            self.schema,
            key=["window_start", "skill"],
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        commit_count = (
            int(VersionName.of(latest_version).number)
            if (latest_version := self.counts.newest())
            else 0
        )
        batch_version = lit(commit_count).cast(
            "decimal(10,0)"
        ) * 10**18 + unix_micros(current_timestamp())
        last_window_start = to_utc_date("saved_at")
        first_window_start = last_window_start - (self.window_days - 1)
        weeks = sequence(
            week_start(first_window_start),
            week_start(last_window_start),
            expr("INTERVAL 7 DAYS"),
        )
        first_batch_by_day = [
            F.min(
                when(
                    (col("week") + day).between(first_window_start, last_window_start),
                    col("batch"),
                )
            )
            for day in range(7)
        ]
        coverage = (
            stream_df.withColumn("skill", explode(parse_skills("core_requirements")))
            .withColumn("week", explode(weeks))
            .withColumn("batch", batch_version)
            .groupBy("job_id", "skill", "week")
            .agg(
                array(*first_batch_by_day).alias("covered_in"),
                F.max("batch").alias("batch"),
            )
        )
        return {self.name: (coverage, self._count)}

    def result(self) -> DataFrame:
        return self.counts.read().drop("batch_id")

    def _count(self, coverage: DataFrame) -> None:
        windows = coverage.select(
            "skill",
            "week",
            "batch",
            posexplode("covered_in").alias("day", "first_batch"),
        )
        new_windows = windows.where(col("first_batch") == col("batch"))
        increments = new_windows.groupBy(
            (col("week") + col("day")).alias("window_start"), "skill"
        ).count()
        batch_id = lit(self.batch_ids[self.name])
        is_replayed = col("batch_id").eqNullSafe(batch_id)
        updates = increments.join(
            self.counts.read(), list(self.counts.key), "left"
        ).where(~is_replayed)
        self.counts.add(
            updates.withColumns(
                {"jobs": coalesce("jobs", lit(0)) + col("count"), "batch_id": batch_id}
            )
        )


def stream_new_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain a deduplicated feed of new jobs per sheet as snapshots arrive."""
    return NewJobs(spark, out_dir).run(data_dir, landing_dir)


def stream_skill_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    window_days: int = 7,
) -> DataFrame:
    """Maintain a rolling count of jobs requiring each skill as snapshots arrive."""
    return SkillDemand(spark, out_dir, window_days).run(data_dir, landing_dir)
