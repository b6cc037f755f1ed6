"""The daily job as a stream of searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators.enrichment import Extractor
from jobledger.operators.pacing import Pace
from jobledger.plans.tracking.daily_job import REPLIES, TrackerJob
from jobledger.settings import DEFAULTS, SITE, SearchDefaults, SiteProfile
from jobledger.sources.schemas import CELL_COLUMNS, LISTING_KEY, ROW_KEY
from jobledger.streaming.base import FileStream, Sink


class IncrementalRuns(FileStream):
    """Runs the tracker job on each micro-batch of searches. `options` are forwarded to `TrackerJob`.

    The producer writes a search only after its captures and model replies are in `data_dir`, so those
    are read as static tables. Rows added by one batch are never overwritten by the next.
    """

    name = "incremental_runs"
    source = "searches"

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, **options
    ):
        super().__init__(spark, out_dir)
        self.job = TrackerJob(spark, data_dir, self.out_dir, **options)

    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        return {self.name: (stream_df, self.job.process)}

    def result(self) -> DataFrame:
        return self.job.added_rows().select(
            *LISTING_KEY, *ROW_KEY, "run_id", *CELL_COLUMNS
        )


def incremental_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    extractor: str | Extractor = REPLIES,
    pace: Pace = Pace(),
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Snapshot and upload each new search once, even across restarts.

    Returns all rows added to the tracker so far, each with its source listing.
    """
    stream = IncrementalRuns(
        spark,
        data_dir,
        out_dir,
        extractor=extractor,
        pace=pace,
        site=site,
        defaults=defaults,
    )
    return stream.run(data_dir, landing_dir)
