"""The model call log, used to reuse successful responses and retry failed calls on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from jobledger.functions.dates import local_day
from jobledger.functions.text import digest, is_filled
from jobledger.operators.enrichment import ANSWERED, FAILED, Extractor, enrich_jobs
from jobledger.sources.schemas import LISTING_ORDER
from jobledger.sources.tables import Table

REUSED = "reused"

# A request has at most one row per day, so its window partition stays small however often the ad is listed.
_REQUEST_KEY = ["model", "request_id"]
_CALL_KEY = [*_REQUEST_KEY, "day"]
_SCHEMA = "model string, request_id binary, day date, outcome string, core_requirements string, model_error string"


def aggregate_daily_requests(jobs: DataFrame) -> DataFrame:
    """Count `listings` per local `day` and description, keeping the first listing's `run_id` and `job_id`."""
    keys = local_day("started_at").alias("day"), digest("full_description").alias(
        "request_id"
    )
    first = min_by(
        struct("run_id", "job_id", "full_description"), struct(*LISTING_ORDER)
    ).alias("first")
    requests = (
        jobs.where(is_filled("full_description"))
        .groupBy(*keys)
        .agg(count("*").alias("listings"), first)
    )
    return requests.select("day", "request_id", "listings", "first.*")


def get_failed_requests(outcomes: DataFrame) -> DataFrame:
    """Return the descriptions whose model call failed on the most recent day they were requested."""
    latest = max_by(
        struct("full_description", "model", "day", "calls", "outcome"), "day"
    ).alias("last")
    return (
        outcomes.groupBy("request_id")
        .agg(latest)
        .select("last.*")
        .where(col("outcome") == FAILED)
        .drop("outcome")
    )


class ModelCallLog:
    """Logs one row per call by `model`, request and `day`. Requests are `aggregate_daily_requests` plus `model`."""

    def __init__(self, spark: SparkSession, path: str):
        self._calls = Table(spark, path, _SCHEMA)

    def due(self, requests: DataFrame) -> DataFrame:
        """Return requests that have neither an earlier successful call nor a same-day call to their model."""
        history = (
            self._calls.read()
            .groupBy(*_REQUEST_KEY)
            .agg(
                collect_set("day").alias("called_on"),
                F.min(when(col("outcome") == ANSWERED, col("day"))).alias(
                    "answered_on"
                ),
            )
        )
        is_handled = array_contains("called_on", col("day")) | (
            col("answered_on") < col("day")
        )
        return (
            requests.join(history, _REQUEST_KEY, "left")
            .where(~is_handled.eqNullSafe(True))
            .select(requests.columns)
        )

    def make(self, requests: DataFrame, extractor: Extractor) -> None:
        """Send pending requests to `extractor` and log each request's calls up to and including its first success.

        If the extractor's calls incur a cost, pass one day at a time in chronological order.
        """
        answered_on = F.min(when(col("outcome") == ANSWERED, col("day"))).over(
            Window.partitionBy(*_REQUEST_KEY)
        )
        replies = enrich_jobs(self.due(requests), extractor).withColumn(
            "answered_on", answered_on
        )
        self._calls.add(
            replies.where(isnull("answered_on") | (col("day") <= col("answered_on")))
        )

    def outcomes(self, requests: DataFrame) -> DataFrame:
        """Return each request's `outcome`, `core_requirements` and cumulative number of `calls` as of that day."""
        running_window = Window.partitionBy(*_REQUEST_KEY).orderBy("day")
        answer = F.first(
            when(col("outcome") == ANSWERED, struct("core_requirements")), True
        ).over(running_window)
        requirements = when(isnull("outcome"), answer["core_requirements"]).otherwise(
            col("core_requirements")
        )
        daily_outcomes = requests.join(self._calls.read(), _CALL_KEY, "full").select(
            "request_id",
            "day",
            "full_description",
            "model",
            "listings",
            coalesce("outcome", lit(REUSED)).alias("outcome"),
            requirements.alias("core_requirements"),
            count("outcome").over(running_window).alias("calls"),
        )
        return daily_outcomes.where(isnotnull("listings"))
