"""Streams over incoming captures whose results are independent of fetch order within a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from jobledger.concurrency import run_concurrently
from jobledger.functions.dates import hour_start
from jobledger.functions.envelopes import BAD_ENVELOPE
from jobledger.functions.urls import is_job_url, extract_job_id, page_kind
from jobledger.operators import details, pages
from jobledger.operators.pruning import make_key_filter
from jobledger.operators.skew import adaptive_skew_join
from jobledger.settings import SITE, SiteProfile
from jobledger.sources.schemas import DETAIL_FIELDS, string_columns_ddl
from jobledger.sources.scratch import materialize
from jobledger.sources.tables import Table
from jobledger.stores.pages import EnvelopeQuarantine
from jobledger.streaming.base import SOURCE_FILE, FileStream, Sink, with_source_file

_MIN_HTTP_ERROR_STATUS = 400


class FetchHealth(FileStream):
    """Hourly counts of distinct fetches, failures and error pages for each kind of page."""

    name = "fetch_health"
    source = "captures"
    schema = (
        "hour_start timestamp_ntz, page_kind string, "
        "fetches bigint, failed bigint, error_pages bigint, failure_rate double"
    )

    def __init__(
        self, spark: SparkSession, out_dir: str | None, site: SiteProfile = SITE
    ):
        super().__init__(spark, out_dir)
        self.site = site
        self.hours = Table(
            spark,
            f"{self.out_dir}/{self.name}",
            self.schema,
            key=["hour_start", "page_kind"],
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        is_failed = col("html").isNull()
        fetches = pages.with_body_digest(pages.unwrap_responses(stream_df)).select(
            *pages.CAPTURE_KEY,
            is_failed.alias("is_failed"),
            (~is_failed & (col("http_status") >= _MIN_HTTP_ERROR_STATUS)).alias(
                "is_error_page"
            ),
        )
        hourly_metrics = (
            fetches.dropDuplicates(list(pages.CAPTURE_KEY))
            .groupBy(
                hour_start("captured_at").alias("hour_start"),
                page_kind("url", self.site).alias("page_kind"),
            )
            .agg(
                count("*").alias("fetches"),
                count_if("is_failed").alias("failed"),
                count_if("is_error_page").alias("error_pages"),
            )
            .withColumn("failure_rate", col("failed") / col("fetches"))
        )
        return {self.name: (hourly_metrics, self.hours.add)}

    def result(self) -> DataFrame:
        return self.hours.read()


class LatestDetails(FileStream):
    """Maintains each job's latest detail page with at least one parsed field, and quarantines bad envelopes.

    Each row references its capture by digest and source file, so the body can be re-read to break a tie.
    """

    name = "latest_details"
    source = "captures"
    schema = f"job_id string, {pages.CAPTURE_KEY_SCHEMA}, {SOURCE_FILE} string, {string_columns_ddl(DETAIL_FIELDS)}"

    def __init__(
        self, spark: SparkSession, out_dir: str | None, site: SiteProfile = SITE
    ):
        super().__init__(spark, out_dir)
        self.site = site
        self.details = Table(
            spark,
            f"{self.out_dir}/{self.name}",
            self.schema,
            key=["job_id"],
            cluster_by=["job_id"],
        )
        self.quarantine = EnvelopeQuarantine(
            spark, f"{self.out_dir}/{self.name}_bad_envelopes"
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        return {self.name: (with_source_file(stream_df), self._take_in)}

    def result(self) -> DataFrame:
        return self.details.read().select(
            "job_id", "run_id", "captured_at", *DETAIL_FIELDS
        )

    def _take_in(self, captures: DataFrame) -> None:
        """Process a micro-batch, parsing each body once for both the details table and the quarantine."""
        is_bad_envelope = col("error") == BAD_ENVELOPE
        derived_columns = {
            "body": when(is_bad_envelope, col("body")),
            "job_id": extract_job_id("url", self.site),
            "detail": details.extract_fields(
                when(is_job_url("url", self.site), col("html")), self.site
            ),
        }
        parsed = materialize(
            pages.with_body_digest(pages.unwrap_responses(captures))
            .withColumns(derived_columns)
            .drop("html")
        )
        valid_details = parsed.where(~details.has_no_markers(col("detail"))).select(
            "*", "detail.*"
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.add(parsed.where(is_bad_envelope)),
            lambda: self._keep_newest(valid_details),
        )

    def _keep_newest(self, updates: DataFrame) -> None:
        columns = self.details.schema.names
        order_columns = ["captured_at", "run_id"]
        combined = updates.select(columns).unionByName(
            self.details.read(make_key_filter(updates, "job_id"))
        )
        latest_keys = (
            combined.groupBy("job_id")
            .agg(F.max(struct(*order_columns)).alias("newest"))
            .select("job_id", "newest.*")
        )
        candidates = adaptive_skew_join(
            combined, latest_keys, ["job_id", *order_columns], "left_semi"
        )
        ranked = pages.with_tiebreak(
            candidates.dropDuplicates(list(pages.CAPTURE_KEY)),
            self.reread,
            "body_digest",
        )
        latest_details = ranked.groupBy("job_id").agg(
            max_by(struct(*columns), "tiebreak").alias("winner")
        )
        self.details.add(latest_details.select("winner.*"))


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    site: SiteProfile = SITE,
) -> DataFrame:
    """Monitor the fetch proxy with hourly counts of fetches, failures and error pages per page kind."""
    return FetchHealth(spark, out_dir, site).run(data_dir, landing_dir)


def stream_latest_details(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    site: SiteProfile = SITE,
) -> DataFrame:
    """Upsert each job's latest parseable detail page into a table as captures arrive."""
    return LatestDetails(spark, out_dir, site).run(data_dir, landing_dir)
