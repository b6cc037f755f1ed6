"""The job catalog: one current row per job, updated incrementally with each batch."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from jobledger.operators.versions import build_catalog_entries, merge_entries
from jobledger.sources.schemas import (
    JOB_FIELDS,
    LISTING_ORDER,
    RECORD_ORDER,
    string_columns_ddl,
)
from jobledger.sources.scratch import materialize
from jobledger.sources.tables import VERSION, Table

_CATALOG_SCHEMA = f"{string_columns_ddl(JOB_FIELDS)}, action string, first_seen timestamp_ntz, last_seen timestamp_ntz, sightings bigint"


class JobCatalog:
    """Manages the `job_catalog` table in a folder, bootstrapping it from `saved_jobs` on first use.

    Merges accumulate sighting counts, so each search must be merged exactly once. Search IDs are logged
    ahead of the merge under its label, and count as merged once a catalog version with that label is committed.
    `saved_searches` also count as merged, since their jobs are already in `saved_jobs`.
    """

    def __init__(
        self,
        folder: str,
        saved_jobs: DataFrame,
        saved_searches: DataFrame | None = None,
    ):
        spark = saved_jobs.sparkSession
        self._entries = Table(
            spark, f"{folder}/job_catalog", _CATALOG_SCHEMA, key=["job_id"]
        )
        self._merges = Table(
            spark, f"{folder}/job_catalog_merges", "search_id bigint, label string"
        )
        self._last_merge: str | None = None
        if not self._entries.exists():
            label = "import" if saved_searches is None else self._note(saved_searches)
            self._entries.replace(
                build_catalog_entries(saved_jobs, RECORD_ORDER).withColumn(
                    "action", lit("kept")
                ),
                label,
            )

    def read(self) -> DataFrame:
        """Return the catalog. `action` reflects this instance's last merge and is 'kept' for all other jobs."""
        action = when(
            col(VERSION).eqNullSafe(self._last_merge), col("action")
        ).otherwise("kept")
        return (
            self._entries.read_with_version().withColumn("action", action).drop(VERSION)
        )

    def unmerged(self, searches: DataFrame) -> DataFrame:
        """Return the searches that have not been merged into the catalog yet."""
        merged_searches = self._merges.read().where(
            col("label").isin(self._entries.labels())
        )
        return searches.join(merged_searches, "search_id", "left_anti")

    def merge(self, jobs: DataFrame, searches: DataFrame) -> None:
        """Merge the jobs found by `searches` in a single commit, skipping searches that were already merged."""
        pending = self.unmerged(searches).select("search_id")
        self._last_merge = None
        if pending.isEmpty():
            return
        incoming = build_catalog_entries(
            materialize(jobs.join(pending, "search_id", "left_semi")), LISTING_ORDER
        )
        self._entries.add(merge_entries(self.read(), incoming), self._note(pending))
        self._last_merge = self._entries.newest()

    def _note(self, searches: DataFrame) -> str:
        label = f"merge{uuid4().hex}"
        self._merges.add(searches.withColumn("label", lit(label)))
        return label
