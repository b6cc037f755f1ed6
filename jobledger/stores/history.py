"""Job change history, updated incrementally from snapshots that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators.skew import adaptive_skew_join
from jobledger.operators.versions import (
    VERSIONED_FIELDS,
    build_job_versions,
    extract_sightings,
)
from jobledger.sources.schemas import RECORD_KEY, string_columns_ddl
from jobledger.sources.scratch import materialize
from jobledger.sources.tables import Table

_VERSION_SCHEMA = (
    f"job_id string, version_no int, {string_columns_ddl(VERSIONED_FIELDS)}, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, sightings bigint"
)
_SIGHTING_SCHEMA = (
    "job_id string, saved_at timestamp_ntz, run_id string, pos int, content_id binary"
)


class JobHistory:
    """Manages `job_history` (SCD Type 2) and `job_sightings`, which holds a content hash for each source record.

    A late-arriving record can split a version in two, so individual sightings are needed to rebuild the history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = Table(
            spark, f"{folder}/job_history", _VERSION_SCHEMA, key=["job_id"]
        )
        self._sightings = Table(spark, f"{folder}/job_sightings", _SIGHTING_SCHEMA)

    def read(self) -> DataFrame:
        """Return the history, with one row per job version."""
        return self._versions.read()

    def add(self, records: DataFrame) -> None:
        """Ingest saved records and rebuild the versions of jobs that have new sightings.

        Sightings are committed last, so the same records are safely reprocessed after an interruption.
        """
        existing = self._sightings.read()
        new_sightings = materialize(
            extract_sightings(records).join(existing, list(RECORD_KEY), "left_anti")
        )
        affected_ids = new_sightings.select("job_id").distinct()
        prior_sightings, versions = (
            adaptive_skew_join(df, affected_ids, ["job_id"], "left_semi")
            for df in (existing, self.read())
        )
        content_columns = ["job_id", *VERSIONED_FIELDS]
        contents = records.select(content_columns).union(
            versions.select(content_columns)
        )
        self._versions.add(
            build_job_versions(new_sightings.unionByName(prior_sightings), contents)
        )
        self._sightings.add(new_sightings)
