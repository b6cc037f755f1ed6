"""Per-sheet metadata for planning uploads without scanning the tracker rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from jobledger.operators.pruning import Transform
from jobledger.operators.skew import adaptive_skew_join
from jobledger.operators.tracker import has_company
from jobledger.sources.tables import Table

_UPLOAD_KEY = ("sheet_id", "run_id", "search_id")
_INDEX_SCHEMA = (
    "sheet_id bigint, run_id string, search_id bigint, listings array<struct<page:int,pos:int>>, "
    "last_row bigint, last_with_company bigint, last_scraped bigint, stamp string"
)
_STAMP_PREFIX = "for"


class UploadIndex:
    """Index of the uploaded listings and last row numbers per sheet, run and search.

    Each commit has an ID (`stamp`) that also appears in the name of the matching tracker version. After
    any other tracker change, or a failure between the two commits, the IDs differ and the changed sheets
    are reindexed. The index can therefore be stale, but staleness is always detected before use.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._entries = Table(
            spark,
            path,
            _INDEX_SCHEMA,
            key=("sheet_id", "stamp"),
            cluster_by=_UPLOAD_KEY,
        )

    def describes(self, tracker_version: str) -> bool:
        """Return whether the index is in sync with `tracker_version`."""
        label = self._entries.newest_label() or ""
        return (
            label.startswith(_STAMP_PREFIX)
            and label.removeprefix(_STAMP_PREFIX) in tracker_version
        )

    def rebuild(self, rows: DataFrame, commit_id: str) -> None:
        """Rebuild the index from `rows`. A row with a null `row_no` counts as uploaded but occupies no position."""
        self._entries.replace(
            _build_index_entries(rows, commit_id), _STAMP_PREFIX + commit_id
        )

    def refresh(self, rows: DataFrame, sheet_filter: Transform, commit_id: str) -> None:
        """Rebuild the entries of the selected sheets from all their rows. Other sheets are unchanged."""
        stale_keys = (
            self._entries.read(sheet_filter).select(*self._entries.key).distinct()
        )
        self._entries.add(
            _build_index_entries(rows, commit_id),
            _STAMP_PREFIX + commit_id,
            deleting=stale_keys,
        )

    def add(self, rows: DataFrame, commit_id: str) -> None:
        """Index the rows of a new upload."""
        self._entries.add(
            _build_index_entries(rows, commit_id), _STAMP_PREFIX + commit_id
        )

    def not_uploaded(
        self, rows: DataFrame, sheet_filter: Transform, *, by_listing: bool
    ) -> DataFrame:
        """Return the rows never uploaded to their sheet, matching on listing if `by_listing` and on run otherwise."""
        entries = self._entries.read(sheet_filter)
        if not by_listing:
            join_keys = ["sheet_id", "run_id"]
            return adaptive_skew_join(
                rows, entries.select(join_keys).distinct(), join_keys, "left_anti"
            )
        searches = entries.select(col("search_id").alias("uploaded_by"), "listings")
        join_cond = (col("search_id") == col("uploaded_by")) & array_contains(
            "listings", struct("page", "pos")
        )
        return rows.join(searches, join_cond, "left_anti")

    def ends(self, sheet_filter: Transform, *, below_scraped: bool) -> DataFrame:
        """Return each non-empty sheet's `last_row`, and the `next_row` after its last row with a company.

        With `below_scraped`, `next_row` also comes after every row scraped by this pipeline.
        """
        last_used = (
            greatest("last_with_company", "last_scraped")
            if below_scraped
            else col("last_with_company")
        )
        next_row = (coalesce(F.max(last_used), lit(0)) + 1).alias("next_row")
        return (
            self._entries.read(sheet_filter)
            .groupBy("sheet_id")
            .agg(F.max("last_row").alias("last_row"), next_row)
        )


def _build_index_entries(rows: DataFrame, commit_id: str) -> DataFrame:
    was_scraped = isnotnull("search_id")
    row_no = col("row_no")
    return rows.groupBy(*_UPLOAD_KEY).agg(
        collect_list(when(was_scraped, struct("page", "pos"))).alias("listings"),
        F.max(row_no).alias("last_row"),
        F.max(when(has_company(), row_no)).alias("last_with_company"),
        F.max(when(was_scraped, row_no)).alias("last_scraped"),
        lit(commit_id).alias("stamp"),
    )
