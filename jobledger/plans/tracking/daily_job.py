"""The main job, which transforms captured pages into JSON snapshots and new rows in each owner's tracker sheet."""

from __future__ import annotations

import logging
from functools import cached_property, reduce
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobledger.concurrency import run_concurrently
from jobledger.models.extractor import load_or_train_extractor
from jobledger.models.rulebook import Rulebook, load_adopted_rules
from jobledger.operators import details, enrichment, inference, reuse, tracker
from jobledger.operators.crawl import Crawl, CrawlResult, find_early_stops, run_summary
from jobledger.operators.enrichment import Extractor
from jobledger.operators.pacing import Pace
from jobledger.operators.pruning import Transform, make_key_filter
from jobledger.operators.spelling import SpellingTolerance
from jobledger.session import use_small_file_splits
from jobledger.settings import DEFAULTS, SITE, SearchDefaults, SiteProfile
from jobledger.sources.inputs import read_input, read_inputs
from jobledger.sources.schemas import (
    CELL_COLUMNS,
    LISTING_KEY_SCHEMA,
    LISTING_ORDER,
    ROW_KEY,
)
from jobledger.sources.scratch import materialize, resolve_output_folder
from jobledger.sources.tables import Table
from jobledger.stores.pages import read_pages_if_current
from jobledger.stores.selectors import SelectorStore
from jobledger.stores.snapshots import SnapshotStore
from jobledger.stores.tracker import TrackerStore, is_merged_job

log = logging.getLogger(__name__)

BUILT_IN_EXTRACTORS = ("replies", "rules", "tolerant", "extended", "learned")
REPLIES, RULES, TOLERANT, EXTENDED, LEARNED = BUILT_IN_EXTRACTORS

_FAILURE_SCHEMA = (
    f"stage string, {LISTING_KEY_SCHEMA}, run_id string, subject string, reason string"
)
_SUMMARY_SCHEMA = (
    "search_id bigint, run_id string, pages_accepted int, stop_reason string, "
    "collected bigint, no_id bigint, failed bigint, succeeded bigint"
)


class TrackerJob:
    """Runs the scraping, enrichment, snapshot and upload stages for batches of searches.

    Maintains `snapshots`, `tracker`, `replaced_rows`, `failures` (pages, details, model calls and uploads)
    and `search_summary` under `out_dir`. The summary is written last and marks a search as complete.
    All earlier steps are idempotent, so an interrupted job can safely be rerun. If `out_dir` contains
    an up-to-date page table, it is read instead of the raw captures.

    `extractor` is 'replies' (recorded model responses), 'rules', 'tolerant' (rules with fuzzy matching),
    'extended' (rules plus those adopted by `learn_rules` in `out_dir`), 'learned' (the trained extractor
    in `out_dir`), a model factory given as 'module:function', or any `Extractor`. Model calls are
    rate-limited by `pace`, and descriptions that failed in an earlier batch are retried.

    With `reuse_answers`, exact or near duplicates of a description in `saved_jobs` reuse its response.
    With `learned_markers`, the learned selectors in `out_dir` are the fallback for missing markers.
    Uploads start after a sheet's last row with a company and after all rows previously added by this job.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        *,
        extractor: str | Extractor = REPLIES,
        pace: Pace = Pace(),
        reuse_answers: bool = False,
        learned_markers: bool = False,
        site: SiteProfile = SITE,
        defaults: SearchDefaults = DEFAULTS,
    ):
        if isinstance(extractor, str) and extractor not in BUILT_IN_EXTRACTORS:
            if ":" not in extractor:
                raise ValueError(
                    f"extractor must be in {BUILT_IN_EXTRACTORS} or 'module:function', not {extractor!r}"
                )
            response_cache = inference.answers_table(spark, f"{out_dir}/model_answers")
            model_options = {
                "model_name": extractor,
                "retry_failed": True,
                "pace": pace,
            }
            extractor = enrichment.make_model_extractor(
                resolve_name(extractor), response_cache, **model_options
            )
        self._spark = spark
        self._data_dir = data_dir
        self._out_dir = out_dir
        self._extractor = extractor
        self._reuse_answers = reuse_answers
        self._defaults = defaults
        self._site = (
            SelectorStore(spark, out_dir).profile(site) if learned_markers else site
        )
        self.snapshots = SnapshotStore(spark, f"{out_dir}/snapshots")
        self.failures = Table(
            spark, f"{out_dir}/failures", _FAILURE_SCHEMA, key=["search_id"]
        )
        self.summary = Table(
            spark,
            f"{out_dir}/search_summary",
            _SUMMARY_SCHEMA,
            cluster_by=["search_id"],
        )

    @cached_property
    def tracker(self) -> TrackerStore:
        """The tracker store, initialized lazily."""
        return TrackerStore(self._spark, self._data_dir, self._out_dir)

    def process(self, searches: DataFrame) -> None:
        """Process the searches that have not been completed yet."""
        pending = self._not_done(searches.distinct())
        if pending.isEmpty():
            log.info("No new searches")
            return
        run_filter = make_key_filter(pending, "run_id")
        crawl = self._crawl(pending, run_filter)
        # A batch's pages span few files and are parsed without a shuffle, so use small splits for parallelism.
        with use_small_file_splits(self._spark), use_small_file_splits(
            pending.sparkSession
        ):
            *_, extractor = run_concurrently(
                self._spark,
                lambda: crawl.details,
                lambda: crawl.search_pages,
                lambda: self.tracker,
                lambda: self._extractor_for(run_filter),
            )
        self._save(CrawlResult(pending, crawl.search_pages, crawl.looked_up), extractor)

    def process_scraped(self, crawl_result: CrawlResult) -> None:
        """Like `process`, but for searches whose pages the caller has already selected and parsed."""
        pending = self._not_done(crawl_result.searches)
        if pending_count := pending.count():
            stages = crawl_result[1:]
            if pending_count < crawl_result.searches.count():
                stages = [
                    stage.join(pending, "search_id", "left_semi") for stage in stages
                ]
            self._save(
                CrawlResult(pending, *stages),
                self._extractor_for(make_key_filter(pending, "run_id")),
            )

    def added_rows(self) -> DataFrame:
        """Return the tracker rows added by searches processed so far, excluding jobs recovered later."""
        return self.tracker.read().where(is_merged_job())

    def _not_done(self, searches: DataFrame) -> DataFrame:
        if self.summary.exists():
            searches = searches.join(
                self.summary.read(make_key_filter(searches, "search_id")),
                "search_id",
                "left_anti",
            )
        return materialize(searches)

    def _save(self, crawl_result: CrawlResult, extractor: Extractor) -> None:
        if self._reuse_answers:
            extractor = reuse.make_cached_extractor(self._read("saved_jobs"), extractor)
        jobs = materialize(enrichment.enrich_jobs(crawl_result.jobs, extractor))
        sheets = self._read("sheets")
        rows = tracker.build_tracker_rows(jobs, sheets, self._site)
        upload_plan, *_ = run_concurrently(
            self._spark,
            lambda: self.tracker.plan_upload(rows, LISTING_ORDER),
            lambda: self.snapshots.extend(jobs, crawl_result.searches),
            lambda: self.failures.add(
                _build_failure_report(crawl_result, jobs, sheets)
            ),
        )
        self.tracker.upload(upload_plan)
        self.summary.add(
            run_summary(crawl_result.searches, crawl_result.search_pages, jobs)
        )

    def _read(self, name: str) -> DataFrame:
        return read_input(self._spark, self._data_dir, name)

    def _crawl(self, searches: DataFrame, run_filter: Transform) -> Crawl:
        captures = self._read("captures")
        stored_stages = ["search_pages", "details"]
        pages = read_pages_if_current(captures, self._out_dir, searches)
        return Crawl(
            searches,
            run_filter(captures),
            self._site,
            self._defaults,
            stored_stages,
            pages,
        )

    def _extractor_for(self, run_filter: Transform) -> Extractor:
        if self._extractor == REPLIES:
            return enrichment.make_replay_extractor(
                run_filter(self._read("model_replies"))
            )
        if self._extractor in (RULES, TOLERANT):
            tolerance = SpellingTolerance() if self._extractor == TOLERANT else None
            return enrichment.make_rule_extractor(
                self._read("headings"), self._read("lexicon"), tolerance
            )
        if self._extractor == EXTENDED:
            base_rules = Rulebook(self._read("headings"), self._read("lexicon"))
            return enrichment.make_rule_extractor(
                *base_rules.extended(load_adopted_rules(self._spark, self._out_dir))
            )
        if self._extractor == LEARNED:
            return load_or_train_extractor(
                self._spark, self._data_dir, self._out_dir
            ).answer
        return self._extractor


def _build_failure_report(
    crawl_result: CrawlResult, jobs: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Union all failures, labeled by `stage`. The `subject` is a URL, a job ID or a sheet ID."""
    stages = [
        (
            "search_page",
            find_early_stops(crawl_result.search_pages).withColumnRenamed(
                "status", "reason"
            ),
            "url",
        ),
        ("detail", details.failed_details(crawl_result.looked_up), "link"),
        ("model_call", enrichment.find_failed_model_calls(jobs), "job_id"),
        ("upload", tracker.failed_uploads(crawl_result.searches, sheets), "sheet_id"),
    ]
    failure_dfs = (
        df.withColumns(
            {"stage": lit(stage), "subject": col(subject_col).cast("string")}
        )
        for stage, df, subject_col in stages
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        failure_dfs,
    )


def job_tracker(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    extractor: str | Extractor = REPLIES,
    sync: bool = False,
    reuse_answers: bool = False,
    learned_markers: bool = False,
    pace: Pace = Pace(),
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Transform the searches' captured pages into JSON snapshots and new rows in their tracker sheets.

    Returns the rows added for these searches. See `TrackerJob` for the outputs and options.
    With `sync`, the tracker is first synced with the live sheets from `sheet_reads`.
    """
    options = {
        "extractor": extractor,
        "pace": pace,
        "reuse_answers": reuse_answers,
        "learned_markers": learned_markers,
    }
    job = TrackerJob(
        spark,
        data_dir,
        resolve_output_folder(spark, out_dir),
        **options,
        site=site,
        defaults=defaults,
    )
    if sync:
        job.tracker.sync(*read_inputs(spark, data_dir, "sheet_reads", "saved_jobs"))
    searches = read_input(spark, data_dir, "searches")
    job.process(searches)
    return (
        job.added_rows()
        .join(searches, "search_id", "left_semi")
        .select(*ROW_KEY, "run_id", *CELL_COLUMNS)
    )


def job_tracker_by_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Run the main job with rule-based requirement extraction instead of a hosted model."""
    return job_tracker(
        spark, data_dir, out_dir=out_dir, extractor=RULES, site=site, defaults=defaults
    )
