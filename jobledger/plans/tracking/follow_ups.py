"""Follow-up jobs that recover dropped listings and add model predictions to sheets after the daily run."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from jobledger.concurrency import run_concurrently
from jobledger.functions.items import parse_skills
from jobledger.functions.text import is_filled
from jobledger.models import common, extractor, priority
from jobledger.operators import details, enrichment, recovery, tracker
from jobledger.operators.crawl import Crawl
from jobledger.operators.records import with_skills
from jobledger.operators.skew import adaptive_skew_join
from jobledger.plans.tracking.daily_job import LEARNED, TrackerJob
from jobledger.settings import DEFAULTS, SITE, SearchDefaults, SiteProfile
from jobledger.sources.inputs import read_input, read_inputs
from jobledger.sources.schemas import (
    CELL_COLUMNS,
    JOB_ATTRIBUTES,
    LISTING_KEY,
    LISTING_ORDER,
    ROW_KEY,
)
from jobledger.sources.scratch import materialize, resolve_output_folder
from jobledger.sources.tables import VersionedFolder, publish
from jobledger.stores.snapshots import write_json
from jobledger.stores.tracker import TrackerStore, is_merged_job


def recover_lost_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Recover and upload jobs whose detail fetch failed, using the nearest capture of the same ad.

    Before uploading, writes the jobs as JSON to `recovered_jobs` and records those with unknown sheets in
    `failed_recoveries`. Returns every dropped listing, with its source capture, fields and row number
    where available. No listing is uploaded twice.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    crawl = Crawl.read(spark, data_dir, site, defaults)
    sheets = read_input(spark, data_dir, "sheets")
    dropped = materialize(details.find_dropped_listings(crawl.looked_up).drop("detail"))
    jobs = materialize(
        recovery.recovered_jobs(dropped, crawl.captures, site).withColumn(
            "core_requirements", lit("")
        )
    )
    failed = tracker.failed_uploads(
        jobs.select(*LISTING_KEY, "job_id", "sheet_id"), sheets
    )
    store, *_ = run_concurrently(
        spark,
        lambda: TrackerStore(spark, data_dir, out_dir),
        lambda: VersionedFolder(spark, f"{out_dir}/recovered_jobs").commit(
            lambda folder: write_json(jobs, folder)
        ),
        lambda: publish(failed, f"{out_dir}/failed_recoveries"),
    )
    rows = tracker.build_tracker_rows(jobs, sheets, site).withColumn(
        "recovered", lit(True)
    )
    store.upload(store.plan_upload(rows, LISTING_ORDER))

    key = list(LISTING_KEY)
    with_row_no = dropped.select(*key, "job_id", "sheet_id").join(
        store.read().select(*key, "row_no"), key, "left"
    )
    return with_row_no.join(
        jobs.select(*key, "source_run_id", "source_at", *JOB_ATTRIBUTES), key, "left"
    )


def fill_priority(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Populate blank Priority cells in the stored tracker with model predictions, without uploading rows.

    Loads `priority_model` from `out_dir`, or trains it on which jobs owners checked off if it is missing.
    Returns the full tracker, with a `score` for each row that has a URL.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    store = TrackerStore(spark, data_dir, out_dir)
    sheets = read_input(spark, data_dir, "sheets")
    ranks = priority.rank_jobs(
        priority.load_or_train_model(store.read(), sheets, out_dir),
        store.read(),
        sheets,
    )
    return _fill_priority(store, ranks).select(
        *ROW_KEY, "run_id", *CELL_COLUMNS, "score"
    )


def apply_learned_models(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Run the main job with the trained extractor, then populate every blank Priority cell.

    Each model is trained only if it is missing from `out_dir`. Returns the full tracker, with a `score`
    column and an `appended` flag for rows added by this call. Writes evaluation metrics on held-out jobs
    to `applied_priority_scores` and `applied_requirements_scores`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    original, sheets, searches = read_inputs(
        spark, data_dir, "tracker", "sheets", "searches"
    )
    job = TrackerJob(
        spark, data_dir, out_dir, extractor=LEARNED, site=site, defaults=defaults
    )
    prior_rows = job.added_rows().select(*ROW_KEY, lit(False).alias("appended"))

    def prepare_priority_model() -> tuple[PipelineModel | None, DataFrame]:
        labelled = priority.labelled_jobs(original, sheets)
        return priority.load_or_train_model(
            original, sheets, out_dir, labelled
        ), common.filter_split(labelled, common.TEST)

    (model, test_set), _ = run_concurrently(
        spark, prepare_priority_model, lambda: job.process(searches)
    )
    ranks = priority.rank_jobs(model, job.tracker.read(), sheets)
    test_predictions = test_set.join(ranks, priority.JOB)
    scored, *_ = run_concurrently(
        spark,
        lambda: _fill_priority(job.tracker, ranks),
        lambda: publish(
            priority.area_under_roc(test_predictions),
            f"{out_dir}/applied_priority_scores",
        ),
        lambda: publish(
            _evaluate_on_new_jobs(spark, data_dir, job),
            f"{out_dir}/applied_requirements_scores",
        ),
    )
    appended = coalesce("appended", is_merged_job()).alias("appended")
    return scored.join(prior_rows, list(ROW_KEY), "left").select(
        *ROW_KEY, "run_id", appended, *CELL_COLUMNS, "score"
    )


def _fill_priority(store: TrackerStore, ranks: DataFrame) -> DataFrame:
    missing_priority = adaptive_skew_join(
        store.read().where(~is_filled("priority")), ranks, priority.JOB
    )
    store.update(missing_priority.withColumn("priority", col("level")))
    return adaptive_skew_join(store.read(), ranks, priority.JOB, "left")


def _evaluate_on_new_jobs(
    spark: SparkSession, data_dir: str, job: TrackerJob
) -> DataFrame:
    """Evaluate extracted skills against recorded model responses for uploaded jobs not in `saved_jobs`."""
    saved_jobs, replies, sheets = read_inputs(
        spark, data_dir, "saved_jobs", "model_replies", "sheets"
    )
    uploaded = tracker.filter_known_sheets(job.snapshots.read(), sheets)
    new_jobs = adaptive_skew_join(
        uploaded, saved_jobs.select("job_id").distinct(), ["job_id"], "left_anti"
    )
    predictions = new_jobs.withColumn("predicted", parse_skills("core_requirements"))
    labelled = with_skills(
        enrichment.enrich_jobs(predictions, enrichment.make_replay_extractor(replies))
    )
    return extractor.agreement(labelled.where(size("skills") > 0))
