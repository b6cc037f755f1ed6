"""Reports for tracker sheet owners: job fit, skill gaps, shortlists and application status."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    datediff,
    desc,
    explode,
    lit,
    lower,
    min_by,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from jobledger.functions.columns import once
from jobledger.functions.dates import parse_label_date
from jobledger.functions.items import (
    parse_list_items,
    join_items,
    normalize_skills,
    parse_skills,
)
from jobledger.functions.text import (
    blank_to_null,
    normalize_text,
    is_filled,
    null_to_blank,
)
from jobledger.operators.pages import unwrap_responses
from jobledger.operators.skew import (
    most_frequent,
    salted_join,
    adaptive_skew_join,
    top_per_group,
)
from jobledger.operators.tracker import has_company, sheet_job_key
from jobledger.sources.schemas import ROW_KEY
from jobledger.sources.scratch import materialize

HTTP_OPEN = 200
HTTP_CLOSED = (404, 410)


def ad_status(tracker: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the ad status of each tracker row with a URL, based on the latest conclusive fetch across all runs."""
    checks = unwrap_responses(captures).where(
        col("html").isNotNull() & col("http_status").isin(HTTP_OPEN, *HTTP_CLOSED)
    )
    check = struct("captured_at", (col("http_status") == HTTP_OPEN).alias("open"))
    latest_checks = checks.groupBy("url").agg(F.max(check).alias("check"))
    tracked_urls = tracker.where(is_filled("url")).select(*ROW_KEY, "url")
    status = (
        when(col("check").isNull(), "unknown")
        .when(col("check.open"), "open")
        .otherwise("closed")
    )
    return salted_join(
        tracked_urls, latest_checks, ["url"], "left", spread_by=ROW_KEY
    ).select(
        *ROW_KEY,
        "url",
        status.alias("ad_status"),
        col("check.captured_at").alias("checked_at"),
    )


def with_owner_skills(df: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add the sheet owner's skills as `owned`, defaulting to an empty array for unknown sheets."""
    owners = sheets.select("sheet_id", normalize_skills("skills").alias("owned"))
    joined = adaptive_skew_join(df, owners, ["sheet_id"], "left")
    return joined.withColumn("owned", coalesce("owned", array()))


def requirements_gap(df: DataFrame, sheets: DataFrame) -> DataFrame:
    """Compare `core_requirements` with the owner's skills and add `asked`, `met`, `fit` and `requirements_gap`."""
    unmet_items = F.filter("_items", lambda item: ~array_contains("owned", lower(item)))
    required_count = size("_items")
    met_count = required_count - size("_unmet")
    return (
        with_owner_skills(df, sheets)
        .withColumn("_items", once(parse_list_items("core_requirements")))
        .withColumn("_unmet", once(unmet_items))
        .withColumns(
            {
                "asked": required_count,
                "met": met_count,
                "fit": try_divide(met_count, required_count),
            }
        )
        .withColumn("requirements_gap", join_items("_unmet"))
        .drop("owned", "_items", "_unmet")
    )


def get_tracked_jobs(tracker: DataFrame, *cell_cols: str, pick=F.max) -> DataFrame:
    """Deduplicate tracker rows by sheet and URL, setting `applied` if any of them is ticked.

    `row_no` and `cell_cols` come from the last row, or from the first with `pick=F.min`.
    """
    jobs = (
        tracker.where(is_filled("url"))
        .groupBy("sheet_id", "url")
        .agg(
            (count_if("apply") > 0).alias("applied"),
            pick(struct("row_no", *cell_cols)).alias("row"),
        )
    )
    return jobs.select("sheet_id", "url", "applied", "row.*")


def _age_days(as_of: date) -> Column:
    """Return the days from `posted_date` to `as_of`, or null if the cell is not a valid dd/MM/yyyy date."""
    return datediff(
        lit(as_of.isoformat()).cast("date"), parse_label_date("posted_date")
    )


def build_shortlist(
    tracker: DataFrame, sheets: DataFrame, as_of: date, max_age_days: int, top_k: int
) -> DataFrame:
    """Return each sheet's `top_k` recent, unticked jobs by fit, breaking ties by most recent posting."""
    jobs = get_tracked_jobs(
        tracker, "posted_date", "company", "role", "core_requirements"
    )
    jobs_with_age = jobs.withColumn("age_days", _age_days(as_of))
    recent_jobs = jobs_with_age.where(
        ~col("applied") & col("age_days").between(0, max_age_days)
    )
    matching_jobs = requirements_gap(recent_jobs, sheets).where(col("fit") > 0)
    top_jobs = top_per_group(
        matching_jobs, ["sheet_id"], [desc("fit"), "age_days", "row_no"], top_k
    )
    return top_jobs.select(
        "sheet_id", "place", "row_no", "url", "company", "role", "age_days", "fit"
    )


def refresh_stale_cells(
    tracker: DataFrame, sheets: DataFrame, as_of: date | None
) -> DataFrame:
    """Recompute the Requirements Gap and Age cells and return only the rows that changed.

    A cell is overwritten only if it is blank or still matches the value in the row's `computed` struct.
    """
    computed_cols = ("requirements_gap", "age")
    age_days = _age_days(as_of) if as_of else lit(None)
    recomputed = requirements_gap(
        tracker.withColumn("_before", struct(*computed_cols)), sheets
    )
    recomputed = recomputed.withColumn(
        "age", null_to_blank(when(age_days >= 0, age_days).cast("string"))
    )
    old_values = {name: col("_before")[name] for name in computed_cols}
    updates = {
        name: when(
            ~is_filled(old_values[name]) | (old_values[name] == col("computed")[name]),
            col(name),
        )
        for name in computed_cols
    }
    cells = {name: coalesce(updates[name], old_values[name]) for name in computed_cols}
    updated = recomputed.withColumns(
        {
            **cells,
            "computed": struct(*(updates[name].alias(name) for name in computed_cols)),
        }
    )
    return updated.where(struct(*computed_cols) != col("_before")).select(
        tracker.columns
    )


def repost_warnings(tracker: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Find unticked jobs for vacancies that the sheet owner has already applied to under another URL.

    `vacancies` maps each `url` to its `group_id`. Each warning references the earliest such application.
    """
    jobs = materialize(
        adaptive_skew_join(get_tracked_jobs(tracker, pick=F.min), vacancies, ["url"])
    )
    vacancy_key = ["sheet_id", "group_id"]
    applications = jobs.where("applied").groupBy(*vacancy_key)
    first_applied = applications.agg(
        F.min("row_no").alias("applied_row_no"),
        min_by("url", "row_no").alias("applied_url"),
    )
    reposts = adaptive_skew_join(
        jobs.where(~col("applied")), first_applied, vacancy_key
    )
    return reposts.select(*ROW_KEY, "url", "group_id", "applied_row_no", "applied_url")


def application_summary(tracker: DataFrame) -> DataFrame:
    """Count tracked, ticked and sent jobs per sheet, and find the channel and CV version used for the most jobs."""
    is_job = is_filled("url") | has_company()

    def normalize_cell(col_name: str) -> Column:
        return blank_to_null(normalize_text(col_name))

    jobs = tracker.groupBy(*sheet_job_key(), is_job.alias("is_job")).agg(
        bool_or("apply").alias("ticked"),
        bool_or(normalize_cell("send_via").isNotNull()).alias("sent"),
    )
    counts = jobs.groupBy("sheet_id").agg(
        count_if("is_job").alias("jobs"),
        *(
            count_if(col("is_job") & col(name)).alias(name)
            for name in ("ticked", "sent")
        ),
    )

    metrics = create_map(
        lit("top_channel"),
        normalize_cell("send_via"),
        lit("top_cv"),
        normalize_cell("cv_version"),
    )
    unpivoted = tracker.where(is_job).select(
        *sheet_job_key(), explode(metrics).alias("figure", "value")
    )
    top_values = (
        unpivoted.where(col("value").isNotNull())
        .distinct()
        .groupBy("sheet_id", "figure", "value")
        .count()
        .groupBy("sheet_id")
        .pivot("figure", ["top_channel", "top_cv"])
        .agg(most_frequent("value", "count"))
    )
    return counts.join(top_values, "sheet_id", "left")


def build_learning_plan(
    tracker: DataFrame, sheets: DataFrame, max_steps: int
) -> DataFrame:
    """Greedily select up to `max_steps` skills per sheet, each closing the skill gap for the most remaining jobs.

    Each iteration processes all sheets at once. Jobs with the same gap are aggregated into one weighted row.
    """
    if max_steps < 1:
        raise ValueError("A plan has at least one step")
    missing_skills = sort_array(
        array_except(parse_skills("core_requirements"), "owned")
    )
    jobs = with_owner_skills(get_tracked_jobs(tracker, "core_requirements"), sheets)
    gaps = materialize(
        jobs.groupBy("sheet_id", missing_skills.alias("gap")).agg(
            count("*").alias("jobs")
        )
    )

    steps: list[DataFrame] = []
    remaining = gaps
    for step_no in range(1, max_steps + 1):
        steps.append(
            materialize(_pick_next_skill(remaining).withColumn("step_no", lit(step_no)))
        )
        plan = reduce(DataFrame.unionByName, steps)
        learned = plan.groupBy("sheet_id").agg(collect_list("skill").alias("learned"))
        remaining = adaptive_skew_join(gaps, learned, ["sheet_id"]).withColumn(
            "gap", array_except("gap", "learned")
        )
    return plan.select("sheet_id", "step_no", "skill", "unlocked", "wanted_by")


def _pick_next_skill(gaps: DataFrame) -> DataFrame:
    unlocked_jobs = when(size("gap") == 1, col("jobs")).otherwise(0)
    candidates = (
        gaps.select(
            "sheet_id",
            "jobs",
            unlocked_jobs.alias("unlocks"),
            explode("gap").alias("skill"),
        )
        .groupBy("sheet_id", "skill")
        .agg(F.sum("unlocks").alias("unlocked"), F.sum("jobs").alias("wanted_by"))
    )
    sort_key = struct(-col("unlocked"), -col("wanted_by"), "skill")
    best_skill = min_by(struct("skill", "unlocked", "wanted_by"), sort_key)
    return (
        candidates.groupBy("sheet_id")
        .agg(best_skill.alias("best"))
        .select("sheet_id", "best.*")
    )
