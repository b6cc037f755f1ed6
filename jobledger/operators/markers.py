"""Learn selectors for detail page fields after the site renames their markers.

Known field values come from listings and from pages that still parse. On a page where a field is missing,
each element whose text is a known value votes for the selectors that match it. A selector gets a negative
vote if it matches other text for a job that is known to have the field. The best selector for each field
is kept, and voting repeats on the unresolved pages, since a site can serve several layouts at once.
Texts are joined by fingerprint to avoid shuffling page HTML.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    max_by,
    posexplode,
    struct,
)

from jobledger.functions.page_survey import (
    EMPTY_FINGERPRINT,
    profile_page,
    text_fingerprint,
)
from jobledger.operators.details import detail_selectors, selectors_by_priority
from jobledger.operators.skew import lookup_join, adaptive_skew_join
from jobledger.settings import SITE, LearnedSelector, SiteProfile
from jobledger.sources.schemas import DETAIL_FIELDS
from jobledger.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_all,
)

# Minimum precision of a selector over the jobs on which it can be evaluated.
MIN_PRECISION = 0.6
# Minimum share of unresolved jobs a selector must cover, to avoid iterating over selectors specific to one ad.
MIN_SHARE = 0.05
# Minimum distinct jobs for a selector without the site's marker attribute, since it could match by chance.
MIN_JOBS = 3

SELECTORS_SCHEMA = (
    "field_name string, turn int, learned boolean, tag string, attribute string, value string, "
    "pages bigint, jobs bigint, conflicts bigint"
)
_PAGE_FIELD_KEY = ["run_id", "job_id", "field"]


def learn_selectors(
    pages: DataFrame, listings: DataFrame, site: SiteProfile = SITE
) -> DataFrame:
    """Learn each field's selectors from `pages` (`run_id`, `job_id`, `html`), returning `SELECTORS_SCHEMA` rows.

    `turn` is the priority order: the field's marker, then selectors already learned in `site`, then new ones.
    `pages` and `jobs` measure support: matches with a known value for new selectors, and any match of the
    field for existing ones. `conflicts` counts the jobs that voted against a new selector. Votes are
    counted per job, so a promoted ad has the same weight as any other.
    """
    field_selectors = selectors_by_priority(site)
    profile = profile_page("html", list(field_selectors.values())).alias("survey")
    page_profiles, listing_values = materialize_all(
        pages.select("run_id", "job_id", profile).select(
            "run_id", "job_id", "survey.*"
        ),
        _fingerprint_listing_fields(listings),
    )
    page_values = page_profiles.select(
        "job_id", posexplode("found").alias("field", "hit")
    ).select("job_id", "field", "hit.*")
    counts = page_values.groupBy("field", "turn").agg(
        count("*"), count_distinct("job_id")
    )
    support = {
        (field, rank): match_counts for field, rank, *match_counts in counts.collect()
    }
    ranked = [
        [
            (*selector[:3], *support.get((field, rank), (0, 0)), 0)
            for rank, selector in enumerate(selectors)
        ]
        for field, selectors in enumerate(field_selectors.values())
    ]

    known_values = materialize(
        page_values.drop("turn")
        .unionByName(listing_values)
        .where(col("fingerprint") != EMPTY_FINGERPRINT)
        .distinct()
    )
    checkpointer = IterationCheckpointer(pages.sparkSession)
    votes = checkpointer.store(_compute_selector_votes(page_profiles, known_values))
    while winners := _pick_best_selectors(votes, site):
        for winner in winners:
            ranked[winner.field].append(
                (*winner.selector, winner.pages, winner.jobs, winner.conflicts)
            )
        resolved = votes.where(reduce(or_, map(_matches_selector, winners)))
        votes = checkpointer.store(
            votes.join(resolved.select(_PAGE_FIELD_KEY), _PAGE_FIELD_KEY, "left_anti")
        )

    rows = [
        (name, rank, rank > 0, *row)
        for name, field_rows in zip(DETAIL_FIELDS, ranked)
        for rank, row in enumerate(field_rows)
    ]
    return pages.sparkSession.createDataFrame(rows, SELECTORS_SCHEMA).coalesce(1)


def with_selectors(site: SiteProfile, selectors: DataFrame) -> SiteProfile:
    """Return a copy of `site` with the learned `selectors` (`SELECTORS_SCHEMA`), for parsing detail pages."""
    learned = (
        selectors.where("learned").select("turn", *LearnedSelector._fields).collect()
    )
    ranked = sorted(learned, key=lambda row: (row.turn, row.field_name))
    return replace(
        site, learned_selectors=tuple(LearnedSelector(*row[1:]) for row in ranked)
    )


def _fingerprint_listing_fields(listings: DataFrame) -> DataFrame:
    names_by_index = {
        DETAIL_FIELDS.index(name): name for name in ("title", "company", "location")
    }
    fields = map_from_arrays(lit(list(names_by_index)), array(*names_by_index.values()))
    texts = (
        listings.select("job_id", explode(fields).alias("field", "text"))
        .dropna()
        .distinct()
    )
    return texts.select(
        "job_id", "field", text_fingerprint("text").alias("fingerprint")
    )


def _compute_selector_votes(
    page_profiles: DataFrame, known_values: DataFrame
) -> DataFrame:
    """Compute `agrees` and `conflicts` flags per page, missing field, and candidate selector from any page."""
    elements = page_profiles.select(
        "run_id", "job_id", col("found.turn").alias("turns"), inline("elements")
    )
    is_unresolved = get("turns", col("field")).isNull()
    field_values = known_values.select(
        "field", "fingerprint", lit(True).alias("agrees")
    ).distinct()
    candidates = (
        adaptive_skew_join(elements, field_values, ["fingerprint"])
        .where(is_unresolved)
        .select("selector", "field")
        .distinct()
    )
    candidate_matches = lookup_join(
        elements, materialize(candidates), ["selector"]
    ).where(is_unresolved)

    expected_fields = known_values.select(
        "job_id", "field", lit(True).alias("is_expected")
    ).distinct()
    compared = adaptive_skew_join(
        candidate_matches, field_values, ["field", "fingerprint"], "left"
    )
    evaluated = adaptive_skew_join(
        compared, expected_fields, ["job_id", "field"], "left"
    ).fillna(False)
    is_conflict = (
        col("is_expected") & ~col("agrees") & (col("fingerprint") != EMPTY_FINGERPRINT)
    )
    return evaluated.select(
        *_PAGE_FIELD_KEY, "selector", "agrees", is_conflict.alias("conflicts")
    )


def _pick_best_selectors(votes: DataFrame, site: SiteProfile) -> list[Row]:
    """Return each field's best selector that meets the thresholds, preferring the original marker's tag and attribute."""
    pages, jobs, conflicts = map(col, ("pages", "jobs", "conflicts"))
    job_votes = votes.groupBy("field", "selector", "job_id").agg(
        count_if("agrees").alias("pages"), bool_or(conflicts).alias("conflicts")
    )
    vote_counts = job_votes.groupBy("field", "selector").agg(
        F.sum(pages).alias("pages"),
        count_if(pages > 0).alias("jobs"),
        count_if(conflicts).alias("conflicts"),
    )
    unresolved_counts = (
        votes.where("agrees")
        .groupBy("field")
        .agg(count_distinct("job_id").alias("open_jobs"))
    )

    is_marker = col("selector.attribute").eqNullSafe(site.marker_attribute.lower())
    original_tags = array(
        *(lit(selector.tag) for selector in detail_selectors(site).values())
    )
    has_original_tag = col("selector.tag").eqNullSafe(
        lower(original_tags[col("field")])
    )
    meets_thresholds = (
        (jobs >= MIN_PRECISION * (jobs + conflicts))
        & (jobs >= MIN_SHARE * col("open_jobs"))
        & (is_marker | (jobs >= MIN_JOBS))
    )
    has_attribute = isnotnull("selector.attribute")
    ranking_key = struct(
        is_marker & has_original_tag,
        is_marker,
        jobs - conflicts,
        has_attribute,
        has_original_tag,
        "selector",
    )
    best = max_by(struct("selector", pages, jobs, conflicts), ranking_key).alias("best")
    eligible = vote_counts.join(broadcast(unresolved_counts), "field").where(
        meets_thresholds
    )
    return eligible.groupBy("field").agg(best).select("field", "best.*").collect()


def _matches_selector(winner: Row) -> Column:
    parts = (
        lit(part).cast("string").alias(name)
        for name, part in winner.selector.asDict().items()
    )
    return (col("field") == winner.field) & (col("selector") == struct(*parts))
