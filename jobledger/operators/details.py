"""Detail pages, and their merge with the listings that led to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from jobledger.functions.columns import let, once
from jobledger.functions.html import Selector, extract_element_texts
from jobledger.functions.text import blank_to_null, is_filled, normalized_key
from jobledger.functions.urls import is_job_url, extract_job_id
from jobledger.operators.listings import filter_listings_with_id
from jobledger.operators.pages import latest_pages
from jobledger.operators.skew import adaptive_skew_join
from jobledger.settings import SITE, SiteProfile
from jobledger.sources.schemas import DETAIL_FIELDS, LISTING_KEY, LISTING_ORDER

NOT_CAPTURED = "not_captured"

# Job fields that both pages offer, with the listing column that stands in for a missing detail.
FALLBACK_FIELDS = {
    "title": "title",
    "company": "company",
    "location": "location",
    "full_description": "description",
}


def detail_selectors(site: SiteProfile = SITE) -> dict[str, Selector]:
    """Where each of the `DETAIL_FIELDS` stands on a detail page."""
    attribute = site.marker_attribute
    return {
        "title": Selector(None, attribute, site.title_marker),
        "company": Selector(None, attribute, site.company_marker),
        "location": Selector(None, attribute, site.location_marker),
        "work_type": Selector(None, attribute, site.work_type_marker),
        "classifications": Selector(None, attribute, site.classifications_marker),
        "full_description": Selector(
            site.description_tag, attribute, site.description_marker, "\n"
        ),
    }


def selectors_by_priority(site: SiteProfile = SITE) -> dict[str, list[Selector]]:
    """For each field its marker, then the selectors that have been learned for it."""
    in_turn = {name: [marker] for name, marker in detail_selectors(site).items()}
    for name, *place in site.learned_selectors:
        in_turn[name].append(Selector(*place, in_turn[name][0].separator))
    return in_turn


def extract_fields(html: Column | str, site: SiteProfile = SITE) -> Column:
    """A struct of the `DETAIL_FIELDS`, each from the first of its `selectors_in_turn` that finds an element.

    Block and error pages can share a tag or a class with ads. So a page on which just one field is found,
    and not by the marker attribute, has none.
    """
    if not site.learned_selectors:
        return extract_element_texts(html, detail_selectors(site))
    in_turn = selectors_by_priority(site)
    keyed = {
        f"{name}{turn}": selector
        for name, own in in_turn.items()
        for turn, selector in enumerate(own)
    }
    spellings = site.marker_attribute, site.marker_attribute.lower()
    marked = [key for key, selector in keyed.items() if selector.attribute in spellings]

    def choose(texts: Column) -> Column:
        fields = [
            coalesce(*(texts[f"{name}{turn}"] for turn in range(len(own))))
            for name, own in in_turn.items()
        ]
        is_ad = coalesce(*(texts[key] for key in marked)).isNotNull() | (
            size(array_compact(array(fields))) > 1
        )
        return struct(
            *(when(is_ad, text).alias(name) for name, text in zip(in_turn, fields))
        )

    return let(extract_element_texts(html, keyed), choose)


def get_fetched_pages(captures: DataFrame, site: SiteProfile = SITE) -> DataFrame:
    """The latest capture of each run's detail pages if it has `html`, with its `job_id`."""
    latest = latest_pages(captures.where(is_job_url("url", site)))
    return latest.where(isnotnull("html")).withColumn(
        "job_id", extract_job_id("url", site)
    )


def detail_fields(pages: DataFrame, site: SiteProfile = SITE) -> DataFrame:
    """The detail pages among unwrapped `pages`, with `job_id`, `fetched` and a struct `detail`.

    Failed fetches stay, with six nulls, so that their error can be reported. A job that never
    reads `detail` never parses the HTML.
    """
    added = {
        "job_id": extract_job_id("url", site),
        "fetched": col("html").isNotNull(),
        "detail": extract_fields("html", site),
    }
    return pages.where(is_job_url("url", site)).withColumns(added).drop("html")


def latest_details(captures: DataFrame, site: SiteProfile = SITE) -> DataFrame:
    """`detail_fields` of the latest capture of each run's detail pages."""
    return detail_fields(latest_pages(captures.where(is_job_url("url", site))), site)


def has_no_markers(detail: Column) -> Column:
    """True for a page on which no field was found, such as a block or error page."""
    return coalesce(*(detail[name] for name in DETAIL_FIELDS)).isNull()


def extract_readable_details(pages: DataFrame, site: SiteProfile = SITE) -> DataFrame:
    """`detail_fields` of the unwrapped `pages` on which at least one field was found."""
    parsed = detail_fields(pages, site).withColumn("detail", once(col("detail")))
    return parsed.where(~has_no_markers(col("detail")))


def look_up_details(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Each listing that has an id, with `fetched`, `error` and `detail` of its own run's detail page."""
    outcomes = details.select("run_id", "job_id", "fetched", "error", "detail")
    return adaptive_skew_join(
        filter_listings_with_id(listings), outcomes, ["run_id", "job_id"], "left"
    )


def join_details(looked_up: DataFrame) -> DataFrame:
    """The listings whose detail page was fetched, even if it was empty or an error page."""
    return looked_up.where("fetched")


def find_dropped_listings(looked_up: DataFrame) -> DataFrame:
    """The listings that `join_details` drops."""
    return looked_up.where(~col("fetched").eqNullSafe(True))


def failed_details(looked_up: DataFrame) -> DataFrame:
    """A report of the `lost_listings`, with the `reason`."""
    reason = coalesce("error", lit(NOT_CAPTURED))
    return find_dropped_listings(looked_up).select(
        *LISTING_KEY, "run_id", "job_id", "title", "link", reason.alias("reason")
    )


def merged_field(name: str) -> Column:
    """The detail page's value if it is filled, else the listing's as it is."""
    return coalesce(blank_to_null(col("detail")[name]), FALLBACK_FIELDS[name]).alias(
        name
    )


def merge_fields(joined: DataFrame) -> DataFrame:
    """The ten job fields, with the listing's order, run and sheet."""
    detail = col("detail")
    return joined.select(
        *LISTING_ORDER,
        "run_id",
        "sheet_id",
        "job_id",
        merged_field("title"),
        merged_field("company"),
        merged_field("location"),
        detail["classifications"].alias("classification"),
        detail["work_type"].alias("work_type"),
        "salary",
        merged_field("full_description"),
        col("link").alias("url"),
        "posted",
    )


def find_merge_conflicts(joined: DataFrame) -> DataFrame:
    """One row per title, company or location that the merge replaced with a different value."""
    pairs = [
        struct(
            lit(name).alias("field_name"),
            col(name).alias("listing_value"),
            col("detail")[name].alias("detail_value"),
        )
        for name in ("title", "company", "location")
    ]
    listed = col("listing_value")
    detailed = col("detail_value")
    kind = when(
        normalized_key(listed) == normalized_key(detailed), "spelling"
    ).otherwise("content")
    return (
        joined.select(*LISTING_KEY, "job_id", inline(array(*pairs)))
        .where(is_filled(listed) & is_filled(detailed) & (listed != detailed))
        .select(
            *LISTING_KEY, "field_name", "job_id", listed, detailed, kind.alias("kind")
        )
    )
