"""Parse the JSON state embedded in a search page's script and extract its results.

Every step is row-wise, so pages are reduced to their results before any further shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    regexp_extract,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, StructType, VariantType

from jobledger.functions.columns import built_once, let, once
from jobledger.functions.json_values import (
    STRICT_UNLIMITED_JSON_OPTIONS,
    find_entry_by_prefix,
    json_text,
    parse_document,
    parse_nested_json,
    resolve_ref,
)
from jobledger.functions.salaries import format_salary_bound
from jobledger.functions.text import blank_to_null
from jobledger.settings import SITE, SiteProfile

OK = "ok"
FETCH_FAILED = "fetch_failed"
NO_STATE = "no_state"
BAD_STATE = "bad_state"
NO_SEARCH_KEY = "no_search_key"
NO_JOBS = "no_jobs"

# Matches the assignment after the variable name: an object that ends at the first "};" before a line break.
_ASSIGNMENT_PATTERN = r"\s*=\s*(\{.*?\});\s*\n"

_RESULT_SCHEMA = """struct<
    id:variant,
    title:string,
    advertiser:struct<name:string>,
    location:struct<__ref:string>,
    salary:struct<displayValue:string, min:variant, max:variant, currency:string>,
    abstract:string,
    listedAt:struct<dateTimeUtc:string>>"""
_PLACES_SCHEMA = "map<string, struct<displayName:struct<text:string>>>"


def embedded_state(pages: DataFrame, variable: str = SITE.state_variable) -> DataFrame:
    """Add `state_json` (the text assigned to `variable` in `html`), `state_status` and `places`.

    `places` maps the state's top-level keys to the entities that results reference.
    """
    state_json = regexp_extract(
        "html", f"(?sU){re.escape(variable)}{_ASSIGNMENT_PATTERN}", 1
    )
    status = when(col("state_json").isNull(), NO_STATE).when(
        col("places").isNull(), BAD_STATE
    )
    return (
        pages.withColumn("state_json", once(state_json))
        .withColumn("state_json", blank_to_null("state_json"))
        .withColumn("places", once(parse_document("state_json", _PLACES_SCHEMA)))
        .withColumn("state_status", status.otherwise(OK))
    )


def with_entry_by_prefix(
    df: DataFrame, map_col: Column | str, prefix: str
) -> DataFrame:
    """Add `entry`, the first `struct(key, value)` of a map column whose key starts with `prefix`."""
    return df.withColumn("entry", once(find_entry_by_prefix(map_col, prefix)))


def extract_search_entries(pages: DataFrame, site: SiteProfile = SITE) -> DataFrame:
    """Apply `embedded_state` and add `entry`, the state's first search entry in document order.

    An entry has a `key` and a variant `value`. If any root entry is too large for a variant or has duplicate
    keys, the root is reparsed with string values and the entry holds its raw JSON in `text` instead.
    """

    def parse_root(condition: Column, value_type: DataType) -> Column:
        # A variant sorts its keys, whereas a map read by from_json keeps them in document order.
        schema = StructType().add(site.root_key, MapType(StringType(), value_type))
        return from_json(
            when(condition, col("state_json")), schema, STRICT_UNLIMITED_JSON_OPTIONS
        )[site.root_key]

    def to_text_entry(entry: Column) -> Column:
        return entry.withField("text", entry["value"]).withField(
            "value", lit(None).cast("variant")
        )

    is_valid = col("state_status") == OK
    parsed_entry = col("entry").withField("text", lit(None).cast("string"))
    states = embedded_state(pages, site.state_variable)
    prefix = site.search_key_prefix
    fallback_entry = let(
        find_entry_by_prefix(
            parse_root(is_valid & isnull("entry"), StringType()), prefix
        ),
        to_text_entry,
    )
    entries = with_entry_by_prefix(states, parse_root(is_valid, VariantType()), prefix)
    return entries.withColumn("entry", once(coalesce(parsed_entry, fallback_entry)))


def raw_results(element_type: str = "variant") -> Column:
    """Return the array of listings under `entry`, or null if there is none."""
    entry = col("entry")
    array_type = f"array<{element_type}>"
    parsed_text = parse_nested_json(
        entry["text"], DataType.fromDDL(f"struct<results:struct<jobs:{array_type}>>")
    )
    return coalesce(
        try_variant_get(entry["value"], "$.results.jobs", array_type),
        parsed_text["results"]["jobs"],
    )


def resolve_refs(results: Column, places: Column) -> Column:
    """Resolve each result's references so that it no longer depends on the page state.

    `place` is the entity referenced by `location`. The id and salary bounds are converted to strings,
    because the site sends them as either numbers or strings.
    """

    def resolve_result(result: Column) -> Column:
        salary = result["salary"]
        bounds = (
            format_salary_bound(salary[name]).alias(name) for name in ("min", "max")
        )
        return struct(
            json_text(result["id"]).alias("id"),
            resolve_ref(places, result["location"]).alias("place"),
            struct(salary["displayValue"], *bounds, salary["currency"]).alias("salary"),
            *(
                result[name]
                for name in ("title", "advertiser", "location", "abstract", "listedAt")
            ),
        )

    return transform(results, resolve_result)


@built_once
def _resolved_results(places: str) -> Column:
    return resolve_refs(raw_results(_RESULT_SCHEMA), col(places))


def with_page_status(pages: DataFrame, site: SiteProfile = SITE) -> DataFrame:
    """Apply `extract_search_entries` and add each page's `results` and `status` (the first failed check, or 'ok')."""
    status = (
        when(col("_failed"), FETCH_FAILED)
        .when(col("state_status") != OK, col("state_status"))
        .when(col("entry").isNull(), NO_SEARCH_KEY)
        .when(size("results") > 0, OK)
        .otherwise(NO_JOBS)
    )
    entries = extract_search_entries(
        pages.withColumn("_failed", col("html").isNull()), site
    )
    return (
        entries.withColumn("results", once(_resolved_results("places")))
        .withColumn("status", status)
        .drop("_failed")
    )
