"""Formatting of listing salaries as labels, and parsing of labels into monthly amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    concat,
    forall,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    translate,
    try_variant_get,
    when,
)

from jobledger.functions.columns import let
from jobledger.functions.json_values import json_number, json_text
from jobledger.functions.text import blank_to_null, is_filled

# Placeholder for a missing currency, matching the labels in existing snapshots and sheets.
NO_CURRENCY = "None"


def format_salary_bound(bound: Column) -> Column:
    """Format a variant salary bound as a string; null if it is null, '' or the number 0."""
    text = try_variant_get(bound, "$", "string")
    return when(
        (text != "") & (~text.isin("0", "0.0", "-0.0") | json_number(bound).isNull()),
        json_text(bound),
    )


def salary_label(salary: Column) -> Column:
    """Format `struct(displayValue, min, max, currency)` using its display text, falling back to its bounds."""
    currency = coalesce(salary["currency"], lit(NO_CURRENCY))
    range_label = concat(salary["min"], lit("-"), salary["max"], lit(" "), currency)
    return coalesce(blank_to_null(salary["displayValue"]), range_label)


def salary_origin(salary: Column) -> Column:
    """Return the source of the `salary_label` text: 'display', 'bounds' or 'absent'."""
    return (
        when(is_filled(salary["displayValue"]), "display")
        .when(salary_label(salary).isNotNull(), "bounds")
        .otherwise("absent")
    )


def _parse_amount(number: Column) -> Column:
    """Parse an amount. '.' or ',' before exactly three digits is a thousands separator, otherwise a decimal mark."""
    normalized = regexp_replace(number, r"[.,](?=[0-9]{3}(?![0-9]))", "")
    return translate(normalized, ",", ".").try_cast("double")


def parse_salary_range(label: Column | str) -> Column:
    """Parse a label into a monthly `struct(currency, low, high)`; null unless it has one or two positive numbers.

    'jt' (juta) means millions, and yearly amounts are divided by twelve.
    """
    text = lower(label)
    currency = when(text.rlike("rp|idr"), "IDR").when(text.contains("usd"), "USD")
    multiplier = when(text.contains("jt"), 1_000_000).otherwise(1)
    months = when(text.contains("per year"), 12).otherwise(1)

    def to_monthly_range(amounts: Column) -> Column:
        is_valid = size(amounts).between(1, 2) & forall(
            amounts, lambda amount: amount > 0
        )
        low, high = (
            agg(amounts) * multiplier / months for agg in (array_min, array_max)
        )
        return when(
            is_valid,
            struct(currency.alias("currency"), low.alias("low"), high.alias("high")),
        )

    numbers = regexp_extract_all(label, lit(r"[0-9]+(?:[.,][0-9]+)*+"), 0)
    return let(transform(numbers, _parse_amount), to_monthly_range)


def salary_midpoint(bounds: Column) -> Column:
    """Return the midpoint of a `parse_salary_range` result."""
    return (bounds["low"] + bounds["high"]) / 2
