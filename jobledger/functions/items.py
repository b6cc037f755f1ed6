"""Parsing of free-text requirement lists written by a language model or a sheet owner."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    lower,
    regexp_replace,
    split,
    transform,
)

from jobledger.functions.columns import let
from jobledger.functions.text import normalize_text, null_to_blank, trim

# Matches a leading bullet or list number followed by a space, or a trailing full stop.
_LIST_PUNCTUATION_PATTERN = r"\A(?:[-*•]|[0-9]+[.)]) |\.\z"


def _split_items(text: Column | str) -> Column:
    """Split text into cleaned items in order, dropping empty items and headings such as 'The needs are:'."""
    raw_items = split(null_to_blank(text), r"[,\n]")
    cleaned = transform(
        raw_items,
        lambda item: trim(regexp_replace(trim(item), _LIST_PUNCTUATION_PATTERN, "")),
    )
    return F.filter(cleaned, lambda item: (item != "") & ~item.endswith(":"))


def _lowercase_items(items: Column) -> Column:
    return transform(items, lambda item: lower(item))


def parse_list_items(text: Column | str) -> Column:
    """Parse list items and deduplicate them case-insensitively, keeping the first occurrence. Never null."""

    def deduplicate(items: Column) -> Column:
        return let(
            _lowercase_items(items),
            lambda keys: F.filter(
                items, lambda _, i: array_position(keys, keys[i]) == i + 1
            ),
        )

    return let(_split_items(text), deduplicate)


def parse_skills(text: Column | str) -> Column:
    """Parse a list into distinct lowercase items, in order of first occurrence. Never null."""
    return array_distinct(_lowercase_items(_split_items(text)))


def join_items(items: Column | str) -> Column:
    """Join items into a comma-separated string."""
    return array_join(items, ", ")


def normalize_skills(raw_skills: Column | str) -> Column:
    """Normalize a manually entered array of skills to match the `parse_skills` format. Never null."""
    skills = array_distinct(
        transform(array_compact(raw_skills), lambda skill: normalize_text(skill))
    )
    return coalesce(skills, array().cast("array<string>"))
