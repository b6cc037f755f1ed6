"""Text trimming, blank handling, normalization and hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    sha2,
    unhex,
)

from jobledger.functions.columns import to_column

# Every character with the Unicode White_Space property. Spark's built-in trim only strips ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN = "(unknown)"


def trim(text: Column | str, also: str = "") -> Column:
    """Strip Unicode whitespace and any characters in `also` from both ends."""
    return btrim(text, lit(WHITE_SPACE + also))


def is_filled(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Whitespace counts as non-empty."""
    return to_column(text).isNotNull() & (to_column(text) != "")


def blank_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(to_column(text), lit(""))


def null_to_blank(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def or_unknown(text: Column | str) -> Column:
    """Replace null or empty text with the report label '(unknown)'."""
    return coalesce(blank_to_null(text), lit(UNKNOWN))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase manually entered text for comparison."""
    return lower(trim(text))


def normalized_key(text: Column | str, separator: str = "") -> Column:
    """Build a lowercase key, replacing each inner run of non-alphanumeric characters with `separator`."""
    return F.trim(regexp_replace(lower(text), r"[^\p{L}\p{N}]+", separator))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 hash, for grouping and joining on long texts without shuffling them."""
    return unhex(sha2(text, 256))
