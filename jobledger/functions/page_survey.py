"""Page profiling: list every selector that matches an element, with a fingerprint of that element's text.

A fingerprint is a rolling hash: the case-folded, whitespace-free bytes read as an integer modulo a prime.
Each element's fingerprint is derived from two prefix hashes, so deeply nested text is not rehashed.
"""

from __future__ import annotations

import sys
from collections.abc import Hashable, Mapping, Sequence
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from jobledger.functions.html import Selector, HtmlTextExtractor

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMPTY_FINGERPRINT = 0

_PRIME = 2**63 - 25
_SELECTOR_TYPE = pa.struct(dict.fromkeys(("tag", "attribute", "value"), pa.string()))
_PAGE_PROFILE_TYPE = pa.struct(
    {
        "found": pa.list_(pa.struct({"turn": pa.int32(), "fingerprint": pa.int64()})),
        "elements": pa.list_(
            pa.struct({"selector": _SELECTOR_TYPE, "fingerprint": pa.int64()})
        ),
    }
)


def _normalize_text(text: str) -> bytes:
    return "".join(text.split()).casefold().encode()


class _PageProfiler(HtmlTextExtractor):
    """Indexes each element by matching selector index and by every (tag, attribute, value) that describes it."""

    def __init__(self, fields: Sequence[Sequence[Selector]]):
        super().__init__([selector for selectors in fields for selector in selectors])
        self._owners = [
            (field, rank)
            for field, selectors in enumerate(fields)
            for rank in range(len(selectors))
        ]
        self._fields = len(fields)

    def survey(self, page: str | None) -> tuple[list, list]:
        segments, spans = self.split(page)
        prefix_hashes, offsets = [0], [0]
        for chunk in (_normalize_text(unescape(segment)) for segment in segments):
            prefix_hashes.append(
                ((prefix_hashes[-1] << 8 * len(chunk)) + int.from_bytes(chunk, "big"))
                % _PRIME
            )
            offsets.append(offsets[-1] + len(chunk))

        def hash_span(start: int, end: int | None) -> int:
            end = len(segments) if end is None else end
            return (
                prefix_hashes[end]
                - prefix_hashes[start] * pow(256, offsets[end] - offsets[start], _PRIME)
            ) % _PRIME

        matches = [None] * self._fields
        for selector_index, (field, rank) in enumerate(self._owners):
            if (span := spans.pop(selector_index, None)) and not matches[field]:
                matches[field] = (rank, hash_span(*span))
        return matches, (
            []
            if all(matches)
            else [(selector, hash_span(*span)) for selector, span in spans.items()]
        )

    def _met_by(self, name: str, attributes: Mapping[str, str]) -> list[Hashable]:
        attribute_selectors = [
            (tag, *attribute)
            for attribute in attributes.items()
            for tag in (None, name)
        ]
        return [
            *super()._met_by(name, attributes),
            (name, None, None),
            *attribute_selectors,
        ]


def profile_page(html: Column | str, fields: Sequence[Sequence[Selector]]) -> Column:
    """Profile a page as `struct(found, elements)`, trying each field's selectors in fallback order.

    For each field, `found` holds the first matching selector's index (`turn`) and text `fingerprint`, or null.
    If any field is unmatched, `elements` lists every candidate `selector` with its element's `fingerprint`.
    """

    @arrow_udf(from_arrow_type(_PAGE_PROFILE_TYPE))
    def survey_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            map(_PageProfiler(fields).survey, pages.to_pylist()), _PAGE_PROFILE_TYPE
        )

    return survey_pages.asNondeterministic()(html)


def text_fingerprint(text: Column | str) -> Column:
    """Compute the same text fingerprint as `profile_page`; `EMPTY_FINGERPRINT` for null or blank text."""

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        hashes = (
            int.from_bytes(_normalize_text(text or ""), "big") % _PRIME
            for text in texts.to_pylist()
        )
        return pa.array(hashes, pa.int64())

    return fingerprints(text)
