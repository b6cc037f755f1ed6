"""Selector-based text extraction from possibly malformed HTML.

Balancing tags requires a stack, which built-in expressions cannot maintain efficiently, so this is the only
scraping step that runs in Python. Each page is tokenised once for all selectors.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from jobledger.functions.text import WHITE_SPACE

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The void elements of the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_BODY = r"""[^>=]*(?:=(?:\s*"[^"]*"|\s*'[^']*')?[^>=]*)*"""
_RAW_TEXT = "|".join(
    rf"(?i:{name})(?=[\s/>]){_TAG_BODY}(?:(?<=/)>|>.*?(?:</(?i:{name})(?=[\s/>])[^>]*>?|\Z)|\Z)"
    for name in ("script", "style")
)
# Matches the markup between text segments, capturing only tags. No branch can fail once it has
# started matching, so malicious input cannot cause catastrophic backtracking.
_MARKUP = re.compile(
    rf"""<(?:
        (/[a-z]+> | (?!(?i:script|style)[\s/>]) /?[a-zA-Z] (?:[a-z]*> | {_TAG_BODY}>?))
      | {_RAW_TEXT}
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(r"(/?)([^\s/>]*)(.*)>", re.ASCII | re.DOTALL)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# Pages from the same site repeat a small set of tags, so parsed tags are cached.
_TAG_CACHE_SIZE = 4096


class Selector(NamedTuple):
    """Selects the first element with this tag and attribute value (None matches any); `separator` joins its text."""

    tag: str | None = None
    attribute: str | None = None
    value: str | None = None
    separator: str = " "


def _matches_selector(
    selector: Selector, tag_name: str, attributes: Mapping[str, str]
) -> bool:
    if selector.tag is not None and selector.tag.lower() != tag_name:
        return False
    if selector.attribute is None:
        return True
    value = attributes.get(selector.attribute.lower())
    return value is not None and selector.value in (None, value)


class HtmlTextExtractor:
    """Extracts the text of each selector's first match in a page, or None if nothing matches.

    An end tag closes the nearest open element with the same name and all its descendants. Unmatched end
    tags are ignored, and unclosed elements extend to the end of the page. Comments, scripts and
    styles are skipped entirely.
    """

    def __init__(self, selectors: Sequence[Selector]):
        self._selectors = selectors
        self._read_tag = lru_cache(_TAG_CACHE_SIZE)(self._parse_tag)

    def __call__(self, page: str | None) -> list[str | None]:
        (segments, spans), texts = self.split(page), [None] * len(self._selectors)
        for index, (start, end) in spans.items():
            decoded = [
                unescape(segment).strip(WHITE_SPACE)
                for segment in segments[start:end]
                if segment
            ]
            texts[index] = self._selectors[index].separator.join(filter(None, decoded))
        return texts

    def split(self, page: str | None) -> tuple[list[str], dict[Hashable, list]]:
        """Return the page's raw text segments and the [start, end) segment span for each matched selector."""
        parts = _MARKUP.split(page or "")
        return parts[::2], self._spans(parts[1::2])

    def _met_by(self, name: str, attributes: Mapping[str, str]) -> list[Hashable]:
        return [
            index
            for index, selector in enumerate(self._selectors)
            if _matches_selector(selector, name, attributes)
        ]

    def _parse_tag(
        self, tag: str | None
    ) -> tuple[str | None, str | None, list[Hashable]]:
        """Parse a tag into (opened element name, closed element name, matching selector keys)."""
        if tag is None or not tag.endswith(">"):
            return None, None, []
        slash, name, body = _TAG.fullmatch(tag).groups()
        name = name.lower()
        if slash:
            return None, name, []
        attributes = {
            key.lower(): unescape("".join(value))
            for key, *value in _ATTRIBUTE.findall(body)
        }
        # A trailing slash makes the tag self-closing unless it is part of an unquoted value, as in <a href=/jobs/>.
        is_self_closing = name in _VOID_TAGS or _ATTRIBUTE.sub(" ", body).endswith("/")
        return None if is_self_closing else name, None, self._met_by(name, attributes)

    def _spans(self, tags: Sequence[str | None]) -> dict[Hashable, list]:
        """Map matched selectors to segment spans. Segment n follows tag n - 1; unclosed elements end at None."""
        spans: dict[Hashable, list] = {}
        open_elements: list[tuple[str, list | None]] = []
        open_count: dict[str, int] = defaultdict(int)
        for segment_index, (start_tag, end_tag, matches) in enumerate(
            map(self._read_tag, tags), start=1
        ):
            span = None
            if matches:
                span = [segment_index, None if start_tag else segment_index]
                for key in matches:
                    spans.setdefault(key, span)
            if start_tag:
                open_elements.append((start_tag, span))
                open_count[start_tag] += 1
            elif end_tag and open_count[end_tag]:
                name = None
                while name != end_tag:
                    name, span = open_elements.pop()
                    open_count[name] -= 1
                    if span:
                        span[1] = segment_index
        return spans


def extract_element_texts(
    html: Column | str, selectors: Mapping[str, Selector]
) -> Column:
    """Return a struct with one text field per selector: null if the element is missing, '' if it is empty."""
    names = list(selectors)
    selector_list = list(selectors.values())

    @arrow_udf(", ".join(f"`{name}` string" for name in names))
    def html_texts(pages: pa.Array) -> pa.Array:
        rows = list(map(HtmlTextExtractor(selector_list), pages.to_pylist()))
        fields = [
            pa.array([row[i] for row in rows], pa.string()) for i in range(len(names))
        ]
        return pa.StructArray.from_arrays(fields, names)

    return html_texts(html)


def extract_element_text(html: Column | str, attribute: str, value: str) -> Column:
    """Extract the space-joined text of the first element with this attribute value, regardless of tag."""
    return extract_element_texts(html, {"text": Selector(None, attribute, value)})[
        "text"
    ]


def extract_block_text(
    html: Column | str, tag: str, attribute: str | None = None, value: str | None = None
) -> Column:
    """Extract the newline-joined text of the first element with this tag and optional attribute value."""
    return extract_element_texts(html, {"text": Selector(tag, attribute, value, "\n")})[
        "text"
    ]
