"""Tests for HTML text extraction. The markup is synthetic and intentionally malformed."""

import time
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobledger.functions.html import Selector, HtmlTextExtractor

AD_SELECTOR = Selector(None, "class", "ad", "|")


def extract_ad_text(page):
    return HtmlTextExtractor([AD_SELECTOR])(page)[0]


@pytest.mark.parametrize(
    "page, expected",
    [
        (None, None),
        ("<p>plain</p>", None),
        ('<p class="ad"> \xa0&nbsp;</p>after', ""),
        ('<p class="ad">first</p><p class="ad">second</p>', "first"),
        (
            '<p class="ad wide">no</p><p class="Ad">no</p><p data-class="ad">no</p>',
            None,
        ),
        ("<P CLASS = 'ad'>a  b<B>c</b></p>d", "a  b|c"),
        ("<p class=ad>x &amp;lt; y&#x2013;z", "x &lt; y–z"),
        ("<p class=ad>R&D, cut &amp</p>", "R&D, cut &"),
        ('<p title="a > b" class="&#97;d">1 < 2</p>', "1 < 2"),
        ("<p title='class=\"ad\"'>no</p>", None),
        ('<div class="ad"><div>in</div>still</div>out', "in|still"),
        ('<main><p class="ad">in<b>too</main>out', "in|too"),
        ('<p class="ad">a</span>b<p>c</p>d</p>e', "a|b|c|d"),
        ('<br class="ad">after', ""),
        ('<span class="ad"/>after', ""),
        ("<a class=ad href=/jobs/>in</a>", "in"),
        ('<!-- <p class="ad">no</p> --><p class="ad">a<!-- x -->b</p>', "a|b"),
        (
            "<script>'<p class=ad>no'</script><p class=ad>a<STYLE>p{}</style >b<script>'</p>'</script>c",
            "a|b|c",
        ),
        ('<p class="ad">a<script src="x"/>b<scripture>c', "a|b|c"),
        ('<p class="ad">a<!-- never closed <b>b', "a"),
        ('<p>cut off<p class="ad"', None),
    ],
)
def test_extracts_element_text(page, expected):
    assert extract_ad_text(page) == expected


def test_selectors_are_independent_and_can_match_same_element():
    selectors = [
        Selector("ARTICLE", separator="\n"),
        Selector("div", "id", "x"),
        Selector(None, "id", "x"),
        Selector(None, "id"),
    ]
    assert HtmlTextExtractor(selectors)(
        "<article id=x>a<div id=x>b</div></article>"
    ) == ["a\nb", "b", "a b", "a b"]


class ReferenceTreeBuilder(HTMLParser):
    """Slow reference implementation that builds the full tree with the standard library's parser."""

    def __init__(self):
        super().__init__()
        self.path, self.ads, self.text = [], [], ""

    def end_piece(self, *_):
        for _, text_segments in self.path:
            text_segments.append(self.text.strip())
        self.text = ""

    handle_comment = end_piece

    def handle_data(self, data):
        self.text += "" if self.cdata_elem else data

    def handle_starttag(self, tag, attributes):
        self.end_piece()
        self.path.append((tag, []))
        if ("class", "ad") in attributes:
            self.ads.append(self.path[-1][1])
        if tag == "br":
            self.path.pop()

    def handle_endtag(self, tag):
        self.end_piece()
        depths = [depth for depth, (name, _) in enumerate(self.path) if name == tag]
        if depths:
            del self.path[depths[-1] :]


FRAGMENTS = [
    *("<div>", "</div>", "<p>", "</P>", "<b>", "</b>", "<br>", "</br>", "<i/>"),
    *(
        '<div class="ad">',
        "<b class=ad>",
        "<p CLASS='ad' title='>'>",
        '<i class="ad"/>',
    ),
    *(
        "<!-- <p> -->",
        "<script>a</b></script>",
        "word",
        " two words ",
        "&amp;",
        "&nbsp;",
        "\n",
        " < ",
    ),
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_matches_reference_parser(page):
    parser = ReferenceTreeBuilder()
    parser.feed(page)
    parser.close()
    parser.end_piece()
    assert extract_ad_text(page) == (
        "|".join(filter(None, parser.ads[0])) if parser.ads else None
    )


@pytest.mark.parametrize(
    "filler", ["<b>", "<b></i>", "<a x=", '<a x="', "<script ", "<!--", "<", "<a =  "]
)
def test_parses_pathological_html_in_linear_time(filler):
    start_time = time.process_time()
    assert extract_ad_text("<p class=ad>text" + filler * 100_000).startswith("text")
    assert time.process_time() - start_time < 10
