"""Tests for learning field selectors after a page redesign. All pages are synthetic."""

from jobledger.functions.html import Selector
from jobledger.functions.page_survey import profile_page, text_fingerprint
from jobledger.operators.details import detail_selectors
from jobledger.plans.scraping.markers import learn_markers, learned_detail_fields
from jobledger.plans.tracking.daily_job import job_tracker
from jobledger.stores.selectors import SelectorStore
from tests.support import (
    make_capture,
    make_df,
    job_url,
    make_results_page,
    search,
    search_url,
    make_sheet,
    values,
    write_tables,
)

ORIGINAL_MARKERS = [
    f'data-automation="{selector.value}"' for selector in detail_selectors().values()
]
RENAMED_MARKERS = [f"data-automation=field{i}" for i in range(6)]
MOVED_MARKERS = ["", *(f'class="c{i}"' for i in range(1, 6))]
CLOSED_AD_HTML = "<h1>This ad has closed</h1><p>Try later."


def make_job_fields(job):
    work_type = ["Full time", "Casual"][job % 2]
    return (
        f"Cook {job}",
        f"Café {job}",
        f"Town {job}",
        work_type,
        f"Food {job % 3}",
        f"Ad\n{job}",
    )


def page(job, markers):
    title, *other_fields, description = zip(markers, make_job_fields(job))
    spans = "".join(f"<span {marker}>{text}</span>" for marker, text in other_fields)
    body = description[1].replace("\n", "<br>")
    return f"<span>Menu</span><div>Tip</div><h1 {title[0]}>{title[1]}</h1>{spans}<div {description[0]}><p>{body}</div>"


def listing(job):
    return {
        "id": job,
        "title": make_job_fields(job)[0].upper(),
        "advertiser": {"name": make_job_fields(job)[1]},
    }


def test_profile_page_fingerprints_element_text_at_any_depth(spark):
    nested_html = "".join(f"<div id={level}>word " for level in range(3000))
    df = make_df(
        spark,
        "html string, text string",
        [("<b class=x> Caf&eacute;<i>NOIR</i></b><b>no", "café noir")],
    )
    df = df.union(
        make_df(spark, "html string, text string", [(nested_html, "word " * 2)])
    )
    profile = profile_page("html", [[Selector("u"), Selector("b")], [Selector("u")]])
    (shallow, shallow_hash), (deep, deep_hash) = df.select(
        profile, text_fingerprint("text")
    ).collect()
    assert shallow.found == [(1, shallow_hash), None]
    assert [
        tuple(selector)
        for selector, text_hash in shallow.elements
        if text_hash == shallow_hash
    ] == [
        ("b", None, None),
        (None, "class", "x"),
        ("b", "class", "x"),
    ]
    assert [
        selector.value
        for selector, text_hash in deep.elements
        if text_hash == deep_hash
    ] == ["2998", "2998"]


def test_learns_two_concurrent_redesigns_and_reuses_selectors_without_old_pages(
    spark, tmp_path
):
    layouts = {
        "old": (range(8), ORIGINAL_MARKERS),
        "renamed": (range(4, 20), RENAMED_MARKERS),
        "moved": (range(2, 14), MOVED_MARKERS),
    }
    pages = [
        (run, job, page(job, markers))
        for run, (jobs, markers) in layouts.items()
        for job in jobs
    ]
    captures = [
        make_capture(job_url(job), html, run_id=run) for run, job, html in pages
    ]
    captures += [make_capture(job_url(1), CLOSED_AD_HTML, run_id="moved")]
    # One promoted ad repeats its title in a banner, which appears on more pages than any of the layouts.
    captures += [
        make_capture(
            job_url(0), f"<b id=banner>{make_job_fields(0)[0]}</b>", run_id=f"z{run}"
        )
        for run in range(40)
    ]
    out_dir = str(tmp_path)

    details_df = learned_detail_fields(
        spark, write_tables(tmp_path / "day1", captures=captures), out_dir=out_dir
    )
    expected = [(run, str(job), *make_job_fields(job)) for run, job, _ in pages]
    unparsed_keys = [("moved", "1"), *((f"z{run}", "0") for run in range(40))]
    assert values(details_df) == sorted(
        expected + [(*key, *[None] * 6) for key in unparsed_keys]
    )
    selectors_df = (
        SelectorStore(spark, out_dir)
        .read()
        .where("field_name IN ('title', 'full_description')")
    )
    assert values(
        selectors_df, "field_name", "turn", "tag", "value", "pages", "conflicts"
    ) == [
        ("full_description", 0, "div", "jobAdDetails", 8, 0),
        ("full_description", 1, "div", "field5", 4, 0),
        ("full_description", 2, "div", "c5", 6, 0),
        ("title", 0, None, "job-detail-title", 8, 0),
        ("title", 1, None, "field0", 4, 0),
        ("title", 2, "h1", None, 6, 1),
    ]

    captures = [
        make_capture(search_url(1), make_results_page("77")),
        make_capture(job_url(77), page(77, RENAMED_MARKERS)),
    ]
    day2_dir = write_tables(
        tmp_path / "day2",
        searches=[search(1)],
        captures=captures,
        sheets=[make_sheet()],
    )
    assert (
        values(
            learn_markers(spark, day2_dir, out_dir=out_dir).where("pages > 0"),
            "turn",
            "pages",
        )
        == [(1, 1)] * 6
    )
    added_df = job_tracker(spark, day2_dir, out_dir=out_dir, learned_markers=True)
    assert values(added_df, "role", "company", "city") == [make_job_fields(77)[:3]]


def test_learning_from_listings_alone_leaves_other_fields_null(spark, tmp_path):
    captures = [
        make_capture(search_url(1), make_results_page(*map(listing, range(1, 5))))
    ]
    captures += [
        make_capture(job_url(job), page(job, RENAMED_MARKERS)) for job in range(1, 7)
    ]
    details_df = learned_detail_fields(
        spark, write_tables(tmp_path, searches=[search(1)], captures=captures)
    )
    assert values(details_df) == [
        ("run", str(job), *make_job_fields(job)[:2], None, None, None, None)
        for job in range(1, 7)
    ]
