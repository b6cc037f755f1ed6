"""Learning headings and terms from model responses. All job ads and responses are synthetic."""

import pytest

from jobledger.models.rulebook import Rulebook, load_adopted_rules, learn_rules
from jobledger.plans.tracking.daily_job import job_tracker
from jobledger.sources.tables import read_published
from tests.support import (
    make_capture,
    make_detail_page,
    make_df,
    job_url,
    make_job_record,
    make_results_page,
    search,
    search_url,
    make_sheet,
    values,
    write_tables,
)

RULE_LISTS = {
    "headings": [("duties", "responsibilities"), ("benefits", "other")],
    "lexicon": [("SQL", "tool")],
}
AD_TEXT = "Duties\nRun reports.\nBenefits\nLunch.\nMust haves\nYou know SQL and Data Loom, and like data."


def saved_jobs(replies):
    return [
        make_job_record(
            "old",
            pos,
            f"{pos:02d}",
            company=f"Firm {pos}",
            full_description=AD_TEXT,
            core_requirements=reply,
        )
        for pos, reply in enumerate(replies)
    ]


def test_rules_supported_by_descriptions_and_responses_are_adopted_and_applied_to_tracker(
    spark, tmp_path
):
    # 'Telepathy' appears in no description; 'know' appears in every description but only in some responses.
    replies = (
        ["SQL, data loom, Telepathy, know"] * 6 + ["SQL, Data Loom"] * 14 + ["", None]
    )
    page = make_detail_page(
        description="".join(f"<p>{line}</p>" for line in AD_TEXT.splitlines())
    )
    captures = [
        make_capture(search_url(1), make_results_page("a")),
        make_capture(job_url("a"), page),
    ]
    tables = {
        "saved_jobs": saved_jobs(replies) * 2,
        "searches": [search(1)],
        "captures": captures,
        "sheets": [make_sheet()],
    }
    data_dir = write_tables(tmp_path, **tables, **RULE_LISTS)

    assert values(
        learn_rules(spark, data_dir, out_dir=data_dir),
        "unit",
        "text",
        "kind",
        "jobs",
        "companies",
        "adopted",
    ) == [
        ("heading", "must haves", "requirements", 16, 16, True),
        ("term", "Data Loom", "skill", 16, 16, True),
    ]
    scores = values(read_published(spark, f"{data_dir}/rule_scores"))
    assert scores == [("extended", 4, 1.0, 1.0, 1.0), ("listed", 4, None, 0.0, 0.0)]
    appended_rows = job_tracker(spark, data_dir, out_dir=data_dir, extractor="extended")
    assert values(appended_rows, "core_requirements") == [("SQL, Data Loom",)]


@pytest.mark.parametrize(
    "replies, proposed",
    [(["Data Loom"] * 16 + ["SQL"] * 4, [("Data Loom", False)]), ([], [])],
)
def test_rules_are_not_adopted_without_holdout_improvement(
    spark, tmp_path, replies, proposed
):
    rule_tables = RULE_LISTS | {
        "headings": [*RULE_LISTS["headings"], ("must haves", "requirements")]
    }
    data_dir = write_tables(tmp_path, saved_jobs=saved_jobs(replies), **rule_tables)
    assert (
        values(learn_rules(spark, data_dir, out_dir=data_dir), "text", "adopted")
        == proposed
    )
    assert load_adopted_rules(spark, data_dir).isEmpty()


def test_manual_rules_override_learned_rules(spark):
    manual_rules = Rulebook(
        make_df(spark, "headings", [("perks", "other")]),
        make_df(spark, "lexicon", [("Team-work", "soft")]),
    )
    learned_rules = [
        ("heading", "perks", "requirements"),
        ("term", "team work", "skill"),
        ("term", "Loom", "skill"),
    ]
    headings, lexicon = manual_rules.extended(
        make_df(spark, "unit string, text string, kind string", learned_rules)
    )
    assert (values(headings), values(lexicon)) == (
        [("perks", "other")],
        [("Loom", "skill"), ("Team-work", "soft")],
    )
