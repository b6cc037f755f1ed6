"""Rule-based requirement extraction on synthetic job descriptions."""

import random
from collections import Counter

import pytest

from jobledger.operators import rules, skew
from jobledger.operators.enrichment import extract_requirements_by_rules
from jobledger.plans.requirements.by_rules import backfill_requirements
from jobledger.sources.tables import read_published
from tests.support import (
    make_df,
    make_job_record,
    recording_stages,
    values,
    write_tables,
)

HEADINGS = [
    ("qualifications", "requirements"),
    ("preferred qualifications", "requirements"),
    ("key responsibilities", "responsibilities"),
    ("benefits", "other"),
]
LEXICON = [
    *(
        (term, "tool")
        for term in ("Python", "R", "SQL", "C++", "C", "Spark", "Node.js")
    ),
    *((term, "tool") for term in ("Power BI", "BI Suite", "Suite")),
    *((term, "skill") for term in ("data science", "statistical modeling")),
    *((term, "domain") for term in ("credit risk", "fintech", "Spark plugs")),
    ("communication", "soft"),
]
DUTIES_TEXT = "'Key Responsibilities\nBuild credit risk dashboards in\nPower BI\n.\n"
CASES = {
    DUTIES_TEXT
    + "Qualifications\nBachelor’s degree in\nData Science\n.\nAt least 5 years of\nstatistical modeling\n.\n"
    "Fluent in\nPython/R\n,\nSQL\nand C++, with good communication.\nKnows credit risk, preferably in fintech.\n"
    "Benefits\nFree Spark training.": "statistical modeling, Python, R, SQL, C++, credit risk",
    DUTIES_TEXT: "Power BI",
    DUTIES_TEXT + "Qualifications:": "",
    "Use sql in fintech, then SQL and node.js again.": "SQL, Node.js",
    "Qualifications\nNoSQL and R&D.": "",
    "Power BI Suite": "Power BI, Suite",
    "Power. BI Suite": "BI Suite",
    "Fit Spark plugs": "",
    "Preferred Qualifications\nfintech and R\n"
    "Qualifications\nPhD with SQL. Python, fintech, SQL": "R, Python, fintech, SQL",
    "Filler without terms. " * 20_000 + "Finally C.": "C",
    " \n ": "",
    "": "",
    None: "",
}


@pytest.mark.parametrize(
    "broadcast_limit",
    [1 << 20, 0],
    ids=["small lexicon", "lexicon too large to broadcast"],
)
def test_extracts_requirements_with_custom_column_names(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_limit)
    ads = make_df(spark, "case_no int, body string", list(enumerate(CASES)) * 2)
    headings = make_df(spark, "headings", HEADINGS)
    lexicon = make_df(spark, "lexicon", LEXICON)
    extracted = extract_requirements_by_rules(
        ads, headings, lexicon, text="body", output="needs"
    )
    assert extracted.columns == ["case_no", "body", "needs"]
    assert values(extracted, "case_no", "needs") == sorted(
        list(enumerate(CASES.values())) * 2
    )


def test_matches_all_terms_in_long_text_without_sentence_boundaries(spark):
    repeats = 50_000
    documents = make_df(
        spark, "id int, full_description string", [(1, "Power BI Suite " * repeats)]
    )
    sections = rules.requirement_sections(
        documents, make_df(spark, "headings", HEADINGS), ["id"]
    )
    matches = rules.match_terms(sections, make_df(spark, "lexicon", LEXICON), ["id"])
    assert values(matches.groupBy("term").count()) == [
        ("Power BI", repeats),
        ("Suite", repeats),
    ]


def test_backfill_writes_all_records_and_fills_only_blank_requirements(spark, tmp_path):
    records = [
        make_job_record(
            "r1", 0, "a", full_description="Use SQL", core_requirements="old reply"
        ),
        make_job_record(
            "r2",
            0,
            "b",
            days=1,
            full_description="Use SQL",
            core_requirements="new reply",
        ),
        make_job_record(
            "r3", 0, "c", days=2, full_description="Use SQL", core_requirements=""
        ),
        make_job_record("r3", 1, "d", days=2, full_description="Use R"),
        make_job_record("r3", 2, "e", days=2),
    ]
    data_dir = write_tables(
        tmp_path / "in", saved_jobs=records * 2, headings=HEADINGS, lexicon=LEXICON
    )
    backfill_requirements(spark, data_dir, out_dir=str(tmp_path))
    backfilled = read_published(spark, f"{tmp_path}/backfilled_jobs")
    assert values(
        backfilled, "job_id", "full_description", "core_requirements", "origin"
    ) == [
        ("a", "Use SQL", "old reply", None),
        ("b", "Use SQL", "new reply", None),
        ("c", "Use SQL", "new reply", "reused"),
        ("d", "Use R", "R", "rules"),
        ("e", None, None, None),
    ]


@pytest.mark.parametrize(
    "most_listed", [len(HEADINGS), 0], ids=["few headings", "too many headings to list"]
)
def test_sections_are_identical_across_heading_lookup_strategies(
    spark, monkeypatch, most_listed
):
    monkeypatch.setattr(rules, "MAX_LISTED_HEADINGS", most_listed)
    texts = [
        DUTIES_TEXT + "Qualifications:\nBenefits\nTea\nQualifications\nSQL\n\n and R",
        "Hello\nBenefits",
        " ",
        None,
    ]
    documents = make_df(
        spark, "id int, full_description string", zip([None, 1, 2, 3], texts)
    )
    assert values(
        rules.requirement_sections(
            documents, make_df(spark, "headings", HEADINGS), ["id"]
        )
    ) == [
        (None, 2, "qualifications", "requirements", ""),
        (None, 4, "qualifications", "requirements", "SQL and R"),
        (1, 0, None, "responsibilities", "Hello Benefits"),
    ]


def test_match_terms_avoids_sort_operator_and_numbers_tokens_across_empty_sentences(
    spark, capsys
):
    documents = make_df(
        spark,
        "id int, full_description string",
        [(1, ". Use SQL. ? - ! Power BI.R. Then C.")],
    )
    sections = rules.requirement_sections(
        documents, make_df(spark, "headings", []), ["id"]
    )
    matches = rules.match_terms(sections, make_df(spark, "lexicon", LEXICON), ["id"])
    matches.explain("formatted")
    assert capsys.readouterr().out.count(") Sort\n") == 0
    assert values(matches, "token_no", "term") == [
        (1, "SQL"),
        (2, "Power BI"),
        (4, "R"),
        (6, "C"),
    ]


def test_peak_execution_memory_does_not_grow_with_match_count(spark):
    def measure_peak_memory(num_documents):
        documents = spark.range(num_documents, numPartitions=1).selectExpr(
            "id", "repeat('Power BI and R. ', 10) AS text"
        )
        sections = rules.requirement_sections(
            documents, make_df(spark, "headings", HEADINGS), ["id"], "text"
        )
        matches = rules.match_terms(
            sections, make_df(spark, "lexicon", LEXICON), ["id"]
        )
        with recording_stages(spark) as stages:
            assert matches.count() == 20 * num_documents
        return max(stage.peakExecutionMemory() for stage in stages)

    assert measure_peak_memory(10_000) <= measure_peak_memory(1_000)


def test_matches_are_identical_across_term_lookup_strategies(spark, monkeypatch):
    terms = [
        (term, "tool") for term in ("a a", "a b", "A-B", "b c a", "c", "c", "...")
    ] + [("c c b", "domain")]
    random_choices = random.Random(0).choices
    texts = [
        "".join(
            random_choices(["a ", "B ", "c ", "d ", ". "], [40, 30, 30, 5, 1], k=length)
        )
        for length in range(0, 600, 7)
    ]
    texts = ["a " * 301, *texts, *(f"Qualifications\n{text}" for text in texts)]
    documents = make_df(
        spark, "id int, full_description string", zip([None, *range(len(texts))], texts)
    )
    sections = rules.requirement_sections(
        documents, make_df(spark, "headings", HEADINGS), ["id"]
    )

    def find_matches(lexicon):
        return rules.match_terms(sections, make_df(spark, "lexicon", lexicon), ["id"])

    baseline_matches = find_matches(terms)
    assert values(baseline_matches.where("id IS NULL"), "token_no", "term") == [
        (token_no, "a a") for token_no in range(0, 300, 2)
    ]
    assert find_matches([]).count() == 0
    monkeypatch.setattr(rules, "MAX_LISTED_TERMS", 0)
    assert Counter(baseline_matches.collect()) == Counter(find_matches(terms).collect())
