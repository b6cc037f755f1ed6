"""Fuzzy matching, checked against brute-force reference implementations. All job ads and misspellings are synthetic."""

import random

import pytest

from jobledger.operators import skew
from jobledger.operators.spelling import (
    SpellingTolerance,
    extract_tolerant_requirements,
    find_similar_headings,
    find_similar_words,
)
from jobledger.plans.requirements.by_rules import tolerant_requirements
from tests.plain_rules import (
    find_nearest_heading,
    find_nearest_word,
    build_reference_extractor,
)
from tests.support import make_df, read_rows, values

HEADINGS = {
    "requirements": "requirements",
    "qualifications": "requirements",
    "preferred qualifications": "requirements",
    "what makes you a good fit": "requirements",
    "responsibilities": "responsibilities",
    "benefits": "other",
}
LEXICON = {
    "Kubernetes": "tool",
    "R": "tool",
    "React": "tool",
    "machine learning": "skill",
    "insurance": "domain",
}


def make_string_df(spark, column_name, texts):
    return make_df(spark, f"{column_name} string", [(text,) for text in texts])


def make_random_strings(seed, count, alphabet, max_length):
    rng = random.Random(seed)
    return {
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    }


def test_similar_words_match_brute_force_edit_distance(spark):
    words = make_random_strings(1, 1500, "abé𝐱", 7)
    vocabulary = make_random_strings(2, 150, "abé𝐱", 6)
    expected = sorted(
        (word, nearest)
        for word in words
        if (nearest := find_nearest_word(word, vocabulary, 4)) != word
    )
    assert len(expected) > 100
    assert (
        values(
            find_similar_words(
                make_string_df(spark, "written", words),
                make_string_df(spark, "word", vocabulary),
                4,
            )
        )
        == expected
    )


@pytest.mark.parametrize("least", ["0.5", "0.7"])
def test_similar_headings_match_brute_force_cosine_at_threshold_and_on_ties(
    spark, least
):
    lines = make_random_strings(3, 600, "ab 𝐱", 12) | {"123456789uvw"}
    headings = make_random_strings(4, 30, "ab 𝐱", 9) | {"123456789xyz"}
    expected = sorted(
        (line, nearest)
        for line in lines - headings
        if (nearest := find_nearest_heading(line, headings, least))
    )
    assert ("123456789uvw", "123456789xyz") in expected
    matches = find_similar_headings(
        make_string_df(spark, "written", lines),
        make_string_df(spark, "heading", headings),
        float(least),
    )
    assert values(matches, "written", "heading") == expected


def test_matches_heading_variants_with_high_precision_and_recall(spark):
    variants_by_kind = {
        "requirements": "job requirements|requirement|requirments|the requirements|qualification|our qualifications"
        "|minimum qualifications|preferred qualification|what makes you a great fit|basic requirements",
        "responsibilities": "your responsibilities|job responsibilities|responsibility|responsibilites",
        "other": "our benefits|benefit",
    }
    expected_kinds = {
        line: kind
        for kind, lines in variants_by_kind.items()
        for line in lines.split("|")
    }
    non_headings = (
        "gather business requirements from users|you will be responsible for reports|quality assurance|certifications"
        "|a good fit for night owls|requires travel|applications close in may|we offer benefits and a bonus|python"
    )
    lines = make_string_df(
        spark, "written", [*expected_kinds, *non_headings.split("|")]
    )
    matches = find_similar_headings(
        lines, make_string_df(spark, "heading", HEADINGS), 0.7
    )
    is_correct = [
        expected_kinds.get(line) == HEADINGS[heading]
        for line, heading in values(matches, "written", "heading")
    ]
    assert all(is_correct) and sum(is_correct) / len(expected_kinds) >= 0.9


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_extracts_misspelled_requirements_with_custom_column_names(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    ad = "R is fun.\nJob Requirements:\nKubernets, Reakt, S and machin lerning. Kubernets in insurence.\nBenefit\nReact"
    expected_by_text = {
        ad: "Kubernetes, machine learning, insurance",
        "Prefered qualifications\ninsurance or R": "R",
        "Requirements\nPreferaby insurance. A bachelr in React. A bachelor in R": "insurance, React",
        "Our benefits\nKubernetse, Kuberneetes " + "x" * 50_000: "Kubernetes",
        "": "",
        None: "",
    }
    df = make_df(
        spark, "records int, text string", list(enumerate([*expected_by_text, ad]))
    )
    rules = make_df(spark, "headings", HEADINGS.items()), make_df(
        spark, "lexicon", LEXICON.items()
    )
    extracted, corrections = extract_tolerant_requirements(
        df, *rules, text="text", output="line"
    )
    assert [line for _, _, line in values(extracted)] == [
        *expected_by_text.values(),
        expected_by_text[ad],
    ]
    assert values(corrections.where("records = 2"), "unit", "written", "read_as") == [
        ("line", "benefit", "benefits"),
        ("line", "job requirements", "requirements"),
        ("token", "insurence", "insurance"),
        ("token", "kubernets", "kubernetes"),
        ("token", "lerning", "learning"),
        ("token", "machin", "machine"),
    ]


def test_tolerant_requirements_job_matches_reference_extractor(spark, data_dir):
    extract = build_reference_extractor(data_dir)
    records = read_rows(data_dir, "saved_jobs")
    expected = {
        (row["run_id"], row["pos"], extract(row["full_description"])) for row in records
    }
    assert values(
        tolerant_requirements(spark, data_dir), "run_id", "pos", "core_requirements"
    ) == sorted(expected)


def test_rejects_zero_min_similarity():
    with pytest.raises(ValueError, match="similarity"):
        SpellingTolerance(min_similarity=0)
