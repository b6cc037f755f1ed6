"""Answer reuse and near-duplicate matching, checked against a brute-force comparison. All test data is synthetic."""

import random
from functools import cache

import pytest
from pyspark.sql.functions import lit

from jobledger.operators import near_texts
from jobledger.operators.enrichment import enrich_jobs
from jobledger.operators.near_texts import (
    MAX_FALSE_NEGATIVE_RATE,
    find_near_duplicates,
    choose_lsh_params,
)
from jobledger.operators.reuse import make_cached_extractor
from tests.plain_rules import tokenize_words
from tests.support import (
    make_df,
    make_job_record,
    recording_stages,
    sum_shuffle_write_bytes,
    values,
)

TEXT_SCHEMA = "text_id int, text string"


@cache
def triples(text):
    words = tokenize_words(text or "")
    return frozenset(zip(words, words[1:], words[2:]))


def similarity(left, right):
    intersection_size = len(triples(left) & triples(right))
    return intersection_size / (
        len(triples(left)) + len(triples(right)) - intersection_size or 1
    )


def make_random_text(rng, num_words):
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(num_words))


@pytest.mark.parametrize("least", [0.05, 0.5, 0.8, 0.99, 1])
def test_lsh_params_bound_false_negative_rate_and_signature_size(least):
    num_bands, rows_per_band = choose_lsh_params(least)
    assert (
        1 - least**rows_per_band
    ) ** num_bands <= MAX_FALSE_NEGATIVE_RATE and num_bands * rows_per_band <= 600


def test_near_duplicates_match_brute_force_without_comparing_all_repost_pairs(
    spark, monkeypatch
):
    rng = random.Random(9)
    ads = [make_random_text(rng, 42) for _ in range(60)]
    reposted = make_random_text(rng, 80)
    template = make_random_text(rng, 72)
    # Each ad has 40 trigrams, so appending ten words puts the Jaccard similarity exactly at the threshold.
    texts = [
        f"{ad.upper()}. {make_random_text(rng, i % 15)}" for i, ad in enumerate(ads)
    ] + ["", None, "two words"]
    sources = [*ads, "", None, "two words"]
    for corpus in (texts, sources):
        corpus += [f"{reposted} {make_random_text(rng, 2)}" for _ in range(200)]
        corpus += [f"{template} {make_random_text(rng, 10)}" for _ in range(200)]
    texts += [
        f"{template} {' '.join(source.split()[72:75])} {make_random_text(rng, 8)}"
        for source in sources[-40:]
    ]

    candidate_dfs = []
    original_best_of = near_texts._best_of
    monkeypatch.setattr(
        near_texts,
        "_best_of",
        lambda pairs, *args: candidate_dfs.append(pairs)
        or original_best_of(pairs, *args),
    )
    matches = find_near_duplicates(
        *(
            make_df(spark, TEXT_SCHEMA, enumerate(corpus))
            for corpus in (texts, sources)
        ),
        0.8,
    ).collect()
    expected = [
        text_id
        for text_id, text in enumerate(texts)
        if any(similarity(text, source) >= 0.8 for source in sources)
    ]
    assert sorted(row.text_id for row in matches) == expected
    assert all(
        row.similarity == similarity(texts[row.text_id], sources[row.source_id]) >= 0.8
        for row in matches
    )
    first_pass_count, second_pass_count = (
        pairs.select("text_id", "source_id").distinct().count()
        for pairs in candidate_dfs
    )
    assert (
        first_pass_count <= len(texts) * choose_lsh_params(0.8)[0]
        and 0 < second_pass_count <= 40
    )


def test_extractor_runs_only_on_cache_misses(spark):
    ad = make_random_text(random.Random(2), 40)
    saved_jobs = [
        make_job_record("old", 0, "a", full_description=ad, core_requirements="SQL")
    ]
    saved_jobs += [
        make_job_record(
            "new", 0, "a", days=1, full_description=ad, core_requirements=""
        )
    ]
    jobs = make_df(
        spark,
        "at int, full_description string",
        enumerate([ad, f"{ad} urgent", "Something else", None]),
    )

    def stub_extractor(df):
        return df.withColumns(
            {"answer": lit("asked"), "model_error": lit(None).cast("string")}
        )

    enriched = enrich_jobs(
        jobs,
        make_cached_extractor(make_df(spark, "saved_jobs", saved_jobs), stub_extractor),
    )
    assert values(enriched, "at", "core_requirements") == [
        (0, "SQL"),
        (1, "SQL"),
        (2, "asked"),
        (3, ""),
    ]


def test_texts_without_candidate_matches_are_not_shuffled(spark, many_partitions):
    rng = random.Random(4)
    texts, sources = (
        [make_random_text(rng, 2000) for _ in range(100)] for _ in range(2)
    )
    input_dfs = (
        make_df(spark, TEXT_SCHEMA, enumerate(corpus))
        for corpus in (texts, [*sources, f"{texts[7]} urgent"])
    )
    with recording_stages(spark) as stages:
        assert values(
            find_near_duplicates(*input_dfs, 0.8), "text_id", "source_id"
        ) == [(7, 100)]
    assert sum_shuffle_write_bytes(stages) < sum(map(len, texts)) / 3
