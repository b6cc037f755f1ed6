"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import logging
from itertools import combinations

import pytest

from jobledger.llm import jaccard_join
from jobledger.llm.jaccard_join import SimilarityConfig, similarity_classes
from jobledger.llm.lsh_forest import ForestConfig
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    split_words,
    make_dirty_documents,
    assign_doc_ids,
)


def shingles(text):
    words = split_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force(texts):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in texts.items() if text is not None
    }
    link_counts = dict.fromkeys(texts, 0)
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(shingle_sets, 2):
        if 5 * len(shingle_sets[left] & shingle_sets[right]) >= 4 * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: (min(components[doc_id]), link_counts[doc_id]) for doc_id in texts}


def test_matches_brute_force_on_large_cluster_chain_and_threshold_pairs(spark):
    generator = TextGenerator(5)
    base_text = generator.prose(250)
    chain = [generator.prose(200)]
    long_text = generator.prose(20_000)
    for _ in range(12):
        chain.append(generator.edited(chain[-1], 3))
    unique_words = [f"w{i}" for i in range(104)]
    boundary_texts = [" ".join(unique_words[:count]) for count in (104, 84, 83)]
    near_duplicates = [
        generator.edited(base_text, generator.random.randint(1, 5)) for _ in range(80)
    ]
    texts = [
        base_text,
        *generator.repetitive_corpus(),
        *near_duplicates,
        *chain,
        *boundary_texts,
    ]
    texts = assign_doc_ids([*texts, long_text, generator.edited(long_text, 300)])
    result_df = similarity_classes(
        make_dirty_documents(spark, texts), SimilarityConfig(block_texts=16)
    )
    assert collect_by_doc_id(result_df, "class_id", "n_links") == brute_force(texts)


def make_templated_pages(generator, num_pages, num_body_words):
    template = generator.prose(150)
    return [template + generator.prose(num_body_words) for _ in range(num_pages)]


def test_skips_tile_comparisons_for_pages_sharing_only_a_template(spark, monkeypatch):
    generator, visit_dfs = TextGenerator(18), []
    # Pairwise similarity is about 60% for the first template's pages and about 75% for the second's.
    texts = assign_doc_ids(
        make_templated_pages(generator, 600, 50)
        + make_templated_pages(generator, 600, 24)
    )
    original_visits = jaccard_join._visits

    def record_visits(nodes, members):
        visit_dfs.append(original_visits(nodes, members))
        return visit_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_visits", record_visits)
    assert similarity_classes(documents(spark, texts)).where("n_links > 0").count() == 0
    assert [df.count() for df in visit_dfs] == [0]


def test_finds_all_links_among_templated_pages(spark):
    generator = TextGenerator(19)
    template = generator.prose(150)
    pages = [
        template + generator.prose(num_body_words)
        for num_body_words in (*range(0, 60, 2), 36, 37, 18, 19)
    ]
    # The last two texts share 80 of their 90 shingles: exactly at the Jaccard threshold and the minimum overlap.
    shared_prefix = " ".join(f"w{i}" for i in range(84))
    boundary_texts = [
        f"{shared_prefix} {' '.join(f'{letter}{i}' for i in range(10))}"
        for letter in "ab"
    ]
    texts = assign_doc_ids(
        [
            *pages[::-1],
            *(generator.edited(page, 2) for page in pages[20:]),
            *boundary_texts,
        ]
    )
    result_df = similarity_classes(
        documents(spark, texts), SimilarityConfig(block_texts=8)
    )
    assert collect_by_doc_id(result_df, "class_id", "n_links") == brute_force(texts)


def test_shortens_prefixes_until_measured_recall_meets_target(spark, caplog):
    class OverestimatedRecallConfig(ForestConfig):
        def recall(self, similarity, depth):
            return 1.0 if depth <= 5 else 0.0

    generator = TextGenerator(6)
    originals = [generator.prose(200) for _ in range(150)]
    texts = assign_doc_ids(
        [*originals, *(generator.edited(text, 4) for text in originals)]
    )
    config = SimilarityConfig(recall=0.97, forest=OverestimatedRecallConfig(trees=6))
    with caplog.at_level(logging.INFO, "jobledger.llm.jaccard_join"):
        result_df = similarity_classes(documents(spark, texts), config)
    assert len(caplog.records) > 1
    total_links = sum(
        count for (count,) in collect_by_doc_id(result_df, "n_links").values()
    )
    assert (
        total_links >= 0.95 * sum(count for _, count in brute_force(texts).values()) > 0
    )


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError):
        SimilarityConfig(forest=ForestConfig(trees=1))


def test_handles_empty_input(spark):
    assert similarity_classes(documents(spark, {})).count() == 0
