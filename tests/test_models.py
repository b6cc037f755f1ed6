"""Tests for ML models: holdout performance, correctness of reported metrics, and insufficient training data."""

import math
from collections import Counter, defaultdict
from statistics import mean, median

import pytest

from jobledger.models import (
    classification,
    common,
    extractor,
    headings,
    priority,
    roles,
    salary,
)
from jobledger.plans.tracking.follow_ups import apply_learned_models
from jobledger.sources.tables import read_published
from tests.support import (
    make_df,
    read_rows,
    make_job_record,
    search,
    run_named_statement,
    make_tracker_row,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(request, sample_tables):
    return str(sample_tables / (request.config.getoption("--tables", None) or "sf0.01"))


@pytest.fixture(scope="module")
def skills(tables):
    skills_by_job = defaultdict(set)
    for row in run_named_statement(tables, "job_skills"):
        skills_by_job[row["job_id"]].add(row["skill"])
    return dict(skills_by_job)


def held_out(rows, tables):
    """Return the test split, after asserting that it is the most recent 20% of the labelled jobs."""
    saved_at = {
        row["job_id"]: row["saved_at"]
        for row in run_named_statement(tables, "latest_records")
    }
    labelled = [row for row in rows if row.split != "unlabelled"]
    labelled.sort(key=lambda row: (saved_at[row.job_id], row.job_id))
    test_size = len(labelled) // 5
    assert [row.split for row in labelled] == ["train"] * (
        len(labelled) - test_size
    ) + ["test"] * test_size
    return labelled[-test_size:]


def test_classification_holdout_accuracy(spark, tables, tmp_path):
    rows = classification.predict_classification(
        spark, tables, out_dir=str(tmp_path)
    ).collect()
    assert all((row.split == "unlabelled") == (not row.classification) for row in rows)
    assert {row.predicted for row in rows} <= {
        row.classification for row in rows if row.split == "train"
    }
    accuracy = mean(
        row.predicted == row.classification for row in held_out(rows, tables)
    )
    assert accuracy >= 0.65
    assert read_published(
        spark, f"{tmp_path}/classification_scores"
    ).first().accuracy == pytest.approx(accuracy)


def test_salary_model_beats_median_baseline(spark, tables, tmp_path):
    rows = salary.predict_salary(spark, tables, out_dir=str(tmp_path)).collect()
    idr_ranges = (
        row
        for row in run_named_statement(tables, "salary_ranges")
        if row["currency"] == "IDR"
    )
    midpoints = {row["job_id"]: (row["low"] + row["high"]) / 2 for row in idr_ranges}
    assert {row.job_id: row.pay for row in rows if row.pay} == midpoints
    assert all(0 < row.predicted_pay < math.inf for row in rows)
    median_pay = median(row.pay for row in rows if row.split == "train")
    test_rows = held_out(rows, tables)
    mae = mean(abs(row.pay - row.predicted_pay) for row in test_rows)
    assert mae <= 0.75 * mean(abs(row.pay - median_pay) for row in test_rows)
    assert read_published(
        spark, f"{tmp_path}/salary_scores"
    ).first().mean_absolute_error == pytest.approx(mae)


def test_priority_holdout_auc(spark, tables, tmp_path):
    rows = priority.predict_apply(spark, tables, out_dir=str(tmp_path)).collect()
    labels = defaultdict(dict)
    for row in sorted(read_rows(tables, "tracker"), key=lambda row: row["row_no"]):
        if row["url"]:
            labels[row["sheet_id"]][row["url"]] = labels[row["sheet_id"]].get(
                row["url"]
            ) or bool(row["apply"])
    assert sorted(row[:4] for row in rows) == sorted(
        (
            sheet_id,
            url,
            "test" if i >= len(sheet_labels) - len(sheet_labels) // 5 else "train",
            applied,
        )
        for sheet_id, sheet_labels in labels.items()
        for i, (url, applied) in enumerate(sheet_labels.items())
    )
    assert all(0 <= row.score <= 1 for row in rows)

    test_rows = [row for row in rows if row.split == "test"]
    positive_scores, negative_scores = (
        [row.score for row in test_rows if row.applied == label]
        for label in (True, False)
    )
    auc = mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc >= 0.65
    assert read_published(
        spark, f"{tmp_path}/priority_scores"
    ).first().area_under_roc == pytest.approx(auc)


def test_extractor_holdout_f1(spark, tables, skills, tmp_path):
    rows = extractor.learn_requirements(spark, tables, out_dir=str(tmp_path)).collect()
    assert all(
        row.predicted == sorted({skill.lower() for skill in row.predicted})
        for row in rows
    )
    test_rows = held_out(rows, tables)
    predicted = {(row.job_id, skill) for row in test_rows for skill in row.predicted}
    labelled = {
        (row.job_id, skill) for row in test_rows for skill in skills[row.job_id]
    }
    true_positives = len(predicted & labelled)
    assert 2 * true_positives / (len(predicted) + len(labelled)) >= 0.6
    metrics = read_published(spark, f"{tmp_path}/requirements_scores").first()
    assert (metrics.precision, metrics.recall) == pytest.approx(
        (true_positives / len(predicted), true_positives / len(labelled))
    )


def spread(skill_sets):
    """Return the sum of squared distances from the L2-normalized skill vectors to their centroid."""
    vector_sum = Counter()
    for skill_set in skill_sets:
        vector_sum.update(dict.fromkeys(skill_set, len(skill_set) ** -0.5))
    return len(skill_sets) - sum(weight**2 for weight in vector_sum.values()) / len(
        skill_sets
    )


def test_role_clusters(spark, tables, skills, tmp_path):
    rows = roles.cluster_roles(spark, tables, out_dir=str(tmp_path)).collect()
    assert sorted(row.job_id for row in rows) == sorted(skills)
    clusters = defaultdict(list)
    for row in rows:
        clusters[row[1:]].append(skills[row.job_id])
    assert len(clusters) <= 12
    for (_, size, top_skills), members in clusters.items():
        counts = Counter(skill for skill_set in members for skill in skill_set)
        assert (size, top_skills) == (
            len(members),
            ", ".join(sorted(counts, key=lambda skill: (-counts[skill], skill))[:5]),
        )
    assert sum(map(spread, clusters.values())) <= 0.92 * spread(skills.values())

    new_job_df = make_df(
        spark, "skills array<string>", [(sorted(skills[rows[0].job_id], reverse=True),)]
    )
    assigned_df = roles.assign_roles(
        common.load_model(spark, f"{tmp_path}/roles_model"), new_job_df
    )
    assert assigned_df.first().cluster_no == rows[0].cluster_no


def test_rediscovers_removed_headings(spark, tables, tmp_path):
    removed = {"key requirements", "persyaratan"}
    known_headings = [
        row for row in read_rows(tables, "headings") if row["heading"] not in removed
    ]
    input_dir = write_tables(
        tmp_path, saved_jobs=read_rows(tables, "saved_jobs"), headings=known_headings
    )
    discovered = {
        row.heading for row in headings.discover_headings(spark, input_dir).collect()
    }
    assert removed <= discovered and len(discovered) <= 10
    assert not discovered & {row["heading"] for row in known_headings}


def test_discovers_seven_word_heading(spark, tmp_path):
    ad = {
        "full_description": "We cook.\nWhat we are looking for in you\nGood SQL.",
        "core_requirements": "SQL",
    }
    input_dir = write_tables(
        tmp_path,
        saved_jobs=[
            make_job_record("run", n, str(n), company=f"Firm {n}", **ad)
            for n in range(5)
        ],
    )
    discovered = headings.discover_headings(spark, input_dir).collect()
    assert [row.heading for row in discovered] == ["what we are looking for in you"]


@pytest.mark.parametrize(
    "job, column, without_labels, from_one_example",
    [
        (classification.predict_classification, "predicted", None, "Cooking"),
        (salary.predict_salary, "predicted_pay", None, pytest.approx(5e6)),
        (extractor.learn_requirements, "predicted", [], ["soup"]),
    ],
)
def test_handles_zero_or_one_training_example(
    spark, tmp_path, job, column, without_labels, from_one_example
):
    unlabelled = make_job_record("run", 0, "bare", full_description="Make soup")
    labels = {
        "classification": "Cooking",
        "salary": "Rp 5 jt",
        "core_requirements": "Soup",
    }
    labelled = make_job_record(
        "run", 1, "example", full_description="Make soup", **labels
    )
    untrained_df = job(spark, write_tables(tmp_path / "none", saved_jobs=[unlabelled]))
    assert values(untrained_df, "split", column) == [("unlabelled", without_labels)]
    trained_df = job(
        spark, write_tables(tmp_path / "one", saved_jobs=[unlabelled, labelled])
    )
    assert values(trained_df, "split", column) == [
        ("train", from_one_example),
        ("unlabelled", from_one_example),
    ]


def test_priority_without_positive_labels_or_sheets(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, tracker=[make_tracker_row(1, url="a"), make_tracker_row(2, url="")]
    )
    assert values(priority.predict_apply(spark, input_dir)) == [
        (1, "a", "train", False, 0.0)
    ]


def test_description_is_tokenized_once(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path,
        saved_jobs=[make_job_record("run", 0, "a", full_description="We use SQL")],
    )
    phrases_df = make_df(
        spark, "phrase array<string>, skill string", [(["sql"], "sql")]
    )
    mentions_df = extractor._find_skill_mentions(
        spark.read.parquet(f"{input_dir}/saved_jobs.parquet"), phrases_df
    )
    mentions_df.explain("formatted")
    assert capsys.readouterr().out.count("regexp_extract_all(") == 1
    assert values(mentions_df, "job_id", "skill") == [("a", "sql")]


def test_training_and_evaluation_reuse_labelled_jobs(spark, tmp_path, monkeypatch):
    calls, original_fn = [], priority.labelled_jobs
    monkeypatch.setattr(
        priority,
        "labelled_jobs",
        lambda *tables: calls.append(tables) or original_fn(*tables),
    )
    assert apply_learned_models(
        spark, write_tables(tmp_path, searches=[search(1)])
    ).isEmpty()
    assert len(calls) == 1
