"""Check nearest neighbours, recommendations and learning plans against brute-force implementations."""

import random
from collections import Counter, defaultdict

import pytest

from jobledger.operators import similarity
from jobledger.plans.market.skills import similar_jobs
from jobledger.plans.tracking.advice import learning_plan, match_jobs_to_sheets
from tests.support import (
    make_df,
    job_url,
    make_incompressible_text,
    read_rows,
    make_job_record,
    recording_stages,
    make_sheet,
    sum_shuffle_write_bytes,
    run_named_statement,
    make_tracker_row,
    values,
    write_tables,
)

SKILLS = [f"skill {i}" for i in range(16)]


def sample_skills(rng, max_skills):
    """Sample skills from a small pool, so sets overlap heavily and candidates exceed every top-k limit."""
    return sorted(
        set(
            rng.choices(
                SKILLS, weights=range(len(SKILLS), 0, -1), k=rng.randint(1, max_skills)
            )
        )
    )


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Many jobs share one skill set (nearly all tracked by sheet 0), and many have long, near-duplicate sets."""
    rng = random.Random(3)
    large_sets = [SKILLS[start:] for start in range(10)] + [
        [*SKILLS[3:], f"rare {i % 50}"] for i in range(70)
    ]
    job_skills = (
        [SKILLS[:2]] * 200 + [sample_skills(rng, 8) for _ in range(390)] + large_sets
    )
    sheet_skills = [SKILLS[:2], None, *(sample_skills(rng, 9) for _ in range(38))]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        saved_jobs=[
            make_job_record("run", i, f"{i:03d}", core_requirements=", ".join(skills))
            for i, skills in enumerate(job_skills)
        ],
        sheets=[make_sheet(i, skills=skills) for i, skills in enumerate(sheet_skills)],
        tracker=[
            *(make_tracker_row(i, 0, url=job_url(f"{i:03d}")) for i in range(196)),
            *(
                make_tracker_row(i, i % 40, url=job_url(rng.randrange(200, 600)))
                for i in range(200, 3000)
            ),
        ],
    )


@pytest.fixture(params=["data_dir", "crowded_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def read_skills_by_job(input_dir):
    skills = defaultdict(set)
    for row in run_named_statement(input_dir, "job_skills"):
        skills[row["job_id"]].add(row["skill"])
    return skills


def assert_top_matches(actual, scores, top_k):
    """Check (key, rank, candidate, score) rows against `scores`, which covers every eligible candidate per key."""
    rankings = defaultdict(list)
    for key, rank, candidate, score in actual:
        rankings[key].append((-score, candidate))
        assert rank == len(rankings[key]) and score == scores[key][candidate]
    for key, candidate_scores in scores.items():
        assert rankings[key] == sorted(set(rankings[key]))
        assert [-score for score, _ in rankings[key]] == sorted(
            candidate_scores.values(), reverse=True
        )[:top_k]


def compute_pairwise_similarities(skills, threshold):
    def compute_jaccard_scores(job):
        left = skills[job]
        return (
            (other, len(left & right) / len(left | right))
            for other, right in skills.items()
            if other != job
        )

    return {
        job: {
            other: score
            for other, score in compute_jaccard_scores(job)
            if score >= threshold
        }
        for job in skills
    }


def test_similar_jobs_match_brute_force(spark, tables):
    actual = values(
        similar_jobs(spark, tables), "job_id", "place", "other_job_id", "similarity"
    )
    assert_top_matches(
        actual, compute_pairwise_similarities(read_skills_by_job(tables), 0.5), 5
    )


def test_similar_jobs_are_exact_when_most_sets_exceed_enumeration_limit(
    spark, crowded_dir
):
    skills = read_skills_by_job(crowded_dir)
    jobs_df = make_df(
        spark,
        "job_id string, skills array<string>",
        [(job, list(skill_set)) for job, skill_set in skills.items()],
    )
    neighbours_df = similarity.find_similar_jobs(
        jobs_df, size=3, min_similarity=0.7, max_enumerated=3
    )
    actual = values(neighbours_df, "job_id", "place", "other_job_id", "similarity")
    assert_top_matches(actual, compute_pairwise_similarities(skills, 0.7), 3)


def test_recommendations_match_brute_force(spark, tables):
    skills = read_skills_by_job(tables)
    urls = {
        row["job_id"]: row["url"]
        for row in run_named_statement(tables, "latest_records")
    }
    tracked = {(row["sheet_id"], row["url"]) for row in read_rows(tables, "tracker")}
    fit_scores = {}
    for sheet in read_rows(tables, "sheets"):
        sheet_skills = {
            skill.strip().lower() for skill in sheet["skills"] or [] if skill
        }
        untracked = (
            job for job in skills if (sheet["sheet_id"], urls[job]) not in tracked
        )
        eligible = (job for job in untracked if len(skills[job] & sheet_skills) >= 2)
        fit_scores[sheet["sheet_id"]] = {
            job: len(skills[job] & sheet_skills) / len(skills[job]) for job in eligible
        }

    actual = values(
        match_jobs_to_sheets(spark, tables), "sheet_id", "place", "job_id", "fit", "met"
    )
    assert_top_matches([row[:4] for row in actual], fit_scores, 10)
    assert all(
        met_count / len(skills[job]) == fit for _, _, job, fit, met_count in actual
    )


def test_learning_plan_matches_greedy_reference(spark, data_dir):
    rows = sorted(read_rows(data_dir, "tracker"), key=lambda row: row["row_no"])
    last_row_numbers = {
        (row["sheet_id"], row["url"]): row["row_no"] for row in rows if row["url"]
    }
    skill_gaps = {
        (sheet_id, row_no): set() for (sheet_id, _), row_no in last_row_numbers.items()
    }
    for requirement in run_named_statement(data_dir, "asked_items"):
        if not requirement["is_met"]:
            skill_gaps.get((requirement["sheet_id"], requirement["row_no"]), set()).add(
                requirement["skill"]
            )

    expected = []
    for sheet_id in {sheet_id for sheet_id, _ in skill_gaps}:
        remaining = [
            gap
            for (gap_sheet_id, _), gap in skill_gaps.items()
            if gap_sheet_id == sheet_id
        ]
        for step_no in range(1, 6):
            demand = Counter(skill for gap in remaining for skill in gap)
            if demand:
                neg_unlocked, neg_demand, skill = min(
                    (-remaining.count({skill}), -count, skill)
                    for skill, count in demand.items()
                )
                expected.append((sheet_id, step_no, skill, -neg_unlocked, -neg_demand))
                remaining = [gap - {skill} for gap in remaining]
    assert values(learning_plan(spark, data_dir)) == sorted(expected)


def test_skill_lists_are_not_shuffled_once_per_candidate(
    spark, tmp_path, many_partitions
):
    rng = random.Random(5)
    skill_pool = [make_incompressible_text(i, 200) for i in range(40)]
    jobs = [
        make_job_record(
            "run", i, str(i), core_requirements=", ".join(rng.sample(skill_pool, 4))
        )
        for i in range(1000)
    ]
    sheets = [make_sheet(i, skills=rng.sample(skill_pool, 20)) for i in range(200)]
    input_dir = write_tables(tmp_path, saved_jobs=jobs, sheets=sheets)
    with recording_stages(spark) as stages:
        assert len(match_jobs_to_sheets(spark, input_dir).collect()) == 2000
    candidate_stages = [
        stage for stage in stages if stage.shuffleWriteRecords() > 100_000
    ]
    assert len(candidate_stages) == 1
    assert (
        sum_shuffle_write_bytes(candidate_stages)
        < 20 * candidate_stages[0].shuffleWriteRecords()
    )


def test_skill_subsets_are_shuffled_once(spark, many_partitions):
    rng = random.Random(7)
    skills = {f"{i:03d}": set(rng.sample(SKILLS, 8)) for i in range(200)}
    jobs_df = make_df(
        spark,
        "job_id string, skills array<string>",
        [(job, list(skill_set)) for job, skill_set in skills.items()],
    )
    with recording_stages(spark) as stages:
        actual = values(
            similarity.find_similar_jobs(jobs_df),
            "job_id",
            "place",
            "other_job_id",
            "similarity",
        )
    assert_top_matches(actual, compute_pairwise_similarities(skills, 0.5), 5)
    # A set of eight skills has 163 subsets of size four or more.
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * 163 * len(skills)
