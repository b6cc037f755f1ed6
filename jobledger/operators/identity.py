"""Entity resolution for vacancies with multiple job ids and employers with multiple names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    to_json,
    when,
    xxhash64,
)

from jobledger.functions.columns import all_of
from jobledger.functions.text import blank_to_null, digest, is_filled, normalized_key
from jobledger.operators.components import group_linked_nodes
from jobledger.operators.records import latest_records
from jobledger.operators.skew import most_frequent, salted_join, adaptive_skew_join
from jobledger.sources.scratch import materialize


def _match_key(*fields: str) -> Column:
    """Hash `fields` into a case-insensitive match key, or null if any field is blank."""
    return when(
        all_of(map(is_filled, fields)), digest(to_json(array(*map(lower, fields))))
    )


def repost_groups(saved_jobs: DataFrame) -> DataFrame:
    """Group reposts and return each job's `group_id`, `group_size` and the group's `first_seen`.

    Jobs from the same company are linked if they share a title and location, or a description.
    """
    match_keys = array_compact(
        array(
            _match_key("company", "title", "location"),
            _match_key("company", "full_description"),
        )
    )
    fingerprinted = saved_jobs.withColumns(
        {"links": match_keys, "near": xxhash64(lower("company"))}
    )
    jobs = materialize(
        latest_records(fingerprinted, "links", "near").withColumnRenamed(
            "job_id", "node"
        )
    )
    components = group_linked_nodes(
        jobs.select("node", explode("links").alias("link"), "near")
    )

    members = jobs.join(components, "node", "left").select(
        col("node").alias("job_id"),
        coalesce("root", "node").alias("group_id"),
        "first_seen",
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.min("first_seen").alias("first_seen")
    )
    grouped = adaptive_skew_join(members.drop("first_seen"), groups, ["group_id"])
    return grouped.select("job_id", "group_id", "group_size", "first_seen")


def employer_groups(saved_jobs: DataFrame) -> DataFrame:
    """Map each company name to `employer`, its group's name with the most jobs, and count the group's `names` and `jobs`.

    Names are linked if they share a job id or differ only in case and punctuation.
    """
    with_company = saved_jobs.where(is_filled("company"))
    company_jobs = materialize(
        with_company.select(col("company").alias("node"), "job_id").distinct()
    )
    normalized_name = normalized_key("node")
    match_keys = array(
        concat(lit("job:"), "job_id"),
        concat(lit("name:"), blank_to_null(normalized_name)),
    )
    components = group_linked_nodes(
        company_jobs.select(
            "node",
            explode(array_compact(match_keys)).alias("link"),
            normalized_name.alias("near"),
        )
    )

    grouped = salted_join(
        company_jobs, components, ["node"], "left", spread_by=["job_id"]
    )
    grouped = grouped.withColumn("root", coalesce("root", "node"))
    jobs_per_name = grouped.groupBy("root", "node").agg(count("*").alias("name_jobs"))
    employers = jobs_per_name.groupBy("root").agg(
        most_frequent("node", "name_jobs").alias("employer"), count("*").alias("names")
    )
    jobs_per_group = grouped.groupBy("root").agg(count_distinct("job_id").alias("jobs"))
    resolved = adaptive_skew_join(
        jobs_per_name, employers.join(jobs_per_group, "root"), ["root"]
    )
    return resolved.select(col("node").alias("company"), "employer", "names", "jobs")
