"""Cluster jobs into role families by required skills, regardless of title."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sort_array,
    struct,
)

from jobledger.functions.items import join_items
from jobledger.models import common
from jobledger.operators.records import get_jobs_with_skills
from jobledger.operators.skew import top_per_group
from jobledger.sources.inputs import read_input
from jobledger.sources.scratch import materialize, resolve_output_folder

_SKILLS_PER_CLUSTER = 5


def train_role_clusters(jobs: DataFrame, clusters: int) -> PipelineModel:
    """Fit k-means on L2-normalized vectors of the jobs' `skills`."""
    normalizer = Normalizer(inputCol="features", outputCol="direction")
    kmeans = KMeans(
        k=clusters,
        featuresCol="direction",
        predictionCol="cluster_no",
        maxIter=20,
        seed=1,
    )
    pipeline = Pipeline(stages=[common.build_hashing_tf(), normalizer, kmeans])
    return pipeline.fit(jobs.withColumn("terms", col("skills")))


def assign_roles(model: PipelineModel, jobs: DataFrame) -> DataFrame:
    """Add `cluster_no` to jobs with `skills`."""
    return model.transform(jobs.withColumn("terms", col("skills"))).select(
        *jobs.columns, "cluster_no"
    )


def describe_clusters(assignments: DataFrame) -> DataFrame:
    """Return one row per cluster with its `cluster_size` and its most frequent skills as `cluster_skills`."""
    counts = (
        assignments.select("cluster_no", explode("skills").alias("skill"))
        .groupBy("cluster_no", "skill")
        .count()
    )
    top_skills = top_per_group(
        counts, ["cluster_no"], [desc("count"), "skill"], _SKILLS_PER_CLUSTER
    )
    sorted_skills = sort_array(collect_list(struct("place", "skill")))["skill"]
    labels = top_skills.groupBy("cluster_no").agg(
        join_items(sorted_skills).alias("cluster_skills")
    )
    return (
        assignments.groupBy("cluster_no")
        .agg(count("*").alias("cluster_size"))
        .join(labels, "cluster_no")
    )


def cluster_roles(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    clusters: int = 12,
) -> DataFrame:
    """Cluster jobs into role families by skills. Writes `roles_model`, which can assign new jobs to clusters."""
    path = f"{resolve_output_folder(spark, out_dir)}/roles_model"
    jobs = materialize(
        get_jobs_with_skills(read_input(spark, data_dir, "saved_jobs")).select(
            "job_id", "skills"
        )
    )
    if jobs.isEmpty():
        assignments = jobs.withColumn("cluster_no", lit(0))
    else:
        common.save_model(spark, train_role_clusters(jobs, clusters), path)
        assignments = materialize(assign_roles(common.load_model(spark, path), jobs))
    with_summary = assignments.join(
        broadcast(describe_clusters(assignments)), "cluster_no"
    )
    return with_summary.select("job_id", "cluster_no", "cluster_size", "cluster_skills")
