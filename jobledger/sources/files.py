"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves consistently on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of `df`, including empty files. The list stays in the JVM."""
    spark = df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names_descending(
    spark: SparkSession, folder: str, prefix: str
) -> Iterator[str]:
    """Yield entry names starting with `prefix` in descending order, or nothing if `folder` does not exist."""
    escaped_prefix = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", f"{folder}/{prefix}")
    file_system, pattern = resolve_hadoop_path(spark, f"{escaped_prefix}*")
    for status in reversed(file_system.globStatus(pattern) or ()):
        yield status.getPath().getName()
