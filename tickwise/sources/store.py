"""Parquet tables in shared storage: write, read back, replace partitions.

Without a transactional table format, an upsert rewrites only the partitions it touches.
The merged partitions are first written to a staging folder, then copied over the target
with dynamic partition overwrite, because Spark cannot overwrite a folder it is reading.
A job that dies between the two steps leaves the target unchanged or partly replaced by
complete partitions; re-running the copy from the staging folder finishes it. The staging
copy is deleted once the target holds it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwise.session import run_folder


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder unless it is there."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def write_new(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a new table; fails if something is already there."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when there is none yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace the partitions present in ``df``; other partitions stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_partitions(
    spark: SparkSession, merged: DataFrame, path: str, partition_by: tuple[str, ...], schema: T.StructType
) -> None:
    """Write ``merged`` (rows of whole partitions) over the matching partitions at ``path``.

    ``merged`` may read the target itself: it is staged first, and the target is then
    overwritten from the staged copy.
    """
    staging = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    write_new(merged, staging, partition_by)
    overwrite_partitions(spark.read.schema(schema).parquet(staging), path, partition_by)
    _remove_own_folder(spark, staging)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this module created in the same call (the staging copy)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def written(df: DataFrame, job: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written once to a fresh folder in shared storage and read back.

    Cuts the lineage: what is built on the result survives lost executors without
    recomputing ``df``, and several uses of it compute it once.
    """
    path = f"{run_folder(df.sparkSession, job)}/table"
    write_new(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
