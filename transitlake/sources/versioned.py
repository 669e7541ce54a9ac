"""Versioned Parquet tables.

Plain Parquet cannot be updated in place, and a job must never overwrite a
path it is reading.  A versioned table is a folder of immutable, numbered
versions; the current one is the highest that was written to the end.  Spark
adds a version's ``_SUCCESS`` file last, so a job that breaks off leaves the
previous version current, and no file is ever replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, root: str) -> list[tuple[str, bool]]:
    """Names of all versions in order, and whether each is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory())
    return [(n, fs.exists(path(f"{root.rstrip('/')}/{n}/_SUCCESS"))) for n in names if n.startswith("v-")]


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version, or None when nothing was ever written."""
    versions = _versions(spark, root)
    complete = [name for name, done in versions if done]
    return complete[-1] if complete else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version, or None when the table has none yet."""
    version = current_version(spark, root)
    if version is None:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/{version}")


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next version and return it read back."""
    spark = df.sparkSession
    versions = _versions(spark, root)
    number = int(versions[-1][0].split("-")[1]) + 1 if versions else 1
    path = f"{root.rstrip('/')}/v-{number:012d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
