"""Versioned tables on the cluster's file system.

A table is a folder of versions ``v=<n>``; a version is complete once Spark's
committer has written its ``_SUCCESS`` marker, and readers take the newest
complete version. Writing version ``n`` again replaces it, which makes a
replayed micro-batch idempotent. Paths go through Hadoop's FileSystem, so the
same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
    return sorted(found)


class VersionedTable:
    """A table whose versions are numbered by micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def newest_before(self, version: int | None = None) -> int | None:
        versions = [v for v in complete_versions(self.spark, self.root) if version is None or v < version]
        return versions[-1] if versions else None

    def read(self, version: int | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={version}")

    def read_before(self, version: int | None = None) -> DataFrame:
        return self.read(self.newest_before(version))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/v={version}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` once to ``path`` (a fresh folder of this run) and reads it back.

    Used where several branches of one job consume the same expensive
    intermediate: the written table cuts the lineage, so each branch reads it
    instead of recomputing its shuffles and windows, and a lost executor does
    not force recomputation either.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
