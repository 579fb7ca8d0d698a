"""Read the captured tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookdepth.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the same table; new files below its path are new input."""
    reader = spark.readStream.schema(TABLES[name]).option("basePath", root.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The file source takes folders or globs; the one-character class makes
    # the table path a glob, so it matches a single file or a folder of files.
    path = table_path(root, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
