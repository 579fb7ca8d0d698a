"""Upkeep of the stored history: repair after restarts, and packing of many small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookdepth.functions.text import utc_hour
from bookdepth.operators import history as hi

MAX_BYTES = 128 << 20
READABLE = " AND ".join(f"{c} IS NOT NULL" for c in hi.SIX)


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """Stored lines that lack one of the six values, with the place where they stand."""
    return hi.parse_lines(lines, "line").where(f"NOT ({READABLE})").select("dt_hour", "file_name", "line_no", "line")


def repair_history(lines: DataFrame, results: DataFrame) -> DataFrame:
    """Every stored or recomputed (symbol, window_start) with the one line that the repaired history holds for it.

    The recomputed line wins. A window that cannot be recomputed keeps the line written last and is 'unverified'.
    """
    keys = ["symbol", "window_start"]
    true = hi.csv_lines(results).select(*keys, F.col("line").alias("true_line"))
    stored = (hi.parse_lines(lines, "line").where(READABLE).groupBy(*keys)
              .agg(F.count("*").alias("stored_lines"), F.min("line").alias("low"), F.max("line").alias("high"),
                   F.max_by("line", F.struct("dt_hour", "file_name", "line_no")).alias("last_line")))
    status = (F.when(F.col("last_line").isNull(), "missing").when(F.col("true_line").isNull(), "unverified")
              .when((F.col("low") == F.col("true_line")) & (F.col("high") == F.col("true_line")), "correct").otherwise("corrected"))
    return stored.join(true, keys, "full").select(*keys, F.coalesce("stored_lines", F.lit(0)).cast("long").alias("stored_lines"),
                                                  status.alias("status"), F.coalesce("true_line", "last_line").alias("line"))


def changed_hours(repaired: DataFrame, stored: DataFrame) -> DataFrame:
    """The dt_hour values whose lines differ between two histories (both with dt_hour and line), repeats counted."""
    content = [F.count("*").alias("n"), F.sum(F.xxhash64("line").cast("decimal(38,0)")).alias("sum")]
    a, b = (x.groupBy("dt_hour").agg(*content) for x in (repaired, stored))
    return a.exceptAll(b).select("dt_hour").distinct()


def hourly(repaired: DataFrame) -> DataFrame:
    """The repaired lines with the UTC hour folder in which they belong."""
    return repaired.select("line", utc_hour(F.col("window_start")).alias("dt_hour"))


def packed(lines: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """dt_hour, file_name, line_no and line, with the number of the packed ``file`` that takes each line.

    Lines keep their order. A file takes the lines that start in one stretch of half of ``max_bytes``, so it cannot
    exceed it; a line longer than that half has a file of its own. Offsets add up over files first, then within each.
    """
    size = F.octet_length("line").cast("long") + 1
    sizes = lines.groupBy("dt_hour", "file_name").agg(F.sum(size).alias("size"))
    before = Window.partitionBy("dt_hour").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("dt_hour", "file_name", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("dt_hour", "file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    half = max(1, max_bytes // 2)
    offset = F.col("start") + F.coalesce(F.sum(size).over(within), F.lit(0))
    file = 2 * F.floor(offset / half) + (size > half).cast("long")
    return lines.withColumn("_size", size).join(starts, ["dt_hour", "file_name"]).withColumn("file", file).drop("start", "_size")


def compaction_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per hour folder: files and lines before, bytes with line breaks, and files after (``files``: dt_hour, file)."""
    after = files.groupBy("dt_hour").agg(F.count_distinct("file").alias("files_after"))
    return (lines.groupBy("dt_hour").agg(F.count_distinct("file_name").alias("files_before"), F.count("*").alias("lines"),
                                         F.sum(F.octet_length("line") + 1).cast("long").alias("bytes")).join(after, "dt_hour"))
