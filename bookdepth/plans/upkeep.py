"""Jobs that keep stored data in order: history repair and compaction, and the log in another format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.operators import eventtime as et
from bookdepth.operators import history as hi
from bookdepth.operators import upkeep as up
from bookdepth.session import run_folder
from bookdepth.sources.history_files import history_folder
from bookdepth.sources.store import complete_versions, materialize
from bookdepth.sources.tables import read_table, stream_table

# Times as microseconds and bytes as base64 behind an "=", so that every format keeps them exactly, and null apart from empty.
EXPORTED = "log_offset long, log_micros long, key string, value string, log_partition int, block long"
RECORDS = "log_offset long, log_partition int, log_time timestamp, key binary, value binary"
BLOCK = 1_000_000  # offsets in a folder of the exported log


def repair_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The stored history against the recomputed one; ``path`` then holds the repaired lines, and its unchanged hours stay untouched.

    Unreadable lines are listed in ``<path>_quarantine``.
    """
    path = path or run_folder(spark, "repaired_history") + "/history"
    lines = read_table(spark, root, "history_lines")
    repaired = materialize(up.repair_history(lines, et.closed_imbalance(read_table(spark, root, "book_log"))), run_folder(spark, "repairs"))
    up.unreadable_lines(lines).write.mode("overwrite").parquet(path + "_quarantine")
    new = up.hourly(repaired)
    hours = materialize(up.changed_hours(new, history_folder(spark, path)), run_folder(spark, "changed_hours"))
    hi.replace_hours(new, hours, path)
    return repaired


def compact_history(spark: SparkSession, root: str, path: str | None = None, max_bytes: int = up.MAX_BYTES) -> DataFrame:
    """The history packed into few files per hour, as the next version below ``path``, and a report.

    Readers take the newest complete version, so they see an hour's old files or its new ones, never both.
    """
    path = path or run_folder(spark, "compacted_history")
    lines = read_table(spark, root, "history_lines")
    target = f"{path}/v={max([-1, *complete_versions(spark, path)]) + 1}"
    (up.packed(lines, max_bytes).repartition("dt_hour", "file").sortWithinPartitions("dt_hour", "file", "file_name", "line_no")
     .select("line", "dt_hour", "file").write.partitionBy("dt_hour", "file").text(target))
    written = spark.read.schema("value string, dt_hour string, file long").text(target)
    return up.compaction_report(lines, written.select("dt_hour", "file").distinct())


def exported(frames: DataFrame) -> DataFrame:
    text = lambda c: F.concat(F.lit("="), F.translate(F.base64(c), "\r\n", "")).alias(c)  # CSV would end a row at a line break
    return frames.select("log_offset", F.unix_micros("log_time").alias("log_micros"), text("key"), text("value"), "log_partition",
                         F.floor(F.col("log_offset") / BLOCK).alias("block"))


def imported(records: DataFrame) -> DataFrame:
    data = lambda c: F.unbase64(F.substring(c, 2, 1 << 30)).alias(c)
    return records.select("log_offset", "log_partition", F.timestamp_micros("log_micros").alias("log_time"), data("key"), data("value"))


def write_export(spark: SparkSession, frames: DataFrame, path: str, format: str) -> None:
    """Add the stream's records to the exported log; those that it already holds are left out."""
    spark.createDataFrame([], EXPORTED).write.mode("ignore").partitionBy("log_partition", "block").format(format).save(path)

    def add(batch: DataFrame, batch_id: int) -> None:
        new = exported(batch.dropDuplicates(["log_offset"])).persist()
        blocks = new.select("log_partition", "block").distinct()
        held = spark.read.schema(EXPORTED).format(format).load(path).join(F.broadcast(blocks), ["log_partition", "block"], "left_semi").select("log_offset")
        (new.join(held, "log_offset", "left_anti").select(*new.columns).repartitionByRange("log_partition", "log_offset")
         .sortWithinPartitions("log_partition", "block", "log_offset").write.mode("append").partitionBy("log_partition", "block").format(format).save(path))
        new.unpersist()

    (frames.writeStream.foreachBatch(add).option("checkpointLocation", path + "_checkpoint").trigger(availableNow=True).start().awaitTermination())


def export_log(spark: SparkSession, root: str, format: str = "json", path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw log written once in another format (json, csv or parquet) and replayed from there as a stream."""
    path = path or run_folder(spark, "exported_log") + f"/{format}"
    write_export(spark, stream_table(spark, root, "book_frames", max_files_per_trigger), path, format)
    replay = imported(spark.readStream.schema(EXPORTED).format(format).load(path))
    (replay.writeStream.format("parquet").option("path", path + "_replayed").option("checkpointLocation", path + "_replay")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(RECORDS).parquet(path + "_replayed")
