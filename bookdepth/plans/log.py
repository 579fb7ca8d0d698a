"""The published book log: producing it from the feed, writing it once, and replaying it."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookdepth.operators import book as bk
from bookdepth.operators.ordered import rank_within
from bookdepth.plans.feed import over_captured_feed
from bookdepth.schemas import BOOK_LOG
from bookdepth.session import run_folder
from bookdepth.sources import wire
from bookdepth.sources.store import materialize
from bookdepth.sources.tables import read_table, stream_table


FRAMES = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("arrival_seq", T.LongType()),
    T.StructField("event_time", T.LongType()), T.StructField("last_update_id", T.LongType()),
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()), T.StructField("session_id", T.LongType()),
])


def framed(books: DataFrame, schema_id: int = wire.SCHEMA_ID, carry: tuple[str, ...] = ()) -> DataFrame:
    """Books with their key (symbol bytes) and wire frame."""
    return books.select("symbol", "arrival_seq", "event_time", "last_update_id",
                        wire.frame_key(F.col("symbol")).alias("key"),
                        wire.frame_value(F.col("symbol"), F.col("event_time"), F.col("last_update_id"),
                                         F.col("bids"), F.col("asks"), schema_id).alias("value"), *carry)


def frames_of(books: pa.Table) -> pa.Table:
    """``framed`` for replayed books in Arrow form, with their session_id."""
    kept = {name: books[name] for name in ("symbol", "arrival_seq", "event_time", "last_update_id")}
    return pa.table({**kept, "key": books["symbol"].cast(pa.binary()), "value": wire.arrow_frames(books), "session_id": books["session_id"]})


def published(diffs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every published book of the sessions as a keyed frame, made where the books are replayed."""
    return bk.published_books(diffs, snapshots, view=frames_of, schema=FRAMES)


def write_log(frames: DataFrame, path: str) -> None:
    """Writes frames partitioned by symbol, each file sorted by position.

    Range partitioning on (symbol, position) splits a hot symbol over many
    files; dynamic partition overwrite makes a rewrite of the same symbols
    replace them instead of adding rows.
    """
    (frames.withColumn("symbol_folder", F.col("symbol")).repartitionByRange("symbol", "log_position").sortWithinPartitions("symbol", "log_position")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("symbol_folder").parquet(path))


def write_book_log(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Published books written once each as a log partitioned by symbol, read back in order."""
    path = path or run_folder(spark, "book_log") + "/log"
    books = bk.book_events(read_table(spark, root, "depth_diffs"), read_table(spark, root, "depth_snapshots"))
    # Positions and file ranges each read all frames, so these are written once: the books are rebuilt only once.
    frames = materialize(framed(books), run_folder(spark, "framed_books") + "/frames")
    positioned = rank_within(frames, ["symbol"], "arrival_seq", "log_position")
    write_log(positioned.select("symbol", "log_position", "key", "value"), path)
    return spark.read.parquet(path).select("symbol", "log_position", "key", "value")


def published_frames(diffs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every published book of the sessions as a keyed frame, each symbol's in order.

    Finding the ranges reads all frames once more, so they are written first.
    """
    books = published(diffs, snapshots)
    frames = materialize(books, run_folder(books.sparkSession, "framed_books") + "/frames")
    return (frames.repartitionByRange("symbol", "arrival_seq").sortWithinPartitions("symbol", "arrival_seq"))


def producer_book_log(spark: SparkSession, root: str, path: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The producer over the captured feed read as streams: the log of framed books, keyed by symbol.

    A session that receives more diffs is published again in place of its earlier frames, so the log holds each book once.
    """
    return over_captured_feed(spark, root, path or run_folder(spark, "producer_book_log"), max_files_per_trigger,
                              "log", FRAMES, published_frames).drop("session_id")


def read_book_log(spark: SparkSession, root: str, out: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Replays the book log from its earliest offset, each log_offset once across restarts.

    Repeats are removed by Spark's stateful streaming de-duplication on
    log_offset; it keeps no watermark because a repeat may arrive at any later
    point and nothing may be dropped.
    """
    out = out or run_folder(spark, "read_book_log") + "/records"
    replay = stream_table(spark, root, "book_log", max_files_per_trigger).dropDuplicates(["log_offset"])
    (replay.writeStream.format("parquet").option("path", out).option("checkpointLocation", out + "_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(BOOK_LOG).parquet(out)
