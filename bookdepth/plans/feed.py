"""Jobs over the captured feed: streamed books and alerts, and the backfill."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookdepth.functions.text import utc_hour
from bookdepth.operators import book as bk
from bookdepth.operators import imbalance as im
from bookdepth.operators import sequencing as sq
from bookdepth.schemas import TABLES
from bookdepth.session import run_folder
from bookdepth.sources.tables import read_table, stream_table
from bookdepth.streaming.received import ReceivedFeed

GAPS = T.StructType([
    T.StructField("session_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("arrival_seq", T.LongType()), T.StructField("event_time", T.LongType()),
    T.StructField("expected_id", T.LongType()), T.StructField("got_id", T.LongType()),
    T.StructField("during_warmup", T.BooleanType()),
])


def over_captured_feed(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None, name: str, schema: T.StructType,
                       derive: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Read both captured tables as streams and keep the output ``name`` current below ``out``."""
    feed = ReceivedFeed(spark, out)
    for table in ("depth_diffs", "depth_snapshots"):
        feed.receive(stream_table(spark, root, table, max_files_per_trigger), table, lambda batch, table=table: {table: batch})
    diffs, snapshots = (feed.read(table, TABLES[table]) for table in ("depth_diffs", "depth_snapshots"))
    feed.derive(diffs, snapshots, lambda d, s: {name: derive(d, s)})
    feed.finish()
    return feed.current(name, schema, diffs, snapshots)


def stream_book_events(spark: SparkSession, root: str, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Books published over the feeds read as streams; equal to the batch rebuild."""
    return over_captured_feed(spark, root, out or run_folder(spark, "stream_book_events"), max_files_per_trigger,
                              "books", bk.BOOK_EVENTS_SCHEMA, bk.published_books).drop("session_id")


def gap_alert_stream(spark: SparkSession, root: str, out: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per session whose feed skipped update ids; diffs that were only late withdraw theirs."""
    return over_captured_feed(spark, root, out or run_folder(spark, "gap_alert_stream"), max_files_per_trigger,
                              "alerts", GAPS, sq.sequence_gaps)


def backfill_imbalance(books: DataFrame) -> DataFrame:
    """Per-second imbalance from rebuilt books: malformed books dropped, ties to the first arrival."""
    return im.windowed_imbalance_of(im.valid_books(books), "arrival_seq")


def feed_imbalance_backfill(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """End-to-end backfill from the captured feed, written as a table partitioned by UTC hour.

    Dynamic partition overwrite replaces exactly the hours a rerun recomputes.
    """
    path = path or run_folder(spark, "feed_imbalance_backfill") + "/imbalance"
    books = bk.book_events(read_table(spark, root, "depth_diffs"), read_table(spark, root, "depth_snapshots"))
    result = backfill_imbalance(books).withColumn("dt_hour", utc_hour(F.col("window_start")))
    (result.repartition("dt_hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt_hour").parquet(path))
    return spark.read.parquet(path).drop("dt_hour")
