"""The whole platform in one job: from the exchange's raw messages to each symbol's imbalance per second.

Raw messages are read as a stream. Those that parse become diffs and snapshots, the others dead letters. Sessions that
received something publish their books again, to a log keyed by symbol. The log's events, in the order in which their
diffs arrived, give the results of the metric job: late and malformed books drop out and only closed windows count.
A run that continues in the same output folder prints, stores and appends what has changed since.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookdepth.functions.text import utc_hour
from bookdepth.operators import book as bk
from bookdepth.operators import eventtime as et
from bookdepth.operators import history as hi
from bookdepth.operators import imbalance as im
from bookdepth.operators import serving as sv
from bookdepth.plans.log import FRAMES, framed
from bookdepth.schemas import FEED_MESSAGES, IMBALANCE, TABLES
from bookdepth.session import run_folder
from bookdepth.sources.feed import read_diffs, read_snapshots
from bookdepth.sources.store import VersionedTable, materialize
from bookdepth.sources.tables import stream_table
from bookdepth.streaming.metric_job import LATEST, OPEN_WINDOWS, console_lines, print_lines
from bookdepth.streaming.received import ReceivedFeed

EVENTS = T.StructType([*OPEN_WINDOWS.fields, T.StructField("session_id", T.LongType())])


@dataclass
class PlatformOutputs:
    """What a run leaves below its output folder."""

    results: DataFrame
    log: DataFrame
    dead_letters: DataFrame
    latest: DataFrame
    history: str


def parsed(messages: DataFrame) -> dict[str, DataFrame]:
    """Diffs, snapshots and the messages that are neither."""
    diffs, snapshots = read_diffs(messages), read_snapshots(messages)
    accepted = diffs.select(F.col("arrival_seq").alias("msg_id")).union(read_snapshots(messages, "msg_id").select("msg_id"))
    return {"depth_diffs": diffs, "depth_snapshots": snapshots, "dead_letters": messages.join(accepted, "msg_id", "left_anti").select(*FEED_MESSAGES.fieldNames())}


def first_snapshots(snapshots: DataFrame) -> DataFrame:
    """Of a session's snapshots the first to arrive."""
    order = Window.partitionBy("session_id").orderBy("fetched_at", "last_update_id")
    return snapshots.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")


def log_and_events(spark: SparkSession, diffs: DataFrame, snapshots: DataFrame) -> dict[str, DataFrame]:
    """The frames that the sessions publish, and the narrow rows that the metric needs of their valid books."""
    books = materialize(bk.published_books(diffs, first_snapshots(snapshots)), run_folder(spark, "published_books"))
    events = im.book_weights(im.valid_books(books)).withColumnRenamed("arrival_seq", "log_offset").select(*EVENTS.fieldNames())
    return {"log": framed(books, carry=("session_id",)).sortWithinPartitions("symbol", "arrival_seq"), "events": events}


def run_platform(spark: SparkSession, messages: DataFrame, out: str) -> PlatformOutputs:
    """Process what is new in the stream ``messages``; ``out`` names the folder to start or to continue."""
    feed = ReceivedFeed(spark, out)
    feed.receive(messages, "feed_messages", parsed)
    tables = [feed.read(t, TABLES[t]) for t in ("depth_diffs", "depth_snapshots")]
    feed.derive(*tables, lambda diffs, snapshots: log_and_events(spark, diffs, snapshots))
    events = feed.current("events", EVENTS, *tables).select(*OPEN_WINDOWS.fieldNames())

    store = VersionedTable(spark, f"{feed.root}/results", IMBALANCE)
    before = store.read_before(feed.run)
    timed = et.with_max_before(events)
    store.write(et.closed_windows(timed.where(~F.col("late")), events.agg(F.max("event_time")).first()[0]), feed.run)
    results = store.read(feed.run)
    changed = results.exceptAll(before)
    print_lines(console_lines(changed))
    latest = VersionedTable(spark, f"{feed.root}/latest", LATEST)
    latest.write(sv.merge_latest(latest.read(None), sv.rendered(results)), feed.run)
    history = f"{feed.root}/history"
    hour = utc_hour(F.col("window_start")).alias("dt_hour")
    hi.replace_hours(hi.csv_lines(results).select("line", hour), changed.union(before.exceptAll(results)).select(hour).distinct(), history)
    feed.finish()
    return PlatformOutputs(results, feed.current("log", FRAMES, *tables), feed.read("dead_letters", FEED_MESSAGES).drop("run"), latest.read(feed.run), history)


def raw_feed_imbalance_job(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Imbalance per second of every symbol in the raw messages."""
    messages = stream_table(spark, root, "feed_messages", max_files_per_trigger)
    return run_platform(spark, messages, out or run_folder(spark, "raw_feed_imbalance_job")).results
