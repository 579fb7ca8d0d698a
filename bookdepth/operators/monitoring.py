"""Monitoring of the feed and of the published log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookdepth.operators import book as bk
from bookdepth.operators import quality as qa
from bookdepth.operators import sequencing as sq
from bookdepth.session import run_folder
from bookdepth.sources import wire
from bookdepth.sources.store import materialize

BUCKET_MS = 60_000


def book_gaps(books: DataFrame, min_gap: int) -> DataFrame:
    """Per symbol, neighbouring event times of its books that lie more than ``min_gap`` apart."""
    # Event times are first reduced per minute: only a minute's ends can bound a gap that leaves it, and gaps within
    # a minute are found there. So a busy symbol is not sorted in one task.
    times = books.select("symbol", "event_time").distinct().withColumn("minute", F.floor(F.col("event_time") / BUCKET_MS))
    inside = Window.partitionBy("symbol", "minute").orderBy("event_time")
    steps = times.select("symbol", "minute", F.lag("event_time").over(inside).alias("outage_start"), F.col("event_time").alias("outage_end"))
    ends = times.groupBy("symbol", "minute").agg(F.min("event_time").alias("low"), F.max("event_time").alias("high"))
    between = ends.select("symbol", F.lag("high").over(Window.partitionBy("symbol").orderBy("minute")).alias("outage_start"), F.col("low").alias("outage_end"))
    return steps.drop("minute").union(between).where(F.col("outage_end") - F.col("outage_start") > min_gap)


def count_inside(outages: DataFrame, events: DataFrame, name: str, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Adds how many ``events`` (symbol, event_time) lie strictly inside each outage.

    Outages are listed under every time bucket that they touch, so that the join has equal keys; events are counted
    per time before it.
    """
    buckets = F.sequence(F.floor(F.col("outage_start") / bucket_ms), F.floor(F.col("outage_end") / bucket_ms))
    listed = outages.select("symbol", "outage_start", "outage_end", F.explode(buckets).alias("bucket"))
    counts = events.groupBy("symbol", "event_time").count().withColumn("bucket", F.floor(F.col("event_time") / bucket_ms))
    found = (listed.join(counts, ["symbol", "bucket"]).where("outage_start < event_time AND event_time < outage_end")
             .groupBy("symbol", "outage_start").agg(F.sum("count").alias(name)))
    return outages.join(found, ["symbol", "outage_start"], "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))


def feed_outages(diffs: DataFrame, snapshots: DataFrame, min_gap: int = 10_000) -> DataFrame:
    """Stretches in which a symbol had no fresh book from any session, with the diffs and sequence gaps inside.

    The books' times and the outages are each used several times, so both are written once: the books are rebuilt only once.
    """
    folder = run_folder(diffs.sparkSession, "feed_outages")
    times = materialize(bk.book_events(diffs, snapshots).select("symbol", "event_time").distinct(), folder + "/times")
    outages = materialize(book_gaps(times, min_gap), folder + "/outages")
    received = diffs.select("symbol", "event_time", "arrival_seq").dropDuplicates(["arrival_seq"])
    with_diffs = count_inside(outages, received, "unpublished_diffs")
    return count_inside(with_diffs, sq.sequence_gaps(diffs, snapshots), "gaps")


def log_health(frames: DataFrame) -> DataFrame:
    """Per log partition and minute: volume, rejected records, symbol skew and the delay of books.

    Records are first counted by symbol and delay. The exact median is read off these counts, so a busy minute
    shuffles at most one row for each symbol and millisecond of delay.
    """
    group = ["log_partition", "minute"]
    decoded = wire.decoded_frames(frames, carry=("log_time", "value"))
    rejected = qa.rejection().isNotNull()
    delay = F.when(F.col("reason").isNull(), F.floor(F.unix_micros("log_time") / 1000) - F.col("event_time"))
    counts = (decoded.select("log_partition", F.date_trunc("minute", "log_time").alias("minute"), F.when(F.col("reason").isNull(), F.col("symbol")).alias("symbol"),
                             delay.alias("delay"), F.octet_length("value").alias("size"), rejected.cast("long").alias("rejected"))
              .groupBy(*group, "symbol", "delay").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"), F.sum("rejected").alias("rejected")))
    volume = counts.groupBy(*group).agg(F.sum("n").alias("records"), F.sum("bytes").alias("bytes"), F.sum("rejected").alias("rejected"))
    good = counts.where("delay IS NOT NULL")
    symbols = (good.groupBy(*group, "symbol").agg(F.sum("n").alias("n")).groupBy(*group)
               .agg(F.count("*").alias("symbols"), (F.max("n") / F.sum("n")).alias("top_share")))
    delays = good.groupBy(*group, "delay").agg(F.sum("n").alias("n"))
    order = Window.partitionBy(*group).orderBy("delay")
    upto = delays.withColumns({"upto": F.sum("n").over(order), "total": F.sum("n").over(Window.partitionBy(*group))})
    # The middle records, counted from 1, are (total + 1) / 2 and (total + 2) / 2, rounded down.
    at = lambda place: F.min(F.when(F.col("upto") >= F.floor((F.col("total") + place) / 2), F.col("delay")))
    medians = upto.groupBy(*group).agg(((at(1) + at(2)) / 2).alias("median_delay_ms"), F.max("delay").alias("max_delay_ms"))
    return (volume.join(symbols, group, "left").join(medians, group, "left")
            .select(*group, "records", "bytes", "rejected", F.coalesce("symbols", F.lit(0)).cast("long").alias("symbols"),
                    "top_share", "median_delay_ms", F.col("max_delay_ms").cast("long").alias("max_delay_ms")))
