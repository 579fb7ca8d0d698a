"""Choosing the metric's parameters from recorded data: its depth weights and how long it waits for late books."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookdepth.functions.depth import WEIGHTED_LEVELS
from bookdepth.functions.numbers import to_double
from bookdepth.operators import eventtime as et
from bookdepth.operators import imbalance as im
from bookdepth.operators import quality as qa
from bookdepth.operators.ordered import max_before
from bookdepth.operators.trading import finite_above_zero
from bookdepth.session import run_folder
from bookdepth.sources import wire
from bookdepth.sources.store import materialize

DELAYS_MS = (0, 500, 1000, 2000, 5000, 10000)


def depth_examples(book_log: DataFrame, levels: int = WEIGHTED_LEVELS) -> DataFrame:
    """Per window with a next second: each level's share of the imbalance (``x``) and the sign of the next mid-price move."""
    def quantity(side: str, i: int):
        level = F.get(F.col(side), i)
        return F.when(level.isNull(), F.lit(0.0)).otherwise(to_double(level["quantity"]))

    best = lambda side: to_double(F.get(F.col(side), 0)["price"])
    bids, asks = [[quantity(side, i) for i in range(levels)] for side in ("bids", "asks")]
    events = im.valid_books(book_log).select(
        "symbol", "event_time", "last_update_id", "log_offset", ((best("bids") + best("asks")) / 2).alias("mid"),
        F.array(*[b - a for b, a in zip(bids, asks)]).alias("net"), sum([*bids[1:], *asks], bids[0]).alias("total"))
    windows = im.window_winners(events, "log_offset", carry=("mid", "net", "total")).where(finite_above_zero(F.col("mid")))
    following = windows.select("symbol", (F.col("window_start") - im.WINDOW_MS).alias("window_start"), F.col("mid").alias("next_mid"))
    return (windows.where(finite_above_zero(F.col("total"))).join(following, ["symbol", "window_start"])
            .select("symbol", "window_start", F.transform("net", lambda n: n / F.col("total")).alias("x"), F.signum(F.col("next_mid") - F.col("mid")).alias("move")))


def calibrate_weights(book_log: DataFrame, levels: int = WEIGHTED_LEVELS) -> DataFrame:
    """The depth weights whose weighted imbalance explains the next second's move with the least squared error.

    Spark adds up the products of all pairs of levels, a few dozen numbers whatever the size of the log; the weights
    solve the equations that these form. Where several sets of weights are equally good, all weights are null.
    """
    examples = depth_examples(book_log, levels)
    x = [F.col("x")[i] for i in range(levels)]
    pairs = [(i, j) for i in range(levels) for j in range(i, levels)]
    # A sum over no rows is null.
    sums = examples.agg(F.count("*"), *[F.coalesce(F.sum(x[i] * x[j]), F.lit(0.0)) for i, j in pairs], *[F.coalesce(F.sum(v * F.col("move")), F.lit(0.0)) for v in x]).first()
    products, wanted = np.zeros((levels, levels)), np.array(sums[1 + len(pairs):])
    for (i, j), value in zip(pairs, sums[1:]):
        products[i, j] = products[j, i] = value
    unique = np.linalg.matrix_rank(products, hermitian=True) == levels
    weights = np.linalg.solve(products, wanted).tolist() if unique else [None] * levels
    return examples.sparkSession.createDataFrame([(i, w, sums[0]) for i, w in enumerate(weights)], "level int, weight double, examples long")


def lateness_tradeoff(frames: DataFrame, delays_ms: tuple[int, ...] = DELAYS_MS) -> DataFrame:
    """For each delay that the metric job could wait: late books, windows with another book or none, and the usual wait.

    The frames are decoded once; every delay is then judged on narrow rows of books and windows.
    """
    spark = frames.sparkSession
    decoded = wire.decoded_frames(frames, carry=("log_time",)).where(qa.rejection().isNull())
    books = materialize(decoded.select("log_offset", "log_time", "symbol", "event_time", "last_update_id").dropDuplicates(["log_offset"]),
                        run_folder(spark, "decoded_books") + "/books")
    # The greatest event time before the first book is unknown, and no book is late then.
    start = im.window_start(F.col("event_time"))
    events = max_before(books, "log_offset", "event_time").withColumns({"window_start": start, "window_end": start + im.WINDOW_MS})
    events = events.withColumn("behind", F.coalesce(F.col("max_before") - F.col("window_end"), F.lit(-(1 << 62))))  # late if at least the delay
    events = materialize(events, run_folder(spark, "decoded_books") + "/ordered")
    order = F.struct("last_update_id", -F.col("log_offset"))
    windows = events.groupBy("symbol", "window_start", "window_end").agg(F.max_by("behind", order).alias("winner_behind"), F.min("behind").alias("least_behind"))
    delays = F.explode(F.array(*[F.lit(d).cast("long") for d in delays_ms])).alias("delay_ms")
    count = lambda behind: F.sum((F.col(behind) >= F.col("delay_ms")).cast("long"))
    late = events.select(delays, "behind").groupBy("delay_ms").agg(count("behind").alias("late"))
    changed = (windows.select(delays, "winner_behind", "least_behind").groupBy("delay_ms")
               .agg(count("winner_behind").alias("wrong_windows"), count("least_behind").alias("missing_windows")))

    waits = spark.createDataFrame([], "delay_ms long, wait long")
    for delay in delays_ms:
        # With all times put back by the delay, a window closes when the greatest time reaches its end.
        shifted = events.withColumns({"event_time": F.col("event_time") - delay, "max_before": F.col("max_before") - delay})
        closes = et.close_offsets(shifted.withColumn("closing", F.struct("log_offset", "log_time")), "closing", delay_ms=delay)
        waits = waits.union(windows.where(F.col("least_behind") < delay).join(closes, F.col("window_end") == F.col("threshold"))
                            .select(F.lit(delay).cast("long"), F.floor(F.unix_micros("close_offset.log_time") / 1000) - F.col("window_end")))
    # Equal waits are counted first, so the exact median holds one entry per millisecond.
    medians = waits.groupBy("delay_ms", "wait").count().groupBy("delay_ms").agg(F.percentile("wait", 0.5, F.col("count")).alias("median_wait_ms"))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (spark.createDataFrame([(d,) for d in delays_ms], "delay_ms long").join(late, "delay_ms", "left").join(changed, "delay_ms", "left")
            .join(medians, "delay_ms", "left").select("delay_ms", none("late"), none("wrong_windows"), none("missing_windows"), "median_wait_ms"))
