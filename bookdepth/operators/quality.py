"""Data-quality reports over the captured feed, snapshots and log records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookdepth.functions.numbers import DELETE_QUANTITY, is_number, to_double
from bookdepth.functions.text import utc_hour
from bookdepth.operators import imbalance as im
from bookdepth.operators import sequencing as sq
from bookdepth.operators.ordered import DEFAULT_ROWS_PER_CHUNK
from bookdepth.sources import wire

BAD_NUMBER = "bad_number"


def _count_where(side: Column, pred) -> Column:
    return F.size(F.filter(side, pred))


def feed_quality_hourly(diffs: DataFrame, snapshots: DataFrame,
                        rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per symbol and hour of event time: stored rows, landing repeats, statuses, odd quantity texts."""
    hour = utc_hour(F.col("event_time")).alias("hour")
    stored = diffs.groupBy("symbol", hour).agg(F.count(F.lit(1)).alias("rows"))
    entries = F.concat("bids", "asks")
    odd = _count_where(entries, lambda l: ~is_number(l["quantity"]))
    soft = _count_where(entries, lambda l: is_number(l["quantity"]) & (to_double(l["quantity"]) == 0)
                        & (l["quantity"] != DELETE_QUANTITY))
    seq = sq.sequenced(diffs, snapshots, rows_per_chunk=rows_per_chunk)
    st = F.col("status")

    def n(status: str) -> Column:
        return F.sum(F.when(st == status, 1).otherwise(0)).cast("long")

    per_status = (seq.groupBy("symbol", hour)
                  .agg(F.count(F.lit(1)).alias("diffs"), n(sq.APPLIED).alias("applied"), n(sq.STALE).alias("stale"),
                       n(sq.GAP).alias("gap"), n(sq.DISCARDED).alias("discarded"),
                       n(sq.NO_SNAPSHOT).alias("no_snapshot"),
                       F.sum(odd).cast("long").alias("odd_quantities"),
                       F.sum(soft).cast("long").alias("soft_zeros")))
    return (stored.join(per_status, ["symbol", "hour"])
            .select("symbol", "hour", "rows", "diffs", (F.col("rows") - F.col("diffs")).alias("landing_repeats"),
                    "applied", "stale", "gap", "discarded", "no_snapshot", "odd_quantities", "soft_zeros"))


def _sorted(prices: Column, descending: bool) -> Column:
    pairs = F.arrays_zip(F.slice(prices, 1, F.greatest(F.size(prices) - 1, F.lit(0))),
                         F.slice(prices, 2, F.greatest(F.size(prices) - 1, F.lit(0))))
    if descending:
        return F.forall(pairs, lambda z: z["0"] >= z["1"])
    return F.forall(pairs, lambda z: z["0"] <= z["1"])


def snapshot_checks(snapshots: DataFrame) -> DataFrame:
    """Per session snapshot: repeated prices, zero levels, bad numbers, ordering, emptiness, crossing."""
    s = sq.distinct_snapshots(snapshots)

    def repeats(side: str) -> Column:
        return F.size(side) - F.size(F.array_distinct(F.col(side)["price"]))

    def zeros(side: str) -> Column:
        return _count_where(F.col(side), lambda l: is_number(l["quantity"]) & (to_double(l["quantity"]) == 0))

    def bad(side: str) -> Column:
        return _count_where(F.col(side), lambda l: ~is_number(l["price"]) | ~is_number(l["quantity"]))

    def valid_prices(side: str) -> Column:
        return F.transform(F.filter(F.col(side), lambda l: is_number(l["price"])), lambda l: to_double(l["price"]))

    bid0 = to_double(F.get(F.col("bids"), 0)["price"])
    ask0 = to_double(F.get(F.col("asks"), 0)["price"])
    return s.select(
        "session_id", "symbol",
        (repeats("bids") + repeats("asks")).cast("int").alias("repeated_prices"),
        (zeros("bids") + zeros("asks")).cast("int").alias("zero_levels"),
        (bad("bids") + bad("asks")).cast("int").alias("bad_numbers"),
        _sorted(valid_prices("bids"), True).alias("bids_sorted"),
        _sorted(valid_prices("asks"), False).alias("asks_sorted"),
        ((F.size("bids") == 0) | (F.size("asks") == 0)).alias("empty_side"),
        F.coalesce(bid0.isNotNull() & ask0.isNotNull() & (bid0 >= ask0) & ~F.isnan(bid0) & ~F.isnan(ask0), F.lit(False)).alias("crossed"))


def approx_distinct_levels(diffs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per symbol and hour: exact diff count and a HyperLogLog estimate of distinct price texts.

    Landing repeats carry the same prices, and a sketch ignores repeated
    values, so the estimate needs no de-duplication; only the exact diff count
    collapses repeats.
    """
    hour = utc_hour(F.col("event_time")).alias("hour")
    prices = (diffs.select("symbol", hour, F.explode(F.concat(F.col("bids")["price"], F.col("asks")["price"]))
                           .alias("price"))
              .groupBy("symbol", "hour").agg(F.approx_count_distinct("price", rsd).alias("distinct_prices")))
    counts = (diffs.select("symbol", hour, "arrival_seq").dropDuplicates(["symbol", "hour", "arrival_seq"])
              .groupBy("symbol", "hour").agg(F.count(F.lit(1)).alias("diffs")))
    return (counts.join(prices, ["symbol", "hour"], "left")
            .select("symbol", "hour", "diffs", F.coalesce("distinct_prices", F.lit(0)).cast("long")
                    .alias("distinct_prices")))


def _numbers_valid() -> Column:
    def side_ok(side: str) -> Column:
        return F.forall(F.col(side), lambda l: is_number(l["price"]) & is_number(l["quantity"]))
    return side_ok("bids") & side_ok("asks")


def frame_dead_letters(frames: DataFrame, schema_id: int = wire.SCHEMA_ID) -> DataFrame:
    """Rejected frames with their reason, and decoded events that hold a bad number text."""
    return frame_dead_letters_of(wire.decoded_frames(frames, schema_id))


def rejection() -> Column:
    """Why a decoded frame cannot be used; null if it can."""
    return F.coalesce(F.col("reason"), F.when(~_numbers_valid(), F.lit(BAD_NUMBER)))


def frame_dead_letters_of(decoded: DataFrame) -> DataFrame:
    """Quarantine rows of already decoded frames (see ``wire.decoded_frames``)."""
    return (decoded.withColumn("reason", rejection()).where(F.col("reason").isNotNull())
            .select("log_offset", "reason", "symbol"))


def dead_letters(frames: DataFrame, book_log: DataFrame, schema_id: int = wire.SCHEMA_ID) -> DataFrame:
    """Every unusable log record with its reason, from raw frames and from the decoded log."""
    from_frames = frame_dead_letters(frames, schema_id).select(F.lit("frames").alias("source"), "*")
    from_log = (im.distinct_offsets(book_log).where(~_numbers_valid())
                .select(F.lit("log").alias("source"), "log_offset", F.lit(BAD_NUMBER).alias("reason"), "symbol"))
    return from_frames.unionByName(from_log)


def diff_summary(diffs: DataFrame) -> DataFrame:
    """One line per distinct diff: event time, entry counts per side and the first bid entry."""
    return diffs.dropDuplicates(["arrival_seq"]).select(
        "arrival_seq", "symbol", "event_time", F.size("bids").alias("n_bids"), F.size("asks").alias("n_asks"),
        F.get(F.col("bids"), 0)["price"].alias("first_bid_price"),
        F.get(F.col("bids"), 0)["quantity"].alias("first_bid_quantity"))


def snapshot_summary(snapshots: DataFrame) -> DataFrame:
    """One line per session snapshot: its update id and distinct price texts per side."""
    return (sq.distinct_snapshots(snapshots)
            .select("session_id", "symbol", "last_update_id",
                    F.size(F.array_distinct(F.col("bids")["price"])).alias("n_bid_prices"),
                    F.size(F.array_distinct(F.col("asks")["price"])).alias("n_ask_prices")))
