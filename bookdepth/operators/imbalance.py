"""The per-second imbalance metric over logged book events.

Pipeline: ``parse_books`` -> ``drop_malformed`` -> ``weighted_depth`` ->
``latest_book_per_window`` -> ``windowed_imbalance``. Weights are computed per
event before the shuffle, so the window aggregation moves a few numbers per
event instead of forty levels, and the winner pick is a partial (map-side)
aggregation that a hot symbol cannot overload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookdepth.functions import depth
from bookdepth.functions.numbers import is_number, to_double

WINDOW_MS = 1000


def _parse_side(side: Column) -> Column:
    return F.transform(side, lambda level: F.struct(
        to_double(level["price"]).alias("price"),
        to_double(level["quantity"]).alias("quantity"),
    ))


def _side_valid(side: Column) -> Column:
    return F.forall(side, lambda level: is_number(level["price"]) & is_number(level["quantity"]))


def distinct_offsets(book_log: DataFrame) -> DataFrame:
    """Landing repeats share a log_offset and are identical: keep one."""
    return book_log.dropDuplicates(["log_offset"])


def parse_books(book_log: DataFrame) -> DataFrame:
    """Each level's texts as doubles, order kept, and a ``valid`` flag per event.

    One bad text on any level of either side makes the event invalid; empty
    sides are valid.
    """
    return distinct_offsets(book_log).select(
        "log_offset", "symbol", "event_time", "last_update_id",
        _parse_side(F.col("bids")).alias("bids"),
        _parse_side(F.col("asks")).alias("asks"),
        (_side_valid(F.col("bids")) & _side_valid(F.col("asks"))).alias("valid"),
    )


def valid_books(book_log: DataFrame) -> DataFrame:
    """Book events (texts kept) whose every price and quantity is a valid number."""
    return book_log.where(_side_valid(F.col("bids")) & _side_valid(F.col("asks")))


def drop_malformed(book_log: DataFrame) -> DataFrame:
    """Parsed events whose every level is valid, without the flag."""
    return parse_books(book_log).where("valid").drop("valid")


def with_weights(parsed: DataFrame) -> DataFrame:
    """Adds weighted_bids, weighted_asks and imbalance of each parsed book."""
    wb = depth.weighted_depth(F.col("bids"))
    wa = depth.weighted_depth(F.col("asks"))
    return (parsed
            .withColumn("weighted_bids", wb)
            .withColumn("weighted_asks", wa)
            .withColumn("imbalance", depth.imbalance(F.col("weighted_bids"), F.col("weighted_asks"))))


def weighted_depth(book_log: DataFrame) -> DataFrame:
    return with_weights(drop_malformed(book_log)).select(
        "log_offset", "symbol", "weighted_bids", "weighted_asks")


def imbalance_ratio(book_log: DataFrame) -> DataFrame:
    return with_weights(drop_malformed(book_log)).select("log_offset", "symbol", "imbalance")


def window_start(event_time: Column, window_ms: int = WINDOW_MS) -> Column:
    """Epoch-aligned start of the tumbling window holding ``event_time`` (ms)."""
    return event_time - F.pmod(event_time, F.lit(window_ms))


def book_weights(books: DataFrame) -> DataFrame:
    """Adds weighted_bids and weighted_asks computed from the first ten level texts.

    Only the weighted levels are converted, so the wide level arrays can be
    dropped right after this projection.
    """
    def weighted(side: str) -> Column:
        parsed = F.transform(F.slice(F.col(side), 1, depth.WEIGHTED_LEVELS),
                             lambda level: F.struct(to_double(level["quantity"]).alias("quantity")))
        return depth.weighted_depth(parsed)
    return books.withColumn("weighted_bids", weighted("bids")).withColumn("weighted_asks", weighted("asks"))


def window_winners(events: DataFrame, order_col: str, window_ms: int = WINDOW_MS,
                   carry: tuple[str, ...] = (), count_events: bool = False) -> DataFrame:
    """Winner per (symbol, window): greatest last_update_id, ties to smallest ``order_col``.

    ``events`` holds narrow rows: symbol, event_time, last_update_id,
    ``order_col`` and the ``carry`` columns. Identical landing repeats cannot
    change a ``max_by`` winner, so without ``count_events`` no de-duplication
    is needed and the pick runs partially before the shuffle. With
    ``count_events`` the narrow rows are clustered by window once, repeats of
    an ``order_col`` collapse there, and the count and the pick share that
    single exchange.
    """
    rank = F.struct(F.col("last_update_id"), (-F.col(order_col)).alias("neg_order"))
    payload = F.struct(*[F.col(c) for c in ("last_update_id", "event_time", order_col, *carry)])
    keyed = events.withColumn("window_start", window_start(F.col("event_time"), window_ms))
    aggs = [F.max_by(payload, rank).alias("w")]
    if count_events:
        keyed = (keyed.repartition("symbol", "window_start")
                 .dropDuplicates(["symbol", "window_start", order_col]))
        aggs.append(F.count(F.lit(1)).cast("int").alias("events"))
    out = keyed.groupBy("symbol", "window_start").agg(*aggs)
    cols = ["symbol", "window_start", (F.col("window_start") + window_ms).alias("window_end"), "w.*"]
    if count_events:
        cols.append("events")
    return out.select(*cols)


def latest_book_per_window(book_log: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Per symbol and window, the valid logged book with the greatest update id."""
    events = valid_books(book_log).select("symbol", "event_time", "last_update_id", "log_offset")
    winners = window_winners(events, "log_offset", window_ms, count_events=True)
    return winners.select("symbol", "window_start", "window_end",
                          F.col("log_offset").alias("winner_offset"),
                          "last_update_id", "event_time", "events")


def imbalance_from_winners(winners: DataFrame) -> DataFrame:
    return winners.select(
        "symbol", "window_start", "window_end",
        depth.imbalance(F.col("weighted_bids"), F.col("weighted_asks")).alias("imbalance"),
        "weighted_bids", "weighted_asks")


def windowed_imbalance_of(books: DataFrame, order_col: str = "log_offset",
                          window_ms: int = WINDOW_MS) -> DataFrame:
    """Imbalance per (symbol, window) from valid books (level texts) ordered by ``order_col``."""
    weighted = book_weights(books).select(
        "symbol", "event_time", "last_update_id", order_col, "weighted_bids", "weighted_asks")
    winners = window_winners(weighted, order_col, window_ms, carry=("weighted_bids", "weighted_asks"))
    return imbalance_from_winners(winners)


def windowed_imbalance(book_log: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Flagship: each symbol's weighted imbalance per one-second event-time window.

    The values are those of the window's winning book (greatest update id,
    first arrival on a tie), not an average; windows without a valid event
    give no row. Late events are kept in this batch form.
    """
    return windowed_imbalance_of(valid_books(book_log), "log_offset", window_ms)
