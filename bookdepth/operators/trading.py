"""What the metric would have meant for trading: order costs, and trades that follow strong imbalance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookdepth.functions.numbers import to_double
from bookdepth.operators import analytics as an
from bookdepth.operators import imbalance as im


def finite_above_zero(x: Column) -> Column:
    return F.coalesce((x > 0) & (x < float("inf")), F.lit(False))


def fill(side: Column, amount: float) -> Column:
    """value and quantity obtained for ``amount``, level by level, the last one in part.

    Levels whose price or quantity is not finite and above 0 are skipped.
    """
    levels = F.transform(side, lambda x: F.struct(to_double(x["price"]).alias("price"), to_double(x["quantity"]).alias("quantity")))
    usable = F.filter(levels, lambda x: finite_above_zero(x["price"]) & finite_above_zero(x["quantity"]))
    number = lambda x: F.lit(x).cast("double")

    def take(got: Column, level: Column) -> Column:
        offered, missing = level["price"] * level["quantity"], F.lit(float(amount)) - got["value"]
        whole = offered < missing
        return F.struct(F.when(whole, got["value"] + offered).otherwise(number(amount)).alias("value"),
                        (got["quantity"] + F.when(whole, level["quantity"]).when(missing > 0, missing / level["price"]).otherwise(0.0)).alias("quantity"))

    return F.aggregate(usable, F.struct(number(0).alias("value"), number(0).alias("quantity")), take)


def execution_cost(book_log: DataFrame, amount: float = 5000) -> DataFrame:
    """Cost of buying and of selling for ``amount`` in each window's winning book, against its mid price."""
    best = lambda side: to_double(F.get(F.col(side), 0)["price"])
    # Only these numbers of a book are shuffled, not its levels.
    events = im.valid_books(book_log).select("symbol", "event_time", "last_update_id", "log_offset", ((best("bids") + best("asks")) / 2).alias("mid"),
                                             fill(F.col("asks"), amount).alias("buy"), fill(F.col("bids"), amount).alias("sell"))
    winners = im.window_winners(events, "log_offset", carry=("mid", "buy", "sell"))
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("got"), F.lit(sign).alias("sign")) for s, sign in (("buy", 1.0), ("sell", -1.0))])
    rows = winners.select("symbol", "window_start", "mid", F.explode(sides).alias("s")).select("symbol", "window_start", "mid", "s.*")
    price = F.when(F.col("got.quantity") > 0, F.col("got.value") / F.col("got.quantity"))
    return rows.select("symbol", "window_start", "side", F.col("got.value").alias("filled"), (F.col("got.value") >= amount).alias("complete"),
                       price.alias("avg_price"), F.when(finite_above_zero(F.col("mid")), F.col("sign") * (price - F.col("mid")) / F.col("mid")).alias("cost"))


def imbalance_backtest(book_log: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Trades that follow imbalance beyond ``threshold``: long at the ask or short at the bid, until the opposite signal.

    A trade opens where the signal differs from the one before it, so trades follow from the signals' changes. The last
    trade of a symbol closes at its last window.
    """
    quotes = an.window_quotes(book_log).select("symbol", "window_start", "best_bid", "best_ask")
    usable = finite_above_zero(F.col("best_bid")) & finite_above_zero(F.col("best_ask")) & ~F.isnan("imbalance")
    windows = im.windowed_imbalance(book_log).select("symbol", "window_start", "imbalance").join(quotes, ["symbol", "window_start"]).where(usable)
    row = F.struct("window_start", "best_bid", "best_ask")
    ends = windows.groupBy("symbol").agg(F.max_by(row, "window_start").alias("end"))
    signals = windows.withColumn("side", F.when(F.col("imbalance") > threshold, "long").when(F.col("imbalance") < -threshold, "short")).where("side IS NOT NULL")
    # One row per symbol and second with a signal: bounded by the time span, whatever the volume of books.
    order = Window.partitionBy("symbol").orderBy("window_start")
    opened = signals.withColumn("before", F.lag("side").over(order)).where("before IS NULL OR before <> side")
    trades = opened.withColumn("next", F.lead(row).over(order)).join(ends, "symbol").withColumn("exit", F.coalesce("next", "end"))
    long = F.col("side") == "long"
    entry, exit_ = F.when(long, F.col("best_ask")).otherwise(F.col("best_bid")), F.when(long, F.col("exit.best_bid")).otherwise(F.col("exit.best_ask"))
    return (trades.select("symbol", F.col("window_start").alias("entry_start"), F.col("exit.window_start").alias("exit_start"), "side",
                          entry.alias("entry_price"), exit_.alias("exit_price"))
            .withColumn("profit", F.when(F.col("side") == "long", 1.0).otherwise(-1.0) * (F.col("exit_price") - F.col("entry_price")) / F.col("entry_price")))
