"""The hourly CSV history of per-second results: rendering, reading and analysis.

A history line is ``symbol,window_start,window_end,imbalance,weighted_bids,weighted_asks``
with 6 and 4 decimals. Lines live in hour folders; a restart can rewrite
earlier windows into later files, and windows near an hour end can sit in the
next hour's folder, so readers decide "last written" by (dt_hour, file_name,
line_no).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookdepth.functions.numbers import history_double, history_long
from bookdepth.functions.text import fixed, hour_label_epoch_hours, utc_hour

SIX = ["symbol", "window_start", "window_end", "imbalance", "weighted_bids", "weighted_asks"]


def csv_line(symbol: Column, window_start: Column, window_end: Column, imbalance: Column,
             weighted_bids: Column, weighted_asks: Column) -> Column:
    """``%s,%d,%d,%.6f,%.4f,%.4f`` with Java's half-up formatting."""
    return F.concat_ws(",", symbol, window_start.cast("string"), window_end.cast("string"),
                       fixed(imbalance, 6), fixed(weighted_bids, 4), fixed(weighted_asks, 4))


def csv_lines(results: DataFrame) -> DataFrame:
    """Each per-second result as its history line text."""
    return results.select("symbol", "window_start",
                          csv_line(*[F.col(c) for c in SIX]).alias("line"))


def parse_lines(lines: DataFrame, *carry: str) -> DataFrame:
    """Typed pieces of every history line; keeps dt_hour, file_name and line_no.

    The line is split at every comma; a missing piece, or one that is not a
    number of its type, is null; pieces after the sixth are ignored.
    """
    parts = F.split(F.col("line"), ",", -1)

    def piece(i: int) -> Column:
        return F.get(parts, i)

    return lines.select(
        F.coalesce(piece(0), F.lit("")).alias("symbol"),
        history_long(piece(1)).alias("window_start"),
        history_long(piece(2)).alias("window_end"),
        history_double(piece(3)).alias("imbalance"),
        history_double(piece(4)).alias("weighted_bids"),
        history_double(piece(5)).alias("weighted_asks"),
        "dt_hour", *[c for c in ("file_name", "line_no") if c in lines.columns], *carry)


def read_history(lines: DataFrame, from_hour: str | None = None, to_hour: str | None = None) -> DataFrame:
    """History lines of the hour folders in [from_hour, to_hour], typed; duplicates stay.

    The hour bounds are filters on ``dt_hour``, which Spark pushes into the
    scan (partition pruning for a ``dt_hour=`` folder layout, row-group
    pruning for a captured table).
    """
    if from_hour is not None:
        lines = lines.where(F.col("dt_hour") >= from_hour)
    if to_hour is not None:
        lines = lines.where(F.col("dt_hour") <= to_hour)
    return parse_lines(lines)


def replace_hours(lines: DataFrame, hours: DataFrame, path: str) -> None:
    """Write the ``line`` texts of the given hours (both with dt_hour) in place of those hours' folders; others stay as they are."""
    (lines.join(hours, "dt_hour", "left_semi").repartition("dt_hour").sortWithinPartitions("dt_hour", "line").select("line", "dt_hour")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt_hour").text(path))


def complete_rows(history: DataFrame) -> DataFrame:
    return history.where(F.col("symbol").isNotNull() & F.col("window_start").isNotNull()
                         & F.col("window_end").isNotNull() & F.col("imbalance").isNotNull()
                         & F.col("weighted_bids").isNotNull() & F.col("weighted_asks").isNotNull())


def _written_order() -> Column:
    return F.struct("dt_hour", "file_name", "line_no")


def last_written(history: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the complete row written last (greatest dt_hour, file_name, line_no)."""
    payload = F.struct(*[F.col(c) for c in SIX if c not in keys], "dt_hour", "file_name", "line_no")
    return (complete_rows(history).groupBy(*keys)
            .agg(F.max_by(payload, _written_order()).alias("r"))
            .select(*keys, "r.*"))


def series(history: DataFrame) -> DataFrame:
    """The value series: per (symbol, window_end) the last written complete row."""
    return last_written(history, ["symbol", "window_end"])


def history_stats(history: DataFrame) -> DataFrame:
    """Per symbol and hour of window_start: windows, mean, min, max and share above 0."""
    rows = (history.where(F.col("symbol").isNotNull() & F.col("window_start").isNotNull()
                          & F.col("imbalance").isNotNull() & ~F.isnan("imbalance"))
            .select(*SIX).dropDuplicates(SIX))
    return (rows.groupBy("symbol", utc_hour(F.col("window_start")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.avg("imbalance").alias("mean_imbalance"),
                 F.min("imbalance").alias("min_imbalance"),
                 F.max("imbalance").alias("max_imbalance"),
                 F.avg((F.col("imbalance") > 0).cast("double")).alias("share_positive")))


def history_dedup(history: DataFrame) -> DataFrame:
    """One row per distinct six-piece combination with its copy count and folder range;
    ``conflicting`` when another combination shares its symbol and window_start."""
    rows = history.where(F.col("symbol").isNotNull() & F.col("window_start").isNotNull())
    combos = (rows.groupBy(*SIX)
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min("dt_hour").alias("first_dt_hour"), F.max("dt_hour").alias("last_dt_hour")))
    per_window = Window.partitionBy("symbol", "window_start")
    return combos.withColumn("conflicting", F.count(F.lit(1)).over(per_window) > 1)


def history_folder_mismatch(history: DataFrame) -> DataFrame:
    """Lines whose folder hour differs from the UTC hour of their window start."""
    rows = history.where(F.col("window_start").isNotNull()).withColumn(
        "window_hour", utc_hour(F.col("window_start")))
    window_hours = F.floor(F.col("window_start") / 3_600_000)
    offset = (hour_label_epoch_hours(F.col("dt_hour")) - window_hours).cast("int")
    return (rows.where(F.col("dt_hour") != F.col("window_hour"))
            .select("symbol", "window_start", "dt_hour", "window_hour", offset.alias("offset_hours")))


def history_coverage(history: DataFrame) -> DataFrame:
    """Per symbol and hour: first and last window, windows present and seconds missing between."""
    rows = (history.where(F.col("symbol").isNotNull() & F.col("window_start").isNotNull()
                          & (F.pmod(F.col("window_start"), F.lit(1000)) == 0))
            .select("symbol", "window_start").dropDuplicates())
    return (rows.groupBy("symbol", utc_hour(F.col("window_start")).alias("hour"))
            .agg(F.min("window_start").alias("first_window"), F.max("window_start").alias("last_window"),
                 F.count(F.lit(1)).alias("present"))
            .withColumn("missing", (F.col("last_window") - F.col("first_window")) / 1000 + 1 - F.col("present"))
            .withColumn("missing", F.col("missing").cast("long")))


def approx_imbalance_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol and hour: exact window count and approximate p50, p90 and p99 of imbalance.

    ``percentile_approx`` keeps a mergeable sketch per group (partial
    aggregation); its rank error is about 1/accuracy of the group size.
    """
    rows = (history.where(F.col("symbol").isNotNull() & F.col("window_start").isNotNull()
                          & F.col("imbalance").isNotNull() & ~F.isnan("imbalance"))
            .select(*SIX).dropDuplicates(SIX))
    q = F.percentile_approx("imbalance", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("symbol", utc_hour(F.col("window_start")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("windows"), q.alias("q"))
            .select("symbol", "hour", "windows", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def history_table(history: DataFrame) -> DataFrame:
    """Each window once (last written wins), with dt_hour = UTC hour of its window start."""
    return (last_written(history, ["symbol", "window_start"])
            .select(*SIX, utc_hour(F.col("window_start")).alias("dt_hour")))


def write_history_parquet(history: DataFrame, path: str) -> None:
    """Writes the de-duplicated history as Parquet partitioned by dt_hour and symbol.

    Dynamic partition overwrite replaces only the partitions written. The symbol stays in the data as well, since a
    folder's name cannot tell an empty symbol from none, nor digits from a number.
    """
    (history_table(history).withColumn("symbol_folder", F.col("symbol")).repartition("dt_hour", "symbol")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt_hour", "symbol_folder").parquet(path))
