"""Running aggregates over a long ordered sequence, computed in two levels.

A window over one huge partition (all symbols, or one hot session) would run
in a single task. Instead the order column is cut into contiguous chunks of
about ``rows_per_chunk`` rows: each chunk is summarised, the summaries (one
row per chunk, few by construction) are prefix-combined, and the carried value
is joined back so the within-chunk windows run in parallel.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_CHUNK = 1 << 20


def chunking(df: DataFrame, order_col: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> tuple[int, int]:
    """(lowest value, chunk width) so that chunks hold about ``rows_per_chunk`` rows.

    One aggregate of three numbers; the chunk count is bounded by
    ``rows / rows_per_chunk`` whatever the data.
    """
    row = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                 F.count(F.lit(1)).alias("n")).first()
    if row["n"] == 0 or row["lo"] is None:
        return 0, 1
    chunks = max(1, math.ceil(row["n"] / max(1, rows_per_chunk)))
    width = max(1, math.ceil((row["hi"] - row["lo"] + 1) / chunks))
    return int(row["lo"]), int(width)


def chunk_of(order: Column, lo: int, width: int) -> Column:
    """Contiguous chunk number of an order value."""
    return F.floor((order - F.lit(lo)) / F.lit(width)).cast("long")


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str = "max_before",
               rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Adds the greatest ``value_col`` over all rows with a smaller ``order_col``.

    Global over the whole frame (null for the first row); computed per chunk
    and carried across chunks, so no task sees more than one chunk.
    """
    lo, width = chunking(df, order_col, rows_per_chunk)
    keyed = df.withColumn("_chunk", chunk_of(F.col(order_col), lo, width))
    summary = keyed.groupBy("_chunk").agg(F.max(value_col).alias("_chunk_max"))
    carried = summary.select(
        "_chunk",
        F.max("_chunk_max").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    within = (Window.partitionBy("_chunk").orderBy(F.col(order_col))
              .rangeBetween(Window.unboundedPreceding, -1))
    return (keyed.join(F.broadcast(carried), "_chunk")
            .withColumn(out_col, F.greatest(F.col("_carry"), F.max(value_col).over(within)))
            .drop("_chunk", "_carry"))


def previous_row(df: DataFrame, key_cols: list[str], order_col: str, payload: list[str],
                 out_col: str = "prev", rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Adds ``out_col``: the payload struct of the previous row of the same key in ``order_col`` order.

    A key (a hot symbol) is cut into chunks of the order column; within a
    chunk ``lag`` finds the previous row, and the first row of a chunk takes
    the last row of the key's nearest earlier chunk from a one-row-per-chunk
    summary.
    """
    lo, width = chunking(df, order_col, rows_per_chunk)
    keyed = df.withColumn("_chunk", chunk_of(F.col(order_col), lo, width))
    row = F.struct(*[F.col(c) for c in payload])
    last_of_chunk = (keyed.groupBy(*key_cols, "_chunk")
                     .agg(F.max_by(row, F.col(order_col)).alias("_last")))
    by_chunk = Window.partitionBy(*key_cols).orderBy("_chunk")
    carried = last_of_chunk.select(*key_cols, "_chunk", F.lag("_last").over(by_chunk).alias("_carry"))
    within = Window.partitionBy(*key_cols, "_chunk").orderBy(order_col)
    return (keyed.join(carried, [*key_cols, "_chunk"])
            .withColumn(out_col, F.coalesce(F.lag(row).over(within), F.col("_carry")))
            .drop("_chunk", "_carry"))


def rank_within(df: DataFrame, key_cols: list[str], order_col: str, out_col: str,
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Adds the 0-based rank of each row within its key in ``order_col`` order, in two levels."""
    lo, width = chunking(df, order_col, rows_per_chunk)
    keyed = df.withColumn("_chunk", chunk_of(F.col(order_col), lo, width))
    counts = keyed.groupBy(*key_cols, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*key_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = counts.select(*key_cols, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carry"))
    within = Window.partitionBy(*key_cols, "_chunk").orderBy(order_col)
    return (keyed.join(carried, [*key_cols, "_chunk"])
            .withColumn(out_col, (F.col("_carry") + F.row_number().over(within) - 1).cast("long"))
            .drop("_chunk", "_carry"))


def running_count(df: DataFrame, key_cols: list[str], order_col: str, counted: Column, out_col: str,
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Adds how many rows of the same key up to and including this one are ``counted``, in two levels."""
    lo, width = chunking(df, order_col, rows_per_chunk)
    keyed = df.withColumns({"_chunk": chunk_of(F.col(order_col), lo, width), "_one": counted.cast("long")})
    counts = keyed.groupBy(*key_cols, "_chunk").agg(F.sum("_one").alias("_n"))
    before = Window.partitionBy(*key_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = counts.select(*key_cols, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carry"))
    within = Window.partitionBy(*key_cols, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (keyed.join(carried, [*key_cols, "_chunk"])
            .withColumn(out_col, F.col("_carry") + F.sum("_one").over(within)).drop("_chunk", "_one", "_carry"))
