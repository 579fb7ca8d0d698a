"""Pattern search in the stored history of per-second imbalance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookdepth.operators import history as hi
from bookdepth.operators.imbalance import WINDOW_MS
from bookdepth.session import run_folder
from bookdepth.sources.store import materialize


def stretches(series: DataFrame, length: int) -> DataFrame:
    """Every run of ``length`` consecutive windows of a symbol, by its first one, with its values in order.

    Each window is dealt to the runs that it is part of, so a symbol with a long history is spread over all tasks.
    """
    dealt = series.select("symbol", "window_start", "imbalance", F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("i"))
    runs = dealt.groupBy("symbol", (F.col("window_start") - F.col("i") * WINDOW_MS).alias("start")).agg(F.collect_list(F.struct("i", "imbalance")).alias("values"))
    return runs.where(F.size("values") == length).select("symbol", "start", F.array_sort("values")["imbalance"].alias("values"))


def shares_window(a: Column, b: Column, length: int) -> Column:
    return (F.abs(a - b) < length * WINDOW_MS) & ((a - b) % WINDOW_MS == 0)


def similar_moments(history: DataFrame, length: int = 10, k: int = 5) -> DataFrame:
    """Up to ``k`` past stretches of each symbol that are most like its latest one, and the imbalance that followed.

    Matches share no window with one another: the nearest is taken first, then the nearest of the rest. Each match rules
    out fewer than ``2 * length`` stretches, so all ``k`` are among the ``k * 2 * length`` nearest, and only those are gathered.
    """
    series = hi.last_written(history, ["symbol", "window_start"]).where(F.abs("imbalance") < float("inf")).select("symbol", "window_start", "imbalance")
    series = materialize(series, run_folder(series.sparkSession, "similar_moments") + "/series")
    runs = stretches(series, length)
    target = runs.groupBy("symbol").agg(F.max("start").alias("target_start"), F.max_by("values", "start").alias("target"))
    squares = F.zip_with("values", "target", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x) / length)
    past = (runs.join(target, "symbol").where(~shares_window(F.col("start"), F.col("target_start"), length))
            .select("symbol", "target_start", "start", distance.alias("distance")))
    nearest = (past.withColumn("place", F.row_number().over(Window.partitionBy("symbol").orderBy("distance", "start")))
               .where(F.col("place") <= k * 2 * length))
    found = F.array_sort(F.collect_list(F.struct("distance", "start")))

    def choose(chosen: Column, run: Column) -> Column:
        free = (F.size(chosen) < k) & ~F.exists(chosen, lambda c: shares_window(c["start"], run["start"], length))
        return F.when(free, F.concat(chosen, F.array(run))).otherwise(chosen)

    none = F.array().cast("array<struct<distance:double,start:bigint>>")
    matches = (nearest.groupBy("symbol", "target_start").agg(found.alias("found"))
               .select("symbol", "target_start", F.posexplode(F.aggregate("found", none, choose)).alias("at", "match"))
               .select("symbol", (F.col("at") + 1).alias("rank"), F.col("match.start").alias("match_start"), "target_start", "match.distance"))
    following = series.select("symbol", (F.col("window_start") - length * WINDOW_MS).alias("match_start"), F.col("imbalance").alias("next_imbalance"))
    return matches.join(following, ["symbol", "match_start"], "left").select("symbol", "rank", "match_start", "target_start", "distance", "next_imbalance")
