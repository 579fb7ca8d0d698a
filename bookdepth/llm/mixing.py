"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all ways to repeat its documents that meet the target,
entropy balancing picks the one closest to taking every document once: a rate of exp(lambda * size),
at most ``most`` copies, with one lambda per source. The lambdas solve the convex dual problem by
Newton steps, each a grouped sum over the distinct document sizes. Rates are then rounded to copies,
so that the words taken miss the target by less than one document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookdepth.llm.common import WORD, read, stored, whole_text

WEIGHTS = (5, 2, 1)
BINS = 512


def targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """source, source_size and target: ``share`` of all words, dealt by repeating weights.

    A target stops at ``most`` times its source's size and the excess goes to the others by weight.
    With sources in the order of size per weight, the full ones come first, and the first that is not
    full fixes how many words one unit of weight gets.
    """
    ordered = Window.orderBy("fills_at", "rank")  # these windows hold one row per source
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rest = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (totals.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumn("weight", F.get(F.array(*map(F.lit, WEIGHTS)), F.col("rank") % len(WEIGHTS)))
            .withColumn("full", F.col("source_size") * most).withColumn("fills_at", F.col("full") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
                        / F.sum("weight").over(rest))
            .withColumn("level", F.max(F.when(F.col("fills_at") > F.col("level"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least("full", F.coalesce(F.col("level") * F.col("weight"), F.col("full"))).alias("target")))


def full(most: float) -> Column:
    """Whether a source must take every document ``most`` times."""
    return F.col("target") >= F.col("source_size") * most * (1 - 1e-9)


def tilts(sizes: DataFrame, goals: DataFrame, most: float, tolerance: float = 1e-4, steps: int = 60) -> DataFrame:
    """``goals`` with the source's mean document size and lambda, found by guarded Newton steps.

    Sources whose target is ``most`` times their size take every copy there is; they have no finite
    lambda and are left out. Rounding to copies makes up for what the tolerance leaves.
    """
    goals = goals.where(~full(most))
    counts = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    means = counts.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    state = stored(goals.join(means, goals.source.eqNullSafe(means.source), "left").drop(means.source)
                   .select("source", "source_size", "target", F.coalesce("mean", F.lit(1.0)).alias("mean"),
                           F.lit(0.0).alias("tilt"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(1.0).alias("off")), "tilts")
    x, words = F.col("size") / F.col("mean"), F.col("n") * F.col("size")
    rate = F.exp(F.least(F.col("tilt") * x, F.lit(math.log(most))))
    for _ in range(steps):
        at = counts.withColumnRenamed("source", "of").join(state, F.col("of").eqNullSafe(F.col("source")))
        sums = at.groupBy("source", "source_size", "target", "mean", "tilt", "low", "high").agg(
            F.sum(rate * words).alias("taken"), F.sum(F.when(F.col("tilt") * x < math.log(most), rate * x * words)).alias("slope"))
        gap = F.col("taken") - F.col("target")
        step = F.col("tilt") - gap / F.col("slope")
        state = stored(sums.withColumn("high", F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")))
                       .withColumn("low", F.when(gap > 0, F.col("low")).otherwise(F.col("tilt")))
                       .select("source", "source_size", "target", "mean",
                               F.when(F.abs(gap) <= tolerance * F.col("target"), F.col("tilt"))
                               .when((step > F.col("low")) & (step < F.col("high")), step)
                               .otherwise(F.greatest(F.least((F.col("low") + F.col("high")) / 2, F.col("tilt") * 4 + 4), F.col("tilt") * 4 - 4)).alias("tilt"),
                               "low", "high", (F.abs(gap) / F.col("target")).alias("off")), "tilts")
        if (state.agg(F.max("off")).first()[0] or 0) <= tolerance:
            break
    return state


def mix(docs: DataFrame, share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """doc_id, size, source_size, target, rate and copies of every row of ``docs``.

    Size is the number of words; a null or empty text has none and is taken once. A null source is a
    source of its own. Repeated rows are dealt with one by one, and other columns are dropped.
    """
    sizes = stored(docs.select("doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size")), "words")
    goals = stored(targets(sizes, share, most), "targets")
    solved = tilts(sizes, goals, most).select(F.col("source").alias("of"), "mean", "tilt")
    goals = goals.join(solved, goals.source.eqNullSafe(F.col("of")), "left").drop("of").withColumnRenamed("source", "of")
    rate = (F.when(F.col("size") == 0, 1.0).when(full(most), float(most))
            .otherwise(F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(math.log(most))))))
    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    rated = (sizes.join(goals, sizes.source.eqNullSafe(F.col("of"))).drop("of").withColumn("rate", rate)
             .withColumn("whole", F.floor(F.col("rate") + 1e-9)).withColumn("part", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))
             # A document whose chance is below its fractional part gets one copy more; the exact cut
             # of chance / part is moved per source until the words fit.
             .withColumn("turn", F.when(F.col("part") > 1e-9, chance / F.col("part")))
             .withColumn("bin", F.least(F.floor(F.col("turn") * (BINS / 2)), F.lit(BINS))))
    by_bin = rated.groupBy("source", "bin").agg(F.sum(F.when(F.col("bin").isNotNull(), F.col("size"))).alias("words"),
                                               F.sum(F.col("whole") * F.col("size")).alias("sure"), F.first("target").alias("target"))
    source = Window.partitionBy("source")
    cuts = (by_bin.withColumn("missing", F.col("target") - F.sum("sure").over(source)).where("bin IS NOT NULL")
            .withColumn("before", F.sum("words").over(source.orderBy("bin")) - F.col("words"))
            .where("before <= missing").groupBy(F.col("source").alias("of"))
            .agg(F.max("bin").alias("cut"), F.max_by(F.col("missing") - F.col("before"), "bin").alias("left")))
    dealt = rated.join(cuts, rated.source.eqNullSafe(F.col("of")), "left")
    on_cut = F.coalesce(F.col("bin") == F.col("cut"), F.lit(False))
    so_far = F.sum("size").over(source.orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    columns = ["doc_id", "source", "size", "source_size", "target", "rate"]
    return (dealt.where(~on_cut).select(*columns, (F.col("whole") + F.coalesce(F.col("bin") < F.col("cut"), F.lit(False)).cast("int")).alias("copies"))
            .union(dealt.where(on_cut).select(*columns, (F.col("whole") + (so_far - F.col("size") / 2 <= F.col("left")).cast("int")).alias("copies"))))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix(read(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "rate")
