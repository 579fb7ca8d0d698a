"""An archive of whole books, one per session and minute, from which later books can be rebuilt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookdepth.functions.numbers import to_double
from bookdepth.operators import book as bk
from bookdepth.operators import sequencing as sq
from bookdepth.operators.ordered import DEFAULT_ROWS_PER_CHUNK, running_count
from bookdepth.session import run_folder
from bookdepth.sources.store import materialize

INTERVAL_MS = 60_000
ENTRIES_PER_TASK = 1 << 19  # level changes that one task sorts


def archive_points(seq: DataFrame, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """The diffs that enter a later interval than all diffs before them in their session, numbered from 1.

    An interval is entered where its first diff comes before every diff of later intervals. So one row per session and
    interval is enough to tell, however many diffs there are.
    """
    interval = F.floor(F.col("event_time") / interval_ms)
    first = F.min_by(F.struct("position", F.col("arrival_seq").alias("next_seq"), "symbol", F.col("last_before").alias("last_update_id")), "position")
    entered = seq.groupBy("session_id", interval.alias("interval")).agg(first.alias("d")).select("session_id", "interval", "d.*")
    session = Window.partitionBy("session_id")
    later = F.min("position").over(session.orderBy(F.desc("interval")).rowsBetween(Window.unboundedPreceding, -1))
    return (entered.withColumns({"later": later, "start": F.min("position").over(session)})
            .where((F.col("position") > F.col("start")) & (F.col("later").isNull() | (F.col("position") < F.col("later"))))
            .withColumn("point", F.row_number().over(session.orderBy("position")))
            .select("session_id", "point", "position", (F.col("interval") * interval_ms).alias("archive_time"), "symbol", "last_update_id", "next_seq"))


def sorted_side(levels: Column, side: str) -> Column:
    """Levels best first, by the order of published books: valid numbers by price, then text."""
    def key(level: Column) -> Column:
        number = to_double(level["price"])
        usable = number.isNotNull() & ~F.isnan(number)
        nan_rank = F.when(F.isnan(number), F.lit(0 if side == "bid" else 2)).otherwise(1)
        return F.struct(number.isNull().alias("invalid"), nan_rank.alias("nan_rank"),
                        F.when(usable, number * (-1 if side == "bid" else 1) + 0.0).otherwise(0.0).alias("number"), level["price"].alias("price"), level["quantity"].alias("quantity"))
    return F.transform(F.array_sort(F.transform(levels, key)), lambda k: F.struct(k["price"].alias("price"), k["quantity"].alias("quantity")))


def book_archive(diffs: DataFrame, snapshots: DataFrame, interval_ms: int = INTERVAL_MS, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each session's full-depth book as it stood before the first diff of each later interval.

    The changes between two archived books are first reduced to one per level; a level is then listed for every
    archived book from its change up to its next one. No task holds a whole session. The changes are dealt once by level,
    to more tasks the more there are, so that a task's memory does not grow with the feed.
    """
    seq = sq.sequenced(diffs, snapshots, rows_per_chunk=rows_per_chunk).where(F.col("status").isin(sq.APPLIED, sq.STALE))
    seq = materialize(seq, run_folder(seq.sparkSession, "archived_diffs"))
    points = archive_points(seq, interval_ms)
    marked = seq.join(points.select("session_id", "position", F.lit(1).alias("entered")), ["session_id", "position"], "left")
    numbered = running_count(marked, ["session_id"], "arrival_seq", F.col("entered").isNotNull(), "points_before", rows_per_chunk)
    # The entries carry the number of archive points up to their diff in place of its arrival_seq; seeds have -1.
    level = ["session_id", "side", "price"]
    listed = sum(rows.agg(F.sum(F.size("bids") + F.size("asks"))).first()[0] or 0 for rows in (seq, snapshots))
    entries = (bk.level_entries(numbered.withColumn("arrival_seq", F.col("points_before")), snapshots)
               .repartition(1 + listed // ENTRIES_PER_TASK, *level))
    changes = (entries.groupBy(*level, F.greatest("arrival_seq", F.lit(0)).alias("since"))
               .agg(F.max_by(F.struct("quantity", "is_delete"), F.struct("position", "idx")).alias("l")).select(*level, "since", "l.*"))
    last = points.groupBy("session_id").agg(F.max("point").cast("long").alias("last_point"))
    until = F.coalesce(F.lead("since").over(Window.partitionBy(*level).orderBy("since")), F.lit(1 << 62))
    alive = (changes.withColumn("until", until).where("NOT is_delete").join(last, "session_id").withColumn("until", F.least("until", "last_point"))
             .where("since < until").select("session_id", F.explode(F.sequence(F.col("since") + 1, F.col("until"))).alias("point"), "side", "price", "quantity"))
    of = lambda side: F.collect_list(F.when(F.col("side") == side, F.struct("price", "quantity")))
    books = alive.groupBy("session_id", "point").agg(of("bid").alias("bids"), of("ask").alias("asks"))
    whole = lambda name, side: F.coalesce(sorted_side(F.col(name), side), F.array().cast("array<struct<price:string,quantity:string>>")).alias(name)
    return (points.join(books, ["session_id", "point"], "left")
            .select("session_id", "archive_time", "symbol", "last_update_id", "next_seq", whole("bids", "bid"), whole("asks", "ask")))


def resume_from_archive(diffs: DataFrame, archive: DataFrame, at: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Diffs and snapshots with which books go on from each session's newest archived book (not after ``at``, epoch ms).

    Sessions without such a book are left out. The first diffs count as warm-up again; pass ``warmup=0`` to publish them.
    """
    usable = archive if at is None else archive.where(F.col("archive_time") <= at)
    newest = (usable.groupBy("session_id").agg(F.max_by(F.struct("symbol", "last_update_id", "next_seq", "bids", "asks"), "archive_time").alias("a"))
              .select("session_id", "a.*"))
    rest = diffs.join(newest.select("session_id", "next_seq"), "session_id").where(F.col("arrival_seq") >= F.col("next_seq"))
    return rest.select(*diffs.columns), newest.drop("next_seq")
