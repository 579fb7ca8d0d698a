"""Sequencing of captured depth diffs against their session's snapshot.

Per session, in arrival order, starting from ``last`` = the snapshot's update
id: a diff is *discarded* after the session's first gap; else *stale* when
``final_update_id <= last``; else a *gap* when ``first_update_id > last + 1``;
else *applied*, and ``last`` becomes its ``final_update_id``. Because stale
diffs never exceed ``last`` and nothing after the first gap counts, ``last``
before a diff equals the running maximum of earlier final ids (and the
snapshot id) up to the first gap, so the whole classification is a pair of
running aggregates, computed in two levels (see ``ordered``) so that a hot
session is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookdepth.operators.ordered import DEFAULT_ROWS_PER_CHUNK, chunk_of, chunking

WARMUP_DIFFS = 10

APPLIED, STALE, GAP, DISCARDED, NO_SNAPSHOT = "applied", "stale", "gap", "discarded", "no_snapshot"


def snapshot_ids(snapshots: DataFrame) -> DataFrame:
    """One (session_id, snapshot_id) per session; stored repeats are identical."""
    return (snapshots.select("session_id", F.col("last_update_id").alias("snapshot_id"))
            .dropDuplicates(["session_id"]))


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.dropDuplicates(["session_id"])


def sequenced(diffs: DataFrame, snapshots: DataFrame, warmup: int = WARMUP_DIFFS,
              rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Every distinct diff with its sequencing columns.

    Adds position (0-based rank in the session), status, last_before,
    warmup, snapshot_id, has_snapshot and last_after (the book's update id
    after the diff). All diff columns are kept, so the level arrays travel
    with the one clustering exchange and later steps reuse it; unused columns
    are pruned by the optimizer.
    """
    lo, width = chunking(diffs, "arrival_seq", rows_per_chunk)
    keyed = (diffs.withColumn("_chunk", chunk_of(F.col("arrival_seq"), lo, width))
             .repartition("session_id", "_chunk")
             .dropDuplicates(["session_id", "_chunk", "arrival_seq"]))

    summary = (keyed.groupBy("session_id", "_chunk")
               .agg(F.count(F.lit(1)).alias("_n"), F.max("final_update_id").alias("_max_u"))
               .join(snapshot_ids(snapshots), "session_id", "left"))
    before = Window.partitionBy("session_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        "session_id", "_chunk", "snapshot_id",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carry_n"),
        F.max("_max_u").over(before).alias("_carry_max"))

    in_chunk = Window.partitionBy("session_id", "_chunk").orderBy("arrival_seq")
    earlier = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    rows = (keyed.join(summary, ["session_id", "_chunk"])
            .withColumn("position", (F.col("_carry_n") + F.row_number().over(in_chunk) - 1).cast("int"))
            .withColumn("_last", F.greatest("snapshot_id", "_carry_max",
                                            F.max("final_update_id").over(earlier))))
    raw = (F.when(F.col("final_update_id") <= F.col("_last"), F.lit(STALE))
           .when(F.col("first_update_id") > F.col("_last") + 1, F.lit(GAP))
           .otherwise(F.lit(APPLIED)))
    rows = rows.withColumn("_raw", raw)

    first_gap = (rows.where((F.col("_raw") == GAP) & F.col("snapshot_id").isNotNull())
                 .groupBy("session_id")
                 .agg(F.min("position").alias("_gap_pos"),
                      F.min_by("_last", "position").alias("_gap_last")))
    gap_by_chunk = summary.select("session_id", "_chunk").join(first_gap, "session_id")
    rows = rows.join(gap_by_chunk, ["session_id", "_chunk"], "left")

    has_snapshot = F.col("snapshot_id").isNotNull()
    after_gap = F.col("_gap_pos").isNotNull() & (F.col("position") > F.col("_gap_pos"))
    status = (F.when(~has_snapshot, F.lit(NO_SNAPSHOT))
              .when(after_gap, F.lit(DISCARDED))
              .otherwise(F.col("_raw")))
    last_before = (F.when(~has_snapshot, F.lit(None).cast("long"))
                   .when(after_gap, F.col("_gap_last"))
                   .otherwise(F.col("_last")))
    return (rows
            .withColumn("status", status)
            .withColumn("last_before", last_before)
            .withColumn("last_after", F.when(F.col("status") == APPLIED, F.col("final_update_id"))
                        .otherwise(F.col("last_before")))
            .withColumn("warmup", F.col("position") < warmup)
            .withColumn("has_snapshot", has_snapshot)
            .drop("_carry_n", "_carry_max", "_last", "_raw", "_gap_pos", "_gap_last"))


def classify_diffs(diffs: DataFrame, snapshots: DataFrame, warmup: int = WARMUP_DIFFS,
                   rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Sequencing status of every captured diff."""
    return sequenced(diffs, snapshots, warmup, rows_per_chunk).select(
        "arrival_seq", "symbol", "session_id", "position", "status", "last_before", "warmup")


def sequence_gaps(diffs: DataFrame, snapshots: DataFrame, warmup: int = WARMUP_DIFFS,
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The (at most one) sequence gap of each session with a snapshot."""
    return (sequenced(diffs, snapshots, warmup, rows_per_chunk)
            .where(F.col("status") == GAP)
            .select("session_id", "symbol", "arrival_seq", "event_time",
                    (F.col("last_before") + 1).alias("expected_id"),
                    F.col("first_update_id").alias("got_id"),
                    F.col("warmup").alias("during_warmup")))


def _count(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("int")


def align_warmup(diffs: DataFrame, snapshots: DataFrame, warmup: int = WARMUP_DIFFS,
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each session's warm-up against its snapshot, and whether it became ready."""
    seq = sequenced(diffs, snapshots, warmup, rows_per_chunk)
    warm = F.col("warmup")
    return (seq.groupBy("session_id")
            .agg(F.first("symbol").alias("symbol"),
                 F.max("snapshot_id").alias("snapshot_id"),
                 _count(warm).alias("warmup_diffs"),
                 _count(warm & (F.col("status") == STALE)).alias("warmup_stale"),
                 _count(warm & (F.col("status") == APPLIED)).alias("warmup_applied"),
                 F.max(warm & (F.col("status") == GAP)).alias("warmup_gap"),
                 F.min(F.when(F.col("position") == warmup, F.col("arrival_seq"))).alias("first_live_seq"))
            .withColumn("ready", F.col("snapshot_id").isNotNull() & ~F.col("warmup_gap"))
            .select("session_id", "symbol", "snapshot_id", "warmup_diffs", "warmup_stale",
                    "warmup_applied", "warmup_gap", "ready", "first_live_seq"))


def session_counts(seq: DataFrame, warmup: int = WARMUP_DIFFS) -> DataFrame:
    """Per-session status counts from sequenced diffs (partial aggregation)."""
    st = F.col("status")
    return (seq.groupBy("session_id")
            .agg(F.first("symbol").alias("symbol"),
                 F.max("has_snapshot").alias("has_snapshot"),
                 F.count(F.lit(1)).cast("int").alias("diffs"),
                 _count(st == APPLIED).alias("applied"),
                 _count(st == STALE).alias("stale"),
                 _count(st == GAP).alias("gap"),
                 _count(st == DISCARDED).alias("discarded"),
                 _count(~F.col("warmup") & st.isin(APPLIED, STALE)).alias("published"),
                 F.min(F.when(st == GAP, F.col("arrival_seq"))).alias("first_gap_seq"),
                 F.max(F.col("warmup") & (st == GAP)).alias("warmup_gap"),
                 F.min("event_time").alias("first_event_time"),
                 F.max("event_time").alias("last_event_time")))


def sync_sessions(diffs: DataFrame, snapshots: DataFrame, warmup: int = WARMUP_DIFFS,
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per captured session: synchronised or not, counts by status, books published, gap position."""
    return session_counts(sequenced(diffs, snapshots, warmup, rows_per_chunk), warmup).select(
        "session_id", "symbol", "has_snapshot", "diffs", "applied", "stale", "gap", "discarded",
        "published", "first_gap_seq", "warmup_gap", "first_event_time", "last_event_time")
