"""Order-book reconstruction from snapshots and sequenced diffs.

Book rules: a session's book starts as its snapshot (a repeated price keeps
its last entry; zero quantities are levels). Each applied diff, warm-up
included, changes it entry by entry in message order: the quantity text
``0.00000000`` removes the price text (no effect if absent), any other text
sets it. Prices are compared as exact texts.

The final book and the life of every level are relational: all entries that
touch a (session, side, price) are ordered and reduced. The book published
after each live diff is a sequential fold, so it runs as a grouped Arrow
step over chunks of ``fold_diffs`` consecutive diffs of a session. Each chunk
is seeded with the levels alive at its start, derived relationally from the
last entries of the chunks before it, so no group ever holds more than one
chunk and one full book, however long or hot a session is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookdepth.functions.numbers import DELETE_QUANTITY, PLAIN_DECIMAL_PATTERN, parse_number_text, to_double
from bookdepth.operators import sequencing as sq
from bookdepth.operators.ordered import DEFAULT_ROWS_PER_CHUNK
from bookdepth.schemas import SIDE
from bookdepth.session import run_folder
from bookdepth.sources.store import materialize

PUBLISHED_DEPTH = 20
FOLD_DIFFS = 4096
BLOCK_CELLS = 1 << 20  # of the replay's table, 4 MB

BOOK_EVENTS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("last_update_id", T.LongType()),
    T.StructField("bids", SIDE),
    T.StructField("asks", SIDE),
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("session_id", T.LongType()),
])


def _side_entries(side: str, label: str) -> Column:
    return F.transform(F.col(side), lambda level, i: F.struct(
        F.lit(label).alias("side"), i.alias("idx"),
        level["price"].alias("price"), level["quantity"].alias("quantity")))


def seed_levels(snapshots: DataFrame) -> DataFrame:
    """One row per (session, side, price text) of each snapshot; the last entry wins."""
    entries = (sq.distinct_snapshots(snapshots)
               .select("session_id", F.explode(F.concat(_side_entries("bids", "bid"),
                                                        _side_entries("asks", "ask"))).alias("e"))
               .select("session_id", "e.*"))
    return (entries.groupBy("session_id", "side", "price")
            .agg(F.max_by("quantity", "idx").alias("quantity")))


def level_entries(seq: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every entry that sets or removes a level: seeds (position -1) and applied diffs.

    Columns: session_id, side, price, quantity, position, idx, arrival_seq
    (-1 for seeds) and is_delete (only a diff entry can delete).
    """
    seeds = (seed_levels(snapshots)
             .join(sq.snapshot_ids(snapshots).select("session_id"), "session_id")
             .select("session_id", "side", "price", "quantity",
                     F.lit(-1).alias("position"), F.lit(0).alias("idx"),
                     F.lit(-1).cast("long").alias("arrival_seq"), F.lit(False).alias("is_delete")))
    applied = (seq.where(F.col("status") == sq.APPLIED)
               .select("session_id", "position", "arrival_seq",
                       F.explode(F.concat(_side_entries("bids", "bid"),
                                          _side_entries("asks", "ask"))).alias("e"))
               .select("session_id", "e.side", "e.price", "e.quantity", "position", "e.idx",
                       "arrival_seq", (F.col("e.quantity") == DELETE_QUANTITY).alias("is_delete")))
    return seeds.unionByName(applied)


def final_levels(entries: DataFrame) -> DataFrame:
    """The book after all entries: the last entry per level, deletes removed."""
    last = F.max_by(F.struct("quantity", "is_delete"), F.struct("position", "idx"))
    return (entries.groupBy("session_id", "side", "price").agg(last.alias("l"))
            .where(~F.col("l.is_delete"))
            .select("session_id", "side", "price", F.col("l.quantity").alias("quantity")))


def book_levels(diffs: DataFrame, snapshots: DataFrame, warmup: int = sq.WARMUP_DIFFS,
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The final full-depth book of each session with a snapshot."""
    seq = sq.sequenced(diffs, snapshots, warmup, rows_per_chunk)
    return final_levels(level_entries(seq, snapshots))


def price_order(side: Column, price: Column) -> list[Column]:
    """Best-first order of a side: numeric price (bids descending, asks ascending),
    then price text; texts that are not valid numbers last, in text order."""
    num = to_double(price)
    first = F.when(side == "bid", -num).otherwise(num)
    nan_rank = F.when(F.isnan(num), F.when(side == "bid", 0).otherwise(2)).otherwise(1)
    return [num.isNull().asc(), nan_rank.asc(), F.when(F.isnan(num), F.lit(0.0)).otherwise(first).asc(),
            price.asc()]


def top_levels(diffs: DataFrame, snapshots: DataFrame, n: int = PUBLISHED_DEPTH,
               warmup: int = sq.WARMUP_DIFFS, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The n best levels per side of each session's final book, ranked 1..n."""
    levels = book_levels(diffs, snapshots, warmup, rows_per_chunk)
    w = Window.partitionBy("session_id", "side").orderBy(*price_order(F.col("side"), F.col("price")))
    return (levels.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("session_id", "side", F.col("rank").cast("int").alias("rank"), "price", "quantity"))


def level_lifetimes(diffs: DataFrame, snapshots: DataFrame, warmup: int = sq.WARMUP_DIFFS,
                    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each life of a price level: entry that created it, entry that removed it, updates."""
    entries = level_entries(sq.sequenced(diffs, snapshots, warmup, rows_per_chunk), snapshots)
    w = Window.partitionBy("session_id", "side", "price").orderBy("position", "idx")
    present_before = F.coalesce(~F.lag("is_delete").over(w), F.lit(False))
    marked = (entries.withColumn("_present", present_before)
              .where(~F.col("is_delete") | F.col("_present"))
              .withColumn("_birth", (~F.col("is_delete") & ~F.col("_present")).cast("int")))
    lives = marked.withColumn("_life", F.sum("_birth").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (lives.groupBy("session_id", "side", "price", "_life")
            .agg(F.min_by("arrival_seq", F.struct("position", "idx")).alias("born_seq"),
                 F.max(F.when(F.col("is_delete"), F.col("arrival_seq"))).alias("died_seq"),
                 F.sum((~F.col("is_delete")).cast("int")).cast("int").alias("updates"))
            .select("session_id", "side", "price", "born_seq", "died_seq", "updates"))


# ---------------------------------------------------------------------------
# Book after every live diff
# ---------------------------------------------------------------------------

def price_ranks(side: str, texts: pa.Array) -> np.ndarray:
    """The place of each distinct price text, best first.

    Valid numbers come by price (NaN above every number), then text; invalid texts last, in text order.
    """
    plain = pc.fill_null(pc.match_substring_regex(texts, PLAIN_DECIMAL_PATTERN), False)
    number = pc.cast(pc.if_else(plain, texts, None), pa.float64()).to_numpy(zero_copy_only=False).copy()
    valid = plain.to_numpy(zero_copy_only=False).copy()
    for i in np.flatnonzero(~valid):
        valid[i], number[i] = parse_number_text(texts[i].as_py())
    nan = np.isnan(number)
    nan_rank = np.where(nan, 0 if side == "bid" else 2, 1)
    number = np.where(nan, 0.0, -number if side == "bid" else number)
    text = np.empty(len(texts), np.int64)
    text[pc.sort_indices(texts).to_numpy()] = np.arange(len(texts))
    rank = np.empty(len(texts), np.int64)
    rank[np.lexsort((text, number, nan_rank, ~valid))] = np.arange(len(texts))
    return rank


def published_entries(row: np.ndarray, rank: np.ndarray, deletes: np.ndarray, seeds: int, publish: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Per published row, how many levels it shows, and the entry that set each of them last, best first.

    Entries are in replay order, the first ``seeds`` from the seed. For a block of rows, a table of rows by levels holds the
    last entry so far, doubled, plus 1 if it deletes. Levels behind the ``depth`` best ones that are never deleted cannot
    show, so the table is narrow.
    """
    kept = np.setdiff1d(rank[:seeds], rank[deletes])
    levels = int(kept[depth - 1] if len(kept) >= depth else rank.max(initial=0)) + 1
    near = np.flatnonzero(rank < levels)
    marked = (near * 2 + deletes[near]).astype(np.int32)
    before, step = np.full(levels, -1, np.int32), max(1, BLOCK_CELLS // levels)
    sizes, entries = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start in range(0, len(publish), step):
        here = slice(*np.searchsorted(row[near], [start, start + step]))
        last = np.full((len(publish[start:start + step]), levels), -1, np.int32)
        last[row[near[here]] - start, rank[near[here]]] = marked[here]
        last[0] = np.maximum(last[0], before)
        np.maximum.accumulate(last, axis=0, out=last)
        before, last = last[-1].copy(), last[publish[start:start + step]]
        shown = last & 1 == 0  # -1, for no entry, is odd too
        shown &= np.cumsum(shown, axis=1, dtype=np.int32) <= depth
        sizes.append(np.count_nonzero(shown, axis=1))
        entries.append(last[shown] // 2)
    return np.concatenate(sizes), np.concatenate(entries)


def published_side(side: str, column: pa.ChunkedArray, seeded: bool, publish: np.ndarray, depth: int) -> pa.ListArray:
    """One side of the book after each published row; the entries of a seed, the first row, never delete."""
    lists = column.combine_chunks()
    levels, counts = lists.flatten(), pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    prices, quantities = levels.flatten()
    coded = prices.dictionary_encode(null_encoding="encode")
    deletes = pc.fill_null(pc.equal(quantities, DELETE_QUANTITY), False).to_numpy(zero_copy_only=False).copy()
    seeds = int(counts[0]) if seeded else 0
    deletes[:seeds] = False
    sizes, entries = published_entries(np.repeat(np.arange(len(counts)), counts), price_ranks(side, coded.dictionary)[coded.indices.to_numpy()],
                                       deletes, seeds, publish, depth)
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), levels.take(pa.array(entries)))


def fold_books(rows: pa.Table, depth: int = PUBLISHED_DEPTH) -> pa.Table:
    """Replays one chunk: its seed (position -1), then its diffs in order; gives the book after each published one."""
    rows = rows.sort_by("position")
    publish = rows["publish"].to_numpy()
    seeded = rows.num_rows > 0 and rows["position"][0].as_py() < 0
    bids, asks = (published_side(side, rows[name], seeded, publish, depth) for side, name in (("bid", "bids"), ("ask", "asks")))
    rows = rows.filter(rows["publish"])
    return pa.table({"symbol": rows["symbol"], "event_time": rows["event_time"], "last_update_id": rows["last_update_id"],
                     "bids": bids, "asks": asks, "arrival_seq": rows["arrival_seq"], "session_id": rows["session_id"]})


def replay_chunk(levels: pa.Table, order: pa.Table, depth: int = PUBLISHED_DEPTH) -> pa.Table:
    """Brings one chunk's level lists into the order of its sequenced diffs and replays them.

    ``levels`` are captured rows, copies included, and the chunk's seed, which has no arrival_seq. ``order`` has one
    row per diff to replay or publish; a stale diff publishes but changes nothing.
    """
    seed = pa.table({"position": pa.array([-1], pa.int32()), "applied": [True], "publish": [False]})
    order = pa.concat_tables([order, seed], promote_options="default")
    at = pc.index_in(order["arrival_seq"], value_set=levels["arrival_seq"].combine_chunks())
    changed = pc.if_else(order["applied"], at, None)
    rows = {name: levels[name].take(at) for name in ("symbol", "event_time")} | {name: levels[name].take(changed) for name in ("bids", "asks")}
    return fold_books(pa.table({**{name: order[name] for name in ("session_id", "arrival_seq", "position", "publish", "last_update_id")}, **rows}), depth)


def chunk_seeds(diffs: DataFrame, order: DataFrame, starts: DataFrame, snapshots: DataFrame, fold_diffs: int) -> DataFrame:
    """The book at the start of every chunk of diffs: session_id, chunk, bids, asks.

    A session's first chunk starts as its snapshot. For later ones, the entries of a chunk are first reduced
    to the last one per level; a level is then listed for every chunk up to the next one that changes it.
    """
    first = snapshots.select("session_id", F.lit(0).cast("long").alias("chunk"), "bids", "asks")
    long = starts.select("session_id", F.array_max("starts.chunk").alias("last_chunk"))
    earlier = (diffs.join(long, "session_id").select("session_id", "arrival_seq", "bids", "asks").dropDuplicates(["session_id", "arrival_seq"])
               .join(order.join(long, "session_id").where("chunk < last_chunk"), ["session_id", "arrival_seq"]))
    entries = level_entries(earlier, snapshots.join(long, "session_id", "left_semi"))
    chunk = F.floor(F.col("position") / F.lit(fold_diffs)).cast("long")
    level = ["session_id", "side", "price"]
    changes = (entries.groupBy(*level, F.greatest(chunk, F.lit(0)).alias("since"))
               .agg(F.max_by(F.struct("quantity", "is_delete"), F.struct("position", "idx")).alias("l")).select(*level, "since", "l.*"))
    until = F.lead("since").over(Window.partitionBy(*level).orderBy("since"))
    alive = (changes.withColumn("until", until).where("NOT is_delete").join(long, "session_id")
             .select("session_id", F.explode(F.sequence(F.col("since") + 1, F.coalesce("until", "last_chunk"))).alias("chunk"), "side", "price", "quantity"))
    side = lambda name: F.collect_list(F.when(F.col("side") == name, F.struct("price", "quantity")))
    return first.unionByName(alive.groupBy("session_id", "chunk").agg(side("bid").alias("bids"), side("ask").alias("asks")))


def best_levels(books: pa.Table) -> pa.Table:
    """Books with the best level of each side only."""
    best = lambda side: pc.list_slice(books[side], 0, 1)
    return pa.table({name: best(name) if name in ("bids", "asks") else books[name] for name in books.column_names})


def book_events_of(seq: DataFrame, snapshots: DataFrame, depth: int = PUBLISHED_DEPTH,
                   fold_diffs: int = FOLD_DIFFS, diffs: DataFrame | None = None,
                   view: Callable[[pa.Table], pa.Table] | None = None, schema: T.StructType = BOOK_EVENTS_SCHEMA) -> DataFrame:
    """Top-``depth`` book after every live applied or stale diff, with its session_id.

    Diffs are sequenced on their ids alone, and that narrow result is written once below the checkpoint folder. The
    level lists go straight from ``diffs``, the captured rows behind ``seq``, to the replay: they are shuffled once.

    Handing whole books back to Spark costs more than replaying them. A caller that needs less, or another form,
    gives the ``view`` to take of each chunk's books where they are made, and the view's schema.
    """
    diffs = seq if diffs is None else diffs
    folder = run_folder(seq.sparkSession, "sequenced_diffs")
    applied, live = F.col("status") == sq.APPLIED, ~F.col("warmup") & F.col("status").isin(sq.APPLIED, sq.STALE)
    order = materialize(seq.where(applied | live).select(
        "session_id", "arrival_seq", "position", F.floor(F.col("position") / F.lit(fold_diffs)).cast("long").alias("chunk"), "status",
        applied.alias("applied"), live.alias("publish"), F.col("last_after").alias("last_update_id")), folder + "/order")
    # Where the later chunks of long sessions start: one entry per ``fold_diffs`` diffs at most.
    starts = materialize(order.where("chunk > 0").groupBy("session_id", "chunk").agg(F.min("arrival_seq").alias("start"))
                         .groupBy("session_id").agg(F.collect_list(F.struct("start", "chunk")).alias("starts")), folder + "/starts")
    begun = F.filter("starts", lambda s: s["start"] <= F.col("arrival_seq"))
    levels = (diffs.join(starts, "session_id", "left")
              .select("session_id", F.coalesce(F.array_max(begun)["chunk"], F.lit(0)).cast("long").alias("chunk"), "arrival_seq", "symbol", "event_time", "bids", "asks")
              .unionByName(chunk_seeds(diffs, order, starts, snapshots, fold_diffs), allowMissingColumns=True))
    return (levels.groupBy("session_id", "chunk").cogroup(order.drop("status").groupBy("session_id", "chunk"))
            .applyInArrow(lambda rows, order: replay_chunk(rows, order, depth) if view is None else view(replay_chunk(rows, order, depth)), schema=schema))


def published_books(diffs: DataFrame, snapshots: DataFrame, depth: int = PUBLISHED_DEPTH, warmup: int = sq.WARMUP_DIFFS,
                    fold_diffs: int = FOLD_DIFFS, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                    view: Callable[[pa.Table], pa.Table] | None = None, schema: T.StructType = BOOK_EVENTS_SCHEMA) -> DataFrame:
    """The books of ``book_events`` with their session_id, or a ``view`` of them."""
    return book_events_of(sq.sequenced(diffs, snapshots, warmup, rows_per_chunk), snapshots, depth, fold_diffs, diffs, view, schema)


def book_events(diffs: DataFrame, snapshots: DataFrame, depth: int = PUBLISHED_DEPTH,
                warmup: int = sq.WARMUP_DIFFS, fold_diffs: int = FOLD_DIFFS,
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """One top-``depth`` book per live diff that is applied or stale.

    Warm-up diffs change the book but are never published; a stale diff
    republishes the unchanged book with its own event time; nothing follows
    a session's first gap.
    """
    return published_books(diffs, snapshots, depth, warmup, fold_diffs, rows_per_chunk).drop("session_id")


def best_quotes(books: DataFrame) -> DataFrame:
    """Best bid and ask texts after every published book, with three levels per side."""
    return books.select(
        "arrival_seq", "symbol", "event_time", "last_update_id",
        F.get(F.col("bids"), 0)["price"].alias("best_bid"),
        F.get(F.col("asks"), 0)["price"].alias("best_ask"),
        F.slice("bids", 1, 3).alias("top3_bids"), F.slice("asks", 1, 3).alias("top3_asks"))


def crossed_books(books_with_session: DataFrame) -> DataFrame:
    """Published books whose valid best bid is at or above their valid best ask."""
    bid = to_double(F.get(F.col("bids"), 0)["price"])
    ask = to_double(F.get(F.col("asks"), 0)["price"])
    return (books_with_session.select("arrival_seq", "symbol", "session_id", "event_time",
                                      bid.alias("best_bid"), ask.alias("best_ask"))
            .where(F.col("best_bid").isNotNull() & F.col("best_ask").isNotNull() & ~F.isnan("best_bid") & ~F.isnan("best_ask")
                   & (F.col("best_bid") >= F.col("best_ask"))))


def book_as_of(books: DataFrame, at: int) -> DataFrame:
    """Each symbol's latest published book at epoch ms ``at`` (ties to the later arrival)."""
    rank = F.struct("event_time", "arrival_seq")
    payload = F.struct("event_time", "last_update_id", "arrival_seq", "bids", "asks")
    return (books.where(F.col("event_time") <= at)
            .groupBy("symbol").agg(F.max_by(payload, rank).alias("b"))
            .select("symbol", "b.*"))
