"""Odd but possible values: very large ids and numbers, line breaks behind numbers, far-off times."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from bookdepth.functions.numbers import history_double, is_number
from bookdepth.functions.rounding import fixed_exact
from bookdepth.functions.text import utc_hour
from bookdepth.operators.book import best_levels, book_events_of, crossed_books, fold_books, published_books, replay_chunk
from bookdepth.operators import sequencing as sq
from bookdepth.plans import log
from bookdepth.schemas import TABLES
from bookdepth.sources import feed
from bookdepth.sources.wire import _varint_hex


def test_numbers_end_at_the_end_of_the_text(spark):
    texts = ["1.5", "1.5 ", "1.5\u0085", "1.5 \n", "1,5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_number(F.col("t"))).collect()
    assert [r[0] for r in rows] == [True, False, False, True, False]
    assert spark.createDataFrame([("1.9\r",)], "t string").select(history_double(F.col("t"))).first()[0] is None


def test_ten_byte_varints_end(spark):
    got = spark.createDataFrame([(-1,), (300,)], "z long").select(_varint_hex(F.col("z"))).collect()
    assert [r[0] for r in got] == ["FF" * 9 + "01", "AC02"]


def test_large_values_are_rounded_exactly(spark):
    xs = [5000000000000.1234, 1e15, 2.675, 0.99996, -3.5]
    got = spark.createDataFrame([(x,) for x in xs], "x double").select(fixed_exact(F.col("x"), 4)).collect()
    assert [r[0] for r in got] == ["5000000000000.1230", "1000000000000000.0000", "2.6750", "1.0000", "-3.5000"]


def test_far_off_times_have_no_hour(spark):
    got = spark.createDataFrame([(9 * 10**18,), (0,)], "t long").select(utc_hour(F.col("t"))).collect()
    assert [r[0] for r in got] == [None, "1970-01-01--00"]


def test_large_odd_ids_survive_the_book_rebuild(spark):
    # A made-up session: ids and capture numbers are odd and above 2**53.
    base = 2**53 + 1
    level = [("1.0", "2.0")]
    diffs = spark.createDataFrame([(base + 2 * k, "X", 1, 1000 + k, base + k, base + k, level, level) for k in range(14)],
                                  "arrival_seq long, symbol string, session_id long, event_time long, first_update_id long, "
                                  "final_update_id long, bids array<struct<price:string,quantity:string>>, "
                                  "asks array<struct<price:string,quantity:string>>")
    snapshots = spark.createDataFrame([(1, "X", None, base - 1, level, level)], TABLES["depth_snapshots"])
    got = book_events_of(sq.sequenced(diffs, snapshots), snapshots).select("arrival_seq", "last_update_id").collect()
    assert sorted(map(tuple, got)) == [(base + 2 * k, base + k) for k in range(10, 14)]


def test_diff_payloads_need_the_right_json_types(spark):
    # Payloads made up for the test.
    good = '{"e":"diff","E":1,"s":"X","U":1,"u":2,"b":[["1.0","2"]],"a":[]}'
    payloads = [good, good.replace('["1.0","2"]', '[1.0,2]'), good.replace('"2"]', '{"q":1}]'), good.replace('"X"', '5'),
                good + "{}", good + ",{}", good[:-3], "", None, " " + good + "\r\n"]
    rows = [(i, i, "depth:x", p) for i, p in enumerate(payloads)]
    found = feed.read_diffs(spark.createDataFrame(rows, "msg_id long, session_id long, stream string, payload string"))
    assert sorted(r.arrival_seq for r in found.collect()) == [0, 9]


def test_a_chunk_is_replayed_from_whole_diffs():
    # A made-up chunk: a seed, a change of both sides, a delete with a new best bid, and a diff without changes.
    level = pa.list_(pa.struct([("price", pa.string()), ("quantity", pa.string())]))
    side = lambda *levels: [{"price": p, "quantity": q} for p, q in levels]
    bids = [side(("9", "0.00000000"), ("10", "1")), side(("9", "2")), side(("10", "0.00000000"), ("x", "5"), ("9.5", "3")), None]
    asks = [side(("12", "1"), ("11", "1"), ("11", "4")), side(("12", "0.00000000")), [], None]
    n = [-1, 0, 1, 2]
    rows = pa.table({"position": n, "publish": [False, False, True, True], "symbol": ["X"] * 4, "event_time": n, "last_update_id": n,
                     "arrival_seq": n, "session_id": n, "bids": pa.array(bids, level), "asks": pa.array(asks, level)})
    got = fold_books(rows.take([3, 1, 0, 2]), depth=3)
    assert got["arrival_seq"].to_pylist() == [1, 2]
    assert got["bids"].to_pylist() == [side(("9.5", "3"), ("9", "2"), ("x", "5"))] * 2
    assert got["asks"].to_pylist() == [side(("11", "4"))] * 2


def test_a_replay_takes_captured_rows_in_any_order_and_copies_once():
    # A made-up chunk: diff 7 came twice, diff 8 is stale, and diff 9 was not sequenced.
    level = pa.list_(pa.struct([("price", pa.string()), ("quantity", pa.string())]))
    side = lambda *levels: [{"price": p, "quantity": q} for p, q in levels]
    bids = [side(("3", "3")), side(("2", "2")), side(("1", "1")), side(("2", "2")), side(("4", "4"))]
    levels = pa.table({"arrival_seq": [8, 7, None, 7, 9], "symbol": ["X"] * 5, "event_time": [80, 70, None, 70, 90],
                       "bids": pa.array(bids, level), "asks": pa.array([[]] * 5, level)})
    order = pa.table({"session_id": [1, 1], "arrival_seq": [7, 8], "position": pa.array([0, 1], pa.int32()), "applied": [True, False],
                      "publish": [True, True], "last_update_id": [5, 5]})
    got = replay_chunk(levels, order)
    assert got["event_time"].to_pylist() == [70, 80]
    assert got["bids"].to_pylist() == [side(("2", "2"), ("1", "1"))] * 2


def replayed_feed(spark):
    """Made-up diffs and snapshot of one session; the last books are crossed."""
    snapshot = [(1, "AÄ", datetime(2026, 1, 1), 0, [("10.0", "1.0"), ("9.0", "2.0")], [("11.0", "1.0"), ("12.0", "3.0")])]
    diffs = [(n, "AÄ", 1, 1000 + n, n, n, [("11.5", "4.0")] if n > 13 else [], [("11.0", f"{n}.0")]) for n in range(1, 16)]
    return spark.createDataFrame(diffs, TABLES["depth_diffs"]), spark.createDataFrame(snapshot, TABLES["depth_snapshots"])


def test_crossed_books_need_only_the_best_levels_of_the_replay(spark):
    tables = replayed_feed(spark)
    best = published_books(*tables, view=best_levels)
    assert {(len(r.bids), len(r.asks)) for r in best.collect()} == {(1, 1)}
    found = sorted(crossed_books(best).collect())
    assert [(r.arrival_seq, r.best_bid, r.best_ask) for r in found] == [(14, 11.5, 11.0), (15, 11.5, 11.0)]
    assert found == sorted(crossed_books(published_books(*tables)).collect())


def test_books_are_framed_where_they_are_replayed(spark):
    tables = replayed_feed(spark)
    frames = sorted(log.published(*tables).collect())
    assert len(frames) == 5 and frames == sorted(log.framed(published_books(*tables), carry=("session_id",)).collect())
