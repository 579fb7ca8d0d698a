"""Order costs, trades, outages and log health against plain loops, on captured and on made-up rows."""

from __future__ import annotations

import math
from statistics import median

import pytest
from bookdepth.operators import book as bk
from bookdepth.operators import monitoring as mo
from bookdepth.operators import quality as qa
from bookdepth.operators import sequencing as sq
from bookdepth.operators import trading as tr
from bookdepth.schemas import BOOK_LOG
from bookdepth.sources import wire
from bookdepth.sources.tables import read_table


@pytest.fixture()
def small(data_root):
    return f"{data_root}/sf0.001"


def test_orders_filled_level_by_level(spark):
    # Books made up for the test: thin, empty and non-finite levels.
    books = [(1, 0, "A", 0, 1, [("9", "100")], [("10", "2"), ("NaN", "5"), ("20", "1"), ("40", "9")]),
             (2, 0, "B", 0, 1, [], [("10", "1")]), (3, 0, "C", 0, 1, [("10", "Infinity"), ("0", "3")], [("12", "0.5"), ("12", "100")])]
    got = {(r.symbol, r.side): r for r in tr.execution_cost(spark.createDataFrame(books, BOOK_LOG), 60).collect()}
    a = got["A", "buy"]  # 2 at 10, 1 at 20 and half of one at 40
    assert (a.filled, a.complete) == (60, True) and a.avg_price == pytest.approx(60 / 3.5) and a.cost == pytest.approx((60 / 3.5 - 9.5) / 9.5)
    assert got["A", "sell"].avg_price == pytest.approx(9) and got["A", "sell"].cost == pytest.approx(.5 / 9.5)
    assert (got["B", "buy"].filled, got["B", "buy"].complete, got["B", "buy"].avg_price, got["B", "buy"].cost) == (10, False, 10, None)
    assert (got["B", "sell"].filled, got["B", "sell"].avg_price, got["C", "sell"].filled) == (0, None, 0)
    assert got["C", "buy"].filled == 60 and got["C", "buy"].avg_price == pytest.approx(12)


def test_outages_equal_a_scan(spark, small):
    diffs, snapshots = read_table(spark, small, "depth_diffs"), read_table(spark, small, "depth_snapshots")
    times, received, gaps, want = {}, {}, {}, set()
    for symbol, at in bk.book_events(diffs, snapshots).select("symbol", "event_time").collect():
        times.setdefault(symbol, set()).add(at)
    for symbol, at, _ in diffs.select("symbol", "event_time", "arrival_seq").distinct().collect():
        received.setdefault(symbol, []).append(at)
    for r in sq.sequence_gaps(diffs, snapshots).collect():
        gaps.setdefault(r.symbol, []).append(r.event_time)
    for symbol, found in times.items():
        found = sorted(found)
        want |= {(symbol, a, b, *(sum(a < x < b for x in rows.get(symbol, [])) for rows in (received, gaps))) for a, b in zip(found, found[1:]) if b - a > 1000}
    assert {tuple(r) for r in mo.feed_outages(diffs, snapshots, 1000).collect()} == want and want


def test_log_health_equals_a_scan(spark, small):
    frames = read_table(spark, small, "book_frames")
    bad = {r.log_offset for r in qa.frame_dead_letters(frames).collect()}
    books = {r.log_offset: r for r in wire.decode_books(frames).collect()}
    groups = {}
    for r in frames.selectExpr("*", "unix_millis(log_time) AS ms").collect():
        groups.setdefault((r.log_partition, r.ms // 60_000), []).append(r)
    got = {(r.log_partition, r.ms // 60_000): r for r in mo.log_health(frames).selectExpr("*", "unix_millis(minute) AS ms").collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        good = [(books[r.log_offset].symbol, r.ms - books[r.log_offset].event_time) for r in rows if r.log_offset in books]
        names, delays = [s for s, _ in good], [d for _, d in good]
        want = (len(rows), sum(len(r.value) for r in rows), sum(r.log_offset in bad for r in rows), len(set(names)),
                max(map(names.count, names)) / len(names) if good else None, median(delays) if good else None, max(delays, default=None))
        assert tuple(got[key])[2:9] == want


def test_feed_outages_rebuild_the_books_once(spark, small):
    found = mo.feed_outages(read_table(spark, small, "depth_diffs"), read_table(spark, small, "depth_snapshots"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroups" not in plan  # the result reads the stored times of the books
