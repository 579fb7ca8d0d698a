"""Archived books, calibrated weights, delays, similar moments and the versions of the latest values, against plain loops."""

from __future__ import annotations

import math
from statistics import median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from bookdepth.operators import archive as ar
from bookdepth.operators import book as bk
from bookdepth.operators import history as hi
from bookdepth.operators import imbalance as im
from bookdepth.operators import patterns as pt
from bookdepth.operators import sequencing as sq
from bookdepth.operators import tuning as tu
from bookdepth.schemas import BOOK_LOG
from bookdepth.sources import wire
from bookdepth.sources.tables import read_table


@pytest.fixture()
def small(data_root):
    return f"{data_root}/sf0.001"


def test_archive_deals_level_changes_to_more_tasks_the_more_there_are(spark, small, monkeypatch):
    diffs, snapshots = read_table(spark, small, "depth_diffs"), read_table(spark, small, "depth_snapshots")
    dealt, repartition = [], type(diffs).repartition
    monkeypatch.setattr(type(diffs), "repartition", lambda self, n, *keys: dealt.append((n, keys)) or repartition(self, n, *keys))
    monkeypatch.setattr(ar, "ENTRIES_PER_TASK", 1000)
    rows = [{tuple(map(str, r)) for r in ar.book_archive(diffs, s, 2000).collect()} for s in (snapshots, snapshots.union(snapshots))]
    few, many = (n for n, keys in dealt if "price" in keys)
    assert 1 < few < many and rows[0] == rows[1] != set()


def test_archived_books_equal_a_loop_and_can_be_resumed_from(spark, small):
    diffs, snapshots = read_table(spark, small, "depth_diffs"), read_table(spark, small, "depth_snapshots")
    interval = 2000
    archive = ar.book_archive(diffs, snapshots, interval, rows_per_chunk=50).persist()
    got = {(r.session_id, r.archive_time): r for r in archive.collect()}
    status = {r.arrival_seq: r for r in sq.classify_diffs(diffs, snapshots).collect()}
    sessions, want = {}, {}
    for r in diffs.dropDuplicates(["arrival_seq"]).orderBy("arrival_seq").collect():
        sessions.setdefault(r.session_id, []).append(r)
    for snapshot in snapshots.dropDuplicates(["session_id"]).collect():
        book = {(side, x.price): x.quantity for side in ("bids", "asks") for x in snapshot[side]}
        newest = None
        for r in sessions.get(snapshot.session_id, []):
            if status[r.arrival_seq].status not in (sq.APPLIED, sq.STALE):
                continue
            if newest is not None and r.event_time // interval > newest:
                want[snapshot.session_id, r.event_time // interval * interval] = (status[r.arrival_seq].last_before, r.arrival_seq, dict(book))
            newest = max(r.event_time // interval, newest if newest is not None else r.event_time // interval)
            if status[r.arrival_seq].status == sq.APPLIED:
                for side in ("bids", "asks"):
                    for x in r[side]:
                        if x.quantity == "0.00000000":
                            book.pop((side, x.price), None)
                        else:
                            book[side, x.price] = x.quantity
    assert {k: (r.last_update_id, r.next_seq, {(s, x.price): x.quantity for s in ("bids", "asks") for x in r[s]}) for k, r in got.items()} == want and want

    books = lambda d, s, **more: {r.arrival_seq: (r.last_update_id, r.bids, r.asks) for r in bk.book_events(d, s, **more).collect()}
    rest, starts = ar.resume_from_archive(diffs, archive)
    resumed, whole = books(rest, starts, warmup=0), books(diffs, snapshots, warmup=0)
    assert resumed and all(whole[seq] == found for seq, found in resumed.items())
    # The order of levels is that of published books.
    before = {r.arrival_seq: r for r in bk.book_events(diffs, snapshots, depth=10_000, warmup=0).collect()}
    for (session, _), r in got.items():
        earlier = [x.arrival_seq for x in sessions[session] if x.arrival_seq < r.next_seq and x.arrival_seq in before]
        assert (r.bids, r.asks) == (before[max(earlier)].bids, before[max(earlier)].asks)


def test_weights_are_found_again(spark):
    # Books made up for the test: the next second's move is the sign of a known weighting.
    rng, rows, at, mid = np.random.default_rng(1), [], 0, 1000.0
    for second in range(400):
        b, a = rng.integers(1, 50, 10).astype(float), rng.integers(1, 50, 10).astype(float)
        rows.append((second, 0, "A", second * 1000, second, [(str(mid - 1), str(q)) for q in b], [(str(mid + 1), str(q)) for q in a]))
        mid += float(np.sign((b - a)[0] + .5 * (b - a)[3]))
    x = np.array([[(float(b[1]) - float(a[1])) for b, a in zip(r[5], r[6])] for r in rows])
    x /= np.array([[sum(float(q) for _, q in r[5] + r[6])] for r in rows])
    mids = np.array([float(r[5][0][0]) + 1 for r in rows])
    want = np.linalg.lstsq(x[:-1], np.sign(np.diff(mids)), rcond=None)[0]
    got = tu.calibrate_weights(spark.createDataFrame(rows, BOOK_LOG)).orderBy("level").collect()
    assert [r.weight for r in got] == pytest.approx(want.tolist()) and {r.examples for r in got} == {399}
    assert got[0].weight > got[3].weight > max(abs(got[i].weight) for i in (1, 2, 4, 5, 6, 7, 8, 9))
    few = tu.calibrate_weights(spark.createDataFrame(rows[:5], BOOK_LOG)).collect()
    assert [(r.weight, r.examples) for r in few] == [(None, 4)] * 10
    assert {(r.weight, r.examples) for r in tu.calibrate_weights(spark.createDataFrame([], BOOK_LOG)).collect()} == {(None, 0)}


def test_delays_equal_a_loop(spark, data_root):
    frames = read_table(spark, f"{data_root}/sf0.01", "book_frames")
    valid = wire.decode_books(frames).join(frames.select("log_offset", F.expr("floor(unix_micros(log_time) / 1000)").alias("ms")), "log_offset")
    rows = im.valid_books(valid).orderBy("log_offset").collect()
    got = {r.delay_ms: tuple(r)[1:] for r in tu.lateness_tradeoff(frames).collect()}
    assert sorted(got) == [0, 500, 1000, 2000, 5000, 10000]
    for delay, found in got.items():
        top, late, windows, reached = None, 0, {}, []
        for r in rows:
            end = r.event_time // 1000 * 1000 + 1000
            is_late = top is not None and end <= top - delay
            late += is_late
            windows.setdefault((r.symbol, end), []).append((r.last_update_id, -r.log_offset, is_late))
            top = r.event_time if top is None else max(top, r.event_time)
            reached.append((top, r.ms))
        waits = []
        for (_, end), events in windows.items():
            if not all(e[2] for e in events):
                waits += [ms - end for top, ms in reached if top >= end + delay][:1]
        want = (late, sum(max(e)[2] for e in windows.values()), sum(all(x[2] for x in e) for e in windows.values()), median(waits) if waits else None)
        assert found == want


def test_similar_moments_equal_a_search(spark):
    # A made-up history: few distinct values, so that many stretches tie; a hole and a value that is no number.
    rng = np.random.default_rng(2)
    values = {(s, t * 1000): float(rng.integers(0, 3)) / 4 for s in "AB" for t in range(90) if t not in (30, 31)}
    values["A", 50_000] = math.nan
    lines = [("2026-10-05-10", "f", n, f"{s},{t},{t + 1000},{x},1.0,1.0") for n, ((s, t), x) in enumerate(values.items())]
    lines.append(("2026-10-05-09", "f", 0, "A,5000,6000,0.9,1.0,1.0"))  # written earlier, so without effect
    history = hi.parse_lines(spark.createDataFrame(lines, "dt_hour string, file_name string, line_no long, line string"))
    want = set()
    for symbol in "AB":
        own = {t: x for (s, t), x in values.items() if s == symbol and not math.isnan(x)}
        runs = {t: [own[t + 1000 * i] for i in range(4)] for t in own if all(t + 1000 * i in own for i in range(4))}
        target, chosen = max(runs), [max(runs)]
        for rank in range(1, 6):
            free = [(math.sqrt(sum((a - b) ** 2 for a, b in zip(v, runs[target])) / 4), t) for t, v in runs.items() if all(abs(t - c) >= 4000 for c in chosen)]
            distance, t = min(free)
            chosen.append(t)
            want.add((symbol, rank, t, target, distance, own.get(t + 4000)))
    assert {tuple(r) for r in pt.similar_moments(history, 4, 5).collect()} == want


def test_frames_are_decoded_a_few_at_a_time():
    n = 2 * wire.SLICE + 1
    batch = pa.RecordBatch.from_pydict({"log_offset": list(range(n)), "value": [b"\0"] * n})
    parts = list(wire.decoded_batches(iter([batch]), ["log_offset"]))
    assert [p.num_rows for p in parts] == [wire.SLICE, wire.SLICE, 1]
    assert [x for p in parts for x in p.column("log_offset").to_pylist()] == list(range(n))
