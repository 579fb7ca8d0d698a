"""Queries without reference SQL, checked against brute-force versions on the captured tables
and on small made-up rows."""

from __future__ import annotations

import bisect
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from bookdepth import jobs
from bookdepth.operators import book as bk
from bookdepth.operators import history as hi
from bookdepth.operators import imbalance as im
from bookdepth.operators import sequencing as sq
from bookdepth.operators import serving as sv
from bookdepth.schemas import FEED_MESSAGES, LATEST_DUMP, LOOKUP_REQUESTS
from bookdepth.sources import feed
from bookdepth.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


def test_sample_latest_equals_brute_force(spark, root):
    history = hi.parse_lines(read_table(spark, root, "history_lines"))
    viewers = read_table(spark, root, "viewer_sessions")
    sampled = sv.sample_latest(viewers, history).select("client_id", F.unix_micros("tick").alias("t"), "window_end")
    got = {(r["client_id"], r["t"]): r["window_end"] for r in sampled.collect()}
    series = {}
    for r in hi.series(history).collect():
        series.setdefault(r["symbol"], []).append(r["window_end"])
    for ends in series.values():
        ends.sort()
    until = int(datetime(2026, 10, 5, 11, tzinfo=timezone.utc).timestamp()) * 1_000_000
    want = {}
    spans = viewers.select("client_id", "symbol_text", F.unix_micros("connected_at").alias("c"),
                           F.unix_micros("disconnected_at").alias("d")).collect()
    for v in spans:
        ends = series.get(v["symbol_text"].upper())
        if not ends:
            continue
        end = min(v["d"] if v["d"] is not None else until, until)
        tick = v["c"]
        while tick < end:
            i = bisect.bisect_right(ends, tick // 1000)
            if i:
                want[(v["client_id"], tick)] = ends[i - 1]
            tick += 1_000_000
    assert got == want


def test_lookups_upper_case_by_unicode_rules(spark):
    # Made-up store and requests for the test.
    dump = spark.createDataFrame([
        ("imbalance:detail:STRASSE", "imbalance", "0.5"), ("imbalance:detail:STRASSE", "window_end", "9"),
        ("imbalance:detail:ITEST", "imbalance", "NaN"), ("imbalance:detail:ITEST", "weighted_bids", "x"),
        ("imbalance:detail:ＡＢ", "imbalance", "1"), ("imbalance:detail:lower", "imbalance", "1"),
        ("imbalance:PLAIN", None, "1"),
    ], LATEST_DUMP)
    ts = datetime(2026, 10, 5, 8, tzinfo=timezone.utc)
    reqs = spark.createDataFrame([(1, ts, "straße"), (2, ts, "ıtest"), (3, ts, "ａｂ"), (4, ts, "lower"),
                                  (5, ts, "plain"), (6, ts, " STRASSE")], LOOKUP_REQUESTS)
    got = {r["request_id"]: r for r in sv.lookup_latest(reqs, dump).collect()}
    assert (got[1]["symbol"], got[1]["imbalance"], got[1]["window_end"], got[1]["weighted_bids"]) == \
        ("STRASSE", 0.5, 9, 0.0)
    assert got[2]["symbol"] == "ITEST" and got[2]["imbalance"] != got[2]["imbalance"]
    assert got[2]["weighted_bids"] is None
    assert got[3]["symbol"] == "ＡＢ"
    assert got[4]["error"] == "No data for lower" and got[5]["error"] == "No data for plain"
    assert got[6]["error"] == "No data for  STRASSE"


def test_raw_diff_messages(spark):
    # Made-up raw messages for the test, including deliberately broken payloads.
    ts = datetime(2026, 10, 5, 8, tzinfo=timezone.utc)
    ok = '{"e":"diff","E":5,"s":"XY","U":1,"u":2,"b":[["1.0","2"]],"a":[]}'
    rows = [(1, ts, 7, "depth:xy", "  " + ok + "\r\n"), (2, ts, 7, "depth:xy", ok.replace('"E":5', '"E":"5"')),
            (3, ts, 7, "depth:xy", ok[:-5]), (4, ts, 7, "depth:xy", ok.replace(',"u":2', "")),
            (5, ts, 7, "depth:xy", None), (6, ts, 7, "depth:xy", ""), (7, ts, 7, "depth:xy", "ping"),
            (8, ts, 7, "snapshot:XY", '{"lastUpdateId":3,"bids":[["1","1"],["1","0"]],"asks":[]}'),
            (9, ts, 7, "snapshot:XY", '{"error":"rate_limited","retry_after_ms":2}')]
    msgs = spark.createDataFrame(rows, FEED_MESSAGES)
    diffs = feed.read_diffs(msgs).collect()
    assert [(d["arrival_seq"], d["event_time"], d["first_update_id"], d["final_update_id"]) for d in diffs] == \
        [(1, 5, 1, 2)]
    assert [(lv["price"], lv["quantity"]) for lv in diffs[0]["bids"]] == [("1.0", "2")]
    snaps = feed.read_snapshots(msgs).collect()
    assert [(s["symbol"], s["last_update_id"], len(s["bids"])) for s in snaps] == [("XY", 3, 2)]


def test_level_lifetimes_equal_sequential_replay(spark, root):
    diffs, snaps = read_table(spark, root, "depth_diffs"), read_table(spark, root, "depth_snapshots")
    seq = sq.sequenced(diffs, snaps).where("has_snapshot").collect()
    seeds = {}
    for r in bk.seed_levels(snaps).collect():
        seeds.setdefault(r["session_id"], []).append((r["side"], r["price"]))
    lives, alive = [], {}
    for sid, levels in seeds.items():
        for side, price in levels:
            alive[(sid, side, price)] = [sid, side, price, -1, None, 1]
    for r in sorted(seq, key=lambda r: (r["session_id"], r["position"])):
        if r["status"] != "applied":
            continue
        for side, entries in (("bid", r["bids"]), ("ask", r["asks"])):
            for lv in entries:
                k = (r["session_id"], side, lv["price"])
                if lv["quantity"] == "0.00000000":
                    if k in alive:
                        life = alive.pop(k)
                        life[4] = r["arrival_seq"]
                        lives.append(tuple(life))
                elif k in alive:
                    alive[k][5] += 1
                else:
                    alive[k] = [r["session_id"], side, lv["price"], r["arrival_seq"], None, 1]
    lives += [tuple(v) for v in alive.values()]

    def key(life):
        return tuple(-2 if x is None else x for x in life)

    got = sorted((tuple(r) for r in bk.level_lifetimes(diffs, snaps).collect()), key=key)
    assert got == sorted(lives, key=key)


def test_viewer_load_totals_match_spans(spark, root):
    viewers = read_table(spark, root, "viewer_sessions")
    load = sv.viewer_load(viewers).collect()
    until = int(datetime(2026, 10, 5, 11, tzinfo=timezone.utc).timestamp()) * 1_000_000
    spans = viewers.select(F.unix_micros("connected_at").alias("c"), F.unix_micros("disconnected_at").alias("d"))
    total = sum(max(0, min(v["d"] if v["d"] is not None else until, until) - v["c"]) / 1e6
                for v in spans.collect())
    assert sum(r["client_seconds"] for r in load) == pytest.approx(total)


def test_flagship_plan_is_one_shuffle_without_python(spark, root):
    plan = im.windowed_imbalance(read_table(spark, root, "book_log"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan
    assert plan.count("Exchange") == 1


def test_history_range_filters_the_scan(spark, root):
    df = jobs.read_history(spark, root, "2026-10-05--09", "2026-10-05--09")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "dt_hour" in plan and ">=" in plan or "GreaterThanOrEqual" in plan
    assert {r["dt_hour"] for r in df.select("dt_hour").distinct().collect()} <= {"2026-10-05--09"}
    assert spark.sql("SELECT count(*) FROM imbalance_history").first()[0] == df.count()
