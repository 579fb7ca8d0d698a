"""Laws and error bounds of the queries whose output SQL cannot state exactly."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from bookdepth import jobs
from bookdepth.operators import history as hi
from bookdepth.operators import serving as sv
from bookdepth.plans import log
from bookdepth.sources import wire
from bookdepth.sources.tables import read_table
from bookdepth.streaming import lookups, quarantine


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def test_dead_letters_plus_accepted_are_all_records(spark, root):
    dead = jobs.dead_letters(spark, root)
    frames = read_table(spark, root, "book_frames")
    rejected = dead.where("source = 'frames'").count()
    accepted = jobs.drop_malformed(spark, root).count()
    decoded_ok = wire.decode_books(frames)
    accepted_frames = decoded_ok.count() - dead.where("source = 'frames' AND reason = 'bad_number'").count()
    assert rejected + accepted_frames == frames.count()
    log_total = read_table(spark, root, "book_log").select("log_offset").distinct().count()
    assert dead.where("source = 'log'").count() + accepted == log_total
    streamed = quarantine.dead_letter_stream(spark, root)
    assert sorted(map(tuple, streamed.collect())) == sorted(
        map(tuple, dead.where("source = 'frames'").select("log_offset", "reason", "symbol").collect()))


def test_key_values_round_trip_to_the_store(spark, root):
    latest = jobs.upsert_latest(spark, root)
    entries = sv.latest_key_values(latest).select("store_key", "field", "value")
    back = sv.store_entries(entries).select("symbol", *sv.FIELDS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, latest.collect()))


def test_lookup_stream_equals_brute_force_as_of(spark, root):
    history = hi.parse_lines(read_table(spark, root, "history_lines"))
    series = {}
    for r in hi.series(history).collect():
        series.setdefault(r["symbol"], []).append((r["window_end"], r["window_start"]))
    for values in series.values():
        values.sort()
    got = {r["request_id"]: r for r in lookups.lookup_stream(spark, root).collect()}
    reqs = read_table(spark, root, "lookup_requests").select(
        "request_id", "symbol_text", F.unix_micros("requested_at").alias("t")).collect()
    assert len(got) == len(reqs)
    for q in reqs:
        values = series.get(q["symbol_text"].upper(), [])
        i = bisect.bisect_right(values, (q["t"] // 1000, float("inf")))
        answer = got[q["request_id"]]
        if i:
            assert (answer["window_end"], answer["window_start"], answer["error"]) == (*values[i - 1], None)
        else:
            assert answer["error"] == "No data for " + q["symbol_text"] and answer["window_end"] is None


def test_approximate_quantiles_within_rank_error(spark, root):
    rows = (hi.parse_lines(read_table(spark, root, "history_lines"))
            .where("symbol IS NOT NULL AND window_start IS NOT NULL AND imbalance IS NOT NULL AND NOT isnan(imbalance)")
            .select(*hi.SIX).dropDuplicates(hi.SIX)
            .withColumn("hour", F.date_format(F.timestamp_millis("window_start"), "yyyy-MM-dd--HH")))
    groups = {}
    for r in rows.collect():
        groups.setdefault((r["symbol"], r["hour"]), []).append(r["imbalance"])
    for r in jobs.approx_imbalance_quantiles(spark, root).collect():
        values = sorted(groups[(r["symbol"], r["hour"])])
        n = len(values)
        assert r["windows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert bisect.bisect_left(values, v) <= q * n + 0.01 * n
            assert bisect.bisect_right(values, v) >= q * n - 0.01 * n


def test_approximate_distinct_prices_within_bound(spark, root):
    diffs = read_table(spark, root, "depth_diffs").dropDuplicates(["arrival_seq"])
    exact = {}
    for r in diffs.select("symbol", F.date_format(F.timestamp_millis("event_time"), "yyyy-MM-dd--HH").alias("h"),
                          F.concat(F.col("bids.price"), F.col("asks.price")).alias("p")).collect():
        exact.setdefault((r["symbol"], r["h"]), set()).update(r["p"])
    rows = jobs.approx_distinct_levels(spark, root).collect()
    ok = sum(abs(r["distinct_prices"] - len(exact[(r["symbol"], r["hour"])]))
             <= 0.05 * len(exact[(r["symbol"], r["hour"])]) + 1 for r in rows)
    assert ok >= 0.99 * len(rows)


def test_producer_frames_decode_to_the_rebuilt_books(spark, data_root):
    root = f"{data_root}/sf0.001"
    produced = log.producer_book_log(spark, root)
    books = {r["arrival_seq"]: r for r in jobs.book_events(spark, root).collect()}
    rows = produced.collect()
    assert len(rows) == len(books)
    for r in rows:
        decoded = wire.decode_frame(bytes(r["value"]))
        book = books[r["arrival_seq"]]
        assert bytes(r["key"]) == book["symbol"].encode()
        assert (decoded["symbol"], decoded["event_time"], decoded["last_update_id"]) == \
            (book["symbol"], book["event_time"], book["last_update_id"])
        assert decoded["bids"] == [lv.asDict() for lv in book["bids"]]
        assert decoded["asks"] == [lv.asDict() for lv in book["asks"]]


def test_direction_model_scores_held_out_windows(spark, data_root):
    root = f"{data_root}/sf0.01"
    scored = jobs.imbalance_direction_model(spark, root)
    rows = scored.collect()
    assert rows, "no held-out windows"
    accuracy = sum(r["correct"] for r in rows) / len(rows)
    labels = [r["label"] for r in rows]
    majority = max(labels.count(v) for v in set(labels)) / len(labels)
    assert 0.0 <= accuracy <= 1.0 and all(0.0 <= r["p_up"] <= 1.0 for r in rows)
    assert accuracy >= majority - 0.25
