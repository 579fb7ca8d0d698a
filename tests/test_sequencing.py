"""Sequencing and book rules: the hand-worked session, and the relational rebuild
against a plain sequential fold on generated sessions."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from bookdepth.operators import book as bk
from bookdepth.operators import sequencing as sq
from bookdepth.schemas import DEPTH_DIFFS, DEPTH_SNAPSHOTS

WARMUP0 = 0


def _feed(spark, snapshot, diffs, session=1, symbol="X"):
    """A made-up session for the test: one snapshot and diffs (U, u, bids, asks) in arrival order."""
    snaps = spark.createDataFrame(
        [(session, symbol, None, snapshot[0], snapshot[1], snapshot[2])], DEPTH_SNAPSHOTS)
    rows = [(seq, symbol, session, 1000 + seq, u0, u1, bids, asks) for seq, (u0, u1, bids, asks) in enumerate(diffs)]
    return spark.createDataFrame(rows, DEPTH_DIFFS), snaps


def test_hand_worked_session(spark):
    snapshot = (100, [("100.00", "1"), ("99.00", "2")], [("101.00", "3")])
    diffs = [
        (95, 100, [("100.00", "9")], []),
        (99, 102, [("100.00", "0.00000000"), ("98.00", "4")], []),
        (103, 103, [("50.00", "0.00000000")], [("101.00", "0")]),
        (104, 104, [("100.50", "5"), ("100.50", "6")], []),
        (106, 107, [("1.00", "1")], []),
        (105, 105, [("1.00", "1")], []),
    ]
    d, s = _feed(spark, snapshot, diffs)
    status = [r["status"] for r in sq.classify_diffs(d, s, warmup=WARMUP0).orderBy("arrival_seq").collect()]
    assert status == ["stale", "applied", "applied", "applied", "gap", "discarded"]
    gap = sq.sequence_gaps(d, s, warmup=WARMUP0).first()
    assert (gap["expected_id"], gap["got_id"]) == (105, 106)
    books = bk.book_events(d, s, warmup=WARMUP0).orderBy("arrival_seq").collect()
    assert [b["last_update_id"] for b in books] == [100, 102, 103, 104]
    as_pairs = [[(lv["price"], lv["quantity"]) for lv in b["bids"]] for b in books]
    assert as_pairs[0] == [("100.00", "1"), ("99.00", "2")]
    assert as_pairs[1] == [("99.00", "2"), ("98.00", "4")]
    assert as_pairs[3] == [("100.50", "6"), ("99.00", "2"), ("98.00", "4")]
    assert [(lv["price"], lv["quantity"]) for lv in books[2]["asks"]] == [("101.00", "0")]


def test_gap_during_warmup_publishes_nothing(spark):
    snapshot = (10, [("1.0", "1")], [("2.0", "1")])
    diffs = [(11, 11, [], []), (20, 21, [], [])] + [(22 + i, 22 + i, [], []) for i in range(12)]
    d, s = _feed(spark, snapshot, diffs)
    assert bk.book_events(d, s).count() == 0
    assert sq.align_warmup(d, s).first()["ready"] is False


def test_delete_lifts_level_21_into_the_top(spark):
    bids = [(f"{100 - i}.0", "1") for i in range(25)]
    d, s = _feed(spark, (5, bids, []), [(6, 6, [("100.0", "0.00000000")], [])])
    book = bk.book_events(d, s, warmup=WARMUP0).first()
    prices = [lv["price"] for lv in book["bids"]]
    assert len(prices) == 20 and prices[0] == "99.0" and prices[-1] == "80.0"


def sequential_fold(snapshot, diffs, warmup):
    """The rules read literally: one diff at a time against a dict book."""
    last, gap = snapshot[0], False
    book = {"bid": {}, "ask": {}}
    for price, qty in snapshot[1]:
        book["bid"][price] = qty
    for price, qty in snapshot[2]:
        book["ask"][price] = qty
    out = []
    for pos, (u0, u1, bids, asks) in enumerate(diffs):
        if gap:
            continue
        if u1 <= last:
            stale = True
        elif u0 > last + 1:
            gap = True
            continue
        else:
            stale = False
            last = u1
            for side, entries in (("bid", bids), ("ask", asks)):
                for price, qty in entries:
                    if qty == "0.00000000":
                        book[side].pop(price, None)
                    else:
                        book[side][price] = qty
        if pos >= warmup:
            top_b = sorted(book["bid"].items(), key=lambda kv: (-float(kv[0]), kv[0]))[:20]
            top_a = sorted(book["ask"].items(), key=lambda kv: (float(kv[0]), kv[0]))[:20]
            out.append((pos, last, top_b, top_a))
    return out


PRICES = [f"{p}.{c}" for p in range(95, 106) for c in ("0", "00")]


@st.composite
def sessions(draw):
    rnd = random.Random(draw(st.integers(0, 10 ** 6)))
    n = draw(st.integers(1, 40))
    last = 100
    diffs = []
    for _ in range(n):
        kind = rnd.random()
        if kind < 0.15:
            u0, u1 = last - rnd.randint(3, 8), last - rnd.randint(0, 2)
        elif kind < 0.2:
            u0, u1 = last + 3, last + 4
        else:
            u0 = last + 1 - rnd.randint(0, 2)
            u1 = last + rnd.randint(1, 3)
        last = max(last, u1)

        def entries():
            return [(rnd.choice(PRICES), rnd.choice(["1", "2", "0", "0.00000000", "0.00000000"]))
                    for _ in range(rnd.randint(0, 4))]
        diffs.append((u0, u1, entries(), entries()))
    snapshot = (100, [(p, "1") for p in rnd.sample(PRICES, 8)], [(p, "2") for p in rnd.sample(PRICES, 8)])
    return snapshot, diffs, draw(st.integers(0, 3)), draw(st.sampled_from([2, 5, 4096]))


@settings(max_examples=12, deadline=None)
@given(sessions())
def test_rebuild_equals_sequential_fold(spark, case):
    snapshot, diffs, warmup, fold_diffs = case
    d, s = _feed(spark, snapshot, diffs)
    got = bk.book_events(d, s, warmup=warmup, fold_diffs=fold_diffs, rows_per_chunk=7).orderBy("arrival_seq").collect()
    want = sequential_fold(snapshot, diffs, warmup)
    assert [(r["arrival_seq"], r["last_update_id"]) for r in got] == [(p, last) for p, last, _, _ in want]
    for r, (_, _, top_b, top_a) in zip(got, want):
        assert [(lv["price"], lv["quantity"]) for lv in r["bids"]] == top_b
        assert [(lv["price"], lv["quantity"]) for lv in r["asks"]] == top_a
