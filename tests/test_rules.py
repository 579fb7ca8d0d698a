"""Hand-worked cases of the metric, number grammar, formatting and codec rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bookdepth.functions.numbers import is_number, parse_number_text, to_double
from bookdepth.functions.rounding import fixed_exact, round_exact
from bookdepth.functions.text import fixed
from bookdepth.operators import history as hi
from bookdepth.operators import imbalance as im
from bookdepth.operators import serving as sv
from bookdepth.schemas import BOOK_LOG
from bookdepth.sources import wire


def _books(spark, rows):
    """Made-up logged books: (offset, symbol, event_time, id, bid quantities, ask quantities)."""
    data = [(off, 0, sym, et, lid, [(str(100 - i), q) for i, q in enumerate(bq)],
             [(str(101 + i), q) for i, q in enumerate(aq)]) for off, sym, et, lid, bq, aq in rows]
    return spark.createDataFrame(data, BOOK_LOG)


def test_weighted_depth_and_imbalance_cases(spark):
    books = _books(spark, [
        (1, "A", 10, 1, ["2", "1"], ["1", "1"]),
        (2, "B", 10, 1, ["1", "2", "3"], ["4"]),
        (3, "C", 10, 1, ["1"] * 12, []),
        (4, "D", 10, 1, [], ["1"]),
        (5, "E", 10, 1, ["0"], ["0"]),
        (6, "F", 10, 1, [], []),
        (7, "G", 10, 1, ["1", "bad"], ["1"]),
    ])
    got = {r["symbol"]: r for r in im.windowed_imbalance(books).collect()}
    assert set(got) == set("ABCDEF")
    expect = {"A": (2.9, 1.9, 0.208333), "B": (5.2, 4.0, 0.130435), "C": (5.5, 0.0, 1.0),
              "D": (0.0, 1.0, -1.0), "E": (0.0, 0.0, 0.0), "F": (0.0, 0.0, 0.0)}
    for sym, (wb, wa, imb) in expect.items():
        assert got[sym]["weighted_bids"] == pytest.approx(wb)
        assert got[sym]["weighted_asks"] == pytest.approx(wa)
        assert got[sym]["imbalance"] == pytest.approx(imb, abs=5e-7)
    line = hi.csv_lines(im.windowed_imbalance(_books(spark, [(1, "X", 0, 1, ["2", "1"], ["1", "1"])]))).first()
    assert line["line"] == "X,0,1000,0.208333,2.9000,1.9000"


def test_bad_text_deep_in_the_book_drops_the_event(spark):
    # Made-up books with a deliberately malformed quantity text on level 15.
    deep = ["1"] * 14 + ["1,5"]
    books = _books(spark, [(1, "X", 5, 1, deep, ["1"]), (2, "X", 6, 1, ["1"], ["NaN"])])
    kept = im.drop_malformed(books).collect()
    assert [r["log_offset"] for r in kept] == [2]


def test_window_winner_is_greatest_id_then_first_arrival(spark):
    books = _books(spark, [(1, "X", 900, 5, ["1"], []), (2, "X", 100, 9, ["2"], []),
                           (3, "X", 950, 9, ["3"], []), (4, "X", 1500, 1, ["4"], [])])
    rows = {r["window_start"]: r for r in im.latest_book_per_window(books).collect()}
    assert rows[0]["winner_offset"] == 2 and rows[0]["events"] == 3
    assert rows[1000]["winner_offset"] == 4


NUMBER_CASES = {
    "1": 1.0, "1.5": 1.5, " 12.5": 12.5, "1e3": 1000.0, "1d": 1.0, "0x1p3": 8.0, "0x1.8P1": 3.0,
    "NaN": float("nan"), "Infinity": float("inf"), "-Infinity": float("-inf"), "+1.": 1.0, "-.5": -0.5,
    "0E-8": 0.0, "inf": None, "nan": None, "1,5": None, "12.5.1": None, "": None, "bad": None,
    "--1": None, "٣": None, ".": None, "1_0": None, "NaNd": None,
}


def test_number_grammar(spark):
    df = spark.createDataFrame([(k,) for k in NUMBER_CASES], "t string")
    got = {r["t"]: (r["ok"], r["v"]) for r in df.select("t", is_number(F.col("t")).alias("ok"),
                                                           to_double(F.col("t")).alias("v")).collect()}
    for text, want in NUMBER_CASES.items():
        ok, value = got[text]
        assert ok == (want is not None), text
        py_ok, py_value = parse_number_text(text)
        assert py_ok == ok, text
        if want is not None:
            assert value == pytest.approx(want, nan_ok=True), text
            assert py_value == pytest.approx(want, nan_ok=True), text


def test_fixed_formatting_is_java_half_up(spark):
    df = spark.createDataFrame([(0.125,), (-1e-7,), (float("nan"),), (float("inf"),), (2.9,)], "x double")
    got = [r[0] for r in df.select(fixed(F.col("x"), 2)).collect()]
    assert got == ["0.13", "-0.00", "NaN", "Infinity", "2.90"]


def test_gauge_rounds_exact_binary_values(spark):
    # 2.675 is stored as 2.67499999..., so it rounds down; 0.03125 is an exact tie and rounds away from zero.
    df = spark.createDataFrame([(2.675,), (0.03125,), (-0.03125,), (60.25,), (-0.0,)], "x double")
    got = [(r[0], r[1]) for r in df.select(fixed_exact(F.col("x"), 2), round_exact(F.col("x"), 1)).collect()]
    assert got == [("2.67", 2.7), ("0.03", 0.0), ("-0.03", -0.0), ("60.25", 60.3), ("0.00", -0.0)]
    history = spark.createDataFrame([("2026-10-05--08", "f", 1, "X,0,1000,0.208333,2.9000,1.9000")],
                                    "dt_hour string, file_name string, line_no int, line string")
    g = sv.gauge(hi.parse_lines(history)).first()
    assert (g["gauge_pct"], g["color"], g["imbalance_text"], g["time_text"]) == (60.4, "green", "0.2083", "00:00:01")


def test_frames_of_replayed_books_equal_those_of_logged_ones(spark):
    # Made-up books: empty sides, long and non-ASCII texts, negative and very large ids.
    rows = [(0, 0, "X", 1, 2, [("1", "2")], []), (1, 0, "Ä€", -1, 2**63 - 1, [], []), (2, 0, "", 1 << 40, -(2**63), [("9" * 64, ""), ("1.5", "€" * 3000)], [("7", "8")] * 70)]
    logged = spark.createDataFrame(rows, BOOK_LOG)
    expected = {r["log_offset"]: bytes(r["value"]) for r in wire.encode_books(logged).collect()}
    books = logged.toArrow()
    assert dict(zip(books["log_offset"].to_pylist(), wire.arrow_frames(books).to_pylist())) == expected
    assert wire.arrow_frames(books.slice(1, 1)).to_pylist() == [expected[books["log_offset"][1].as_py()]]
    assert wire.arrow_frames(books.slice(0, 0)).to_pylist() == []


def test_golden_frame_and_round_trip(spark):
    books = spark.createDataFrame([(0, 0, "X", 1, 2, [("1", "2")], [])], BOOK_LOG)
    frame = wire.encode_books(books).first()
    assert frame["value"].hex() == "00000000070258020402023102320000"
    assert frame["key"] == b"X"
    decoded = wire.decode_frame(bytes(frame["value"]))
    assert decoded["symbol"] == "X" and decoded["bids"] == [{"price": "1", "quantity": "2"}]


# Made-up frames for the test, each broken on purpose in a different way.
@pytest.mark.parametrize("value,reason", [
    (b"\x00\x00\x00", "short_frame"),
    (b"{\"symbol\":\"X\"}", "bad_magic"),
    (b"\x00\x00\x00\x00\x08\x02X\x02\x04\x00\x00", "unknown_schema"),
    (b"\x00\x00\x00\x00\x07\x02X\x02\x04\x02\x021", "bad_body"),
    (b"\x00\x00\x00\x00\x07\x02\xff\x02\x04\x00\x00", "bad_body"),
])
def test_bad_frames_have_reasons(value, reason):
    assert wire.decode_frame(value)["reason"] == reason
