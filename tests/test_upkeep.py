"""History upkeep and the exported log: laws that must hold after every run."""

from __future__ import annotations

import os

import pytest

from bookdepth.operators import upkeep as up
from bookdepth.plans import upkeep
from bookdepth.sources.tables import read_table
from helpers import assert_frames_equal
from test_platform import deal


@pytest.fixture()
def small(data_root):
    return f"{data_root}/sf0.001"


def test_repair_of_made_up_lines(spark):
    # Two windows were recomputed; the stored lines are made up: repeated, wrong, unknown to the log, and cut off.
    results = spark.createDataFrame([("A", 0, 1000, .5, 3., 1.), ("A", 1000, 2000, 0., 1., 1.)],
                                    "symbol string, window_start long, window_end long, imbalance double, weighted_bids double, weighted_asks double")
    good = "A,0,1000,0.500000,3.0000,1.0000"
    stored = [("h", "f1", 1, good), ("h", "f1", 2, good), ("h", "f1", 3, "B,0,1000,0.100000,1.0000,1.0000"),
              ("h", "f2", 1, "B,0,1000,0.200000,1.0000,1.0000"), ("h", "f2", 2, "A,1000,20")]
    lines = spark.createDataFrame(stored, "dt_hour string, file_name string, line_no int, line string")
    got = {(r.symbol, r.window_start): (r.stored_lines, r.status, r.line) for r in up.repair_history(lines, results).collect()}
    assert got == {("A", 0): (2, "correct", good), ("A", 1000): (0, "missing", "A,1000,2000,0.000000,1.0000,1.0000"),
                   ("B", 0): (2, "unverified", stored[3][3])}
    assert [r.line for r in up.unreadable_lines(lines).collect()] == ["A,1000,20"]


def test_compaction_keeps_lines_and_bounds_files(spark, small, tmp_path):
    lines = read_table(spark, small, "history_lines").toPandas().sort_values(["dt_hour", "file_name", "line_no"])
    for most in (up.MAX_BYTES, 2000):
        path = str(tmp_path / str(most))
        report = upkeep.compact_history(spark, small, path, most).toPandas().set_index("dt_hour")
        for hour, part in lines.groupby("dt_hour"):
            folder = f"{path}/v=0/dt_hour={hour}"
            files = [f"{folder}/{d}/{f}" for d in sorted(os.listdir(folder), key=lambda x: int(x.split("=")[1])) for f in os.listdir(f"{folder}/{d}") if f.startswith("part")]
            texts = [open(f, newline="").read() for f in files]
            assert "".join(texts) == "".join(x + "\n" for x in part.line)
            row = report.loc[hour]
            assert row.files_after == len(files) <= 1 + 2 * row.bytes / most and row.bytes == len("".join(texts).encode())
            assert all(len(t.encode()) <= most for t in texts)


@pytest.mark.parametrize("format", ["json", "csv", "parquet"])
def test_exported_log_replays_unchanged(spark, small, tmp_path, format):
    root, path = str(tmp_path / "tables"), str(tmp_path / "log")
    for order in ([2, 0], [1, 3], []):  # stopped, resumed with more, and run again
        deal(f"{small}/book_frames.parquet", f"{root}/book_frames.parquet", order)
        got = upkeep.export_log(spark, root, format, path, 1)
    assert_frames_equal(got.toPandas(), read_table(spark, small, "book_frames").toPandas(), ["log_offset"])
