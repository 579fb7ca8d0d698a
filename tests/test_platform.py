"""The platform job: any order, split and restart of the messages gives what the batch definitions give."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from bookdepth.operators import book as bk
from bookdepth.operators import imbalance as im
from bookdepth.operators import sequencing as sq
from bookdepth.plans import feed, platform
from bookdepth.sources.feed import read_diffs, read_snapshots
from bookdepth.sources.tables import read_table
from helpers import assert_frames_equal


def deal(source: str, target: str, order: list[int], parts: int = 4) -> None:
    """Add the rows of ``source`` to the folder ``target``, as the files numbered in ``order``: each takes every ``parts``-th row."""
    table = pq.read_table(source)
    os.makedirs(target, exist_ok=True)
    for k in order:
        pq.write_table(table.take(list(range(k, table.num_rows, parts))), f"{target}/part-{k}.parquet")


@pytest.fixture()
def small(data_root):
    return f"{data_root}/sf0.001"


def test_late_diffs_change_books_and_withdraw_alerts(spark, small, tmp_path):
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    deal(f"{small}/depth_snapshots.parquet", f"{root}/depth_snapshots.parquet", [0], 1)
    for order in ([2, 3], [1], [0]):
        deal(f"{small}/depth_diffs.parquet", f"{root}/depth_diffs.parquet", order)
        books, alerts = feed.stream_book_events(spark, root, out + "/a"), feed.gap_alert_stream(spark, root, out + "/b")
    known = read_table(spark, small, "depth_diffs"), read_table(spark, small, "depth_snapshots")
    assert_frames_equal(books.toPandas(), bk.book_events(*known).toPandas(), ["arrival_seq"])
    assert_frames_equal(alerts.toPandas(), sq.sequence_gaps(*known).toPandas(), ["session_id"])
