"""Streams over tables split into several files, stopped and restarted from their checkpoints,
give exactly the batch results."""

from __future__ import annotations

import os
import time
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from bookdepth import jobs
from bookdepth.plans import feed, log
from bookdepth.schemas import TABLES
from bookdepth.sources.tables import read_table
from helpers import assert_frames_equal


def _split(src: str, dst_dir: str, order: str, parts: int, first: int | None = None) -> None:
    """Writes table ``src`` as ``parts`` files in ``order``; only the first ``first`` now."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, [(order, "ascending")]))
    os.makedirs(dst_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts if first is None else first):
        pq.write_table(table.slice(i * step, step), f"{dst_dir}/part-{i:03d}.parquet")


def _add_rest(src: str, dst_dir: str, order: str, parts: int, first: int) -> None:
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, [(order, "ascending")]))
    step = -(-table.num_rows // parts)
    for i in range(first, parts):
        pq.write_table(table.slice(i * step, step), f"{dst_dir}/part-{i:03d}.parquet")


@pytest.fixture()
def small(data_root):
    return f"{data_root}/sf0.001"


def test_streamed_books_with_late_snapshots_equal_batch(spark, small, tmp_path):
    root = str(tmp_path / "tables")
    _split(f"{small}/depth_diffs.parquet", f"{root}/depth_diffs.parquet", "arrival_seq", 4, first=1)
    os.makedirs(f"{root}/depth_snapshots.parquet")
    out = str(tmp_path / "books")
    feed.stream_book_events(spark, root, out, max_files_per_trigger=1)
    _add_rest(f"{small}/depth_diffs.parquet", f"{root}/depth_diffs.parquet", "arrival_seq", 4, 1)
    _split(f"{small}/depth_snapshots.parquet", f"{root}/depth_snapshots.parquet", "session_id", 1)
    got = feed.stream_book_events(spark, root, out, max_files_per_trigger=1).toPandas()
    want = jobs.book_events(spark, small).toPandas()
    assert_frames_equal(got, want, ["arrival_seq"])


def test_streamed_books_wait_for_diffs_of_a_later_batch(spark, tmp_path):
    """Made-up diffs without a gap, their later half arriving first."""
    root = str(tmp_path / "tables")
    level = "struct<price:string,quantity:string>"
    first = (1 << 53) + 1
    diffs = [(first + 2 * k, "TESTUSDT", 7, 1000 * k, 101 + k, 101 + k, [("1.0", f"{k + 1}.0")], []) for k in range(40)]
    for part in (diffs[20:], diffs[:20]):
        (spark.createDataFrame(part, "arrival_seq long, symbol string, session_id long, event_time long, first_update_id long, "
                                     f"final_update_id long, bids array<{level}>, asks array<{level}>")
         .coalesce(1).write.mode("append").parquet(f"{root}/depth_diffs.parquet"))
        time.sleep(1.1)  # files are streamed by their time
    (spark.createDataFrame([(7, "TESTUSDT", datetime(2026, 10, 5), 100, [("1.0", "9.0")], [("2.0", "9.0")])],
                           f"session_id long, symbol string, fetched_at timestamp, last_update_id long, bids array<{level}>, asks array<{level}>")
     .write.parquet(f"{root}/depth_snapshots.parquet"))
    got = feed.stream_book_events(spark, root, max_files_per_trigger=1).toPandas()
    want = jobs.book_events(spark, root).toPandas()
    assert len(want) > 20 and set(want["arrival_seq"]) <= {d[0] for d in diffs}
    assert_frames_equal(got, want[got.columns], ["arrival_seq"])


def test_book_log_replay_resumes_without_repeats(spark, small, tmp_path):
    root = str(tmp_path / "tables")
    _split(f"{small}/book_log.parquet", f"{root}/book_log.parquet", "log_offset", 3, first=1)
    out = str(tmp_path / "replay")
    log.read_book_log(spark, root, out)
    _add_rest(f"{small}/book_log.parquet", f"{root}/book_log.parquet", "log_offset", 3, 1)
    got = log.read_book_log(spark, root, out)
    distinct = read_table(spark, small, "book_log").dropDuplicates(["log_offset"])
    assert got.count() == got.select("log_offset").distinct().count() == distinct.count()


def test_book_log_write_is_idempotent(spark, small, tmp_path):
    path = str(tmp_path / "log")
    first = log.write_book_log(spark, small, path).count()
    again = log.write_book_log(spark, small, path)
    assert again.count() == first == jobs.book_events(spark, small).count()
    per_symbol = again.groupBy("symbol").agg({"log_position": "max", "*": "count"}).collect()
    assert all(r["max(log_position)"] + 1 == r["count(1)"] for r in per_symbol)


@pytest.mark.parametrize("write", ["book_events", "published"])
def test_writing_the_log_rebuilds_the_books_once(spark, data_root, monkeypatch, write):
    root, rebuilt = f"{data_root}/sf0.001", spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            rebuilt.add(batch.num_rows)
            yield batch

    module = log.bk if write == "book_events" else log
    rebuild = getattr(module, write)
    monkeypatch.setattr(module, write, lambda *feeds: (books := rebuild(*feeds)).mapInArrow(count, books.schema))
    if write == "book_events":
        frames = log.write_book_log(spark, root)
    else:
        frames = log.published_frames(read_table(spark, root, "depth_diffs"), read_table(spark, root, "depth_snapshots"))
    assert len(frames.collect()) == rebuilt.value > 0


def test_streamed_books_are_read_without_the_received_rows(spark, tmp_path):
    level = [("1.5", "2.0")]
    rows = {"depth_diffs": [(n, "AAA", 1, 1000 + n, n, n, level, level) for n in range(1, 13)],
            "depth_snapshots": [(1, "AAA", datetime(2026, 1, 1), 0, level, level)]}
    for table, some in rows.items():
        spark.createDataFrame(some, TABLES[table]).write.parquet(f"{tmp_path}/{table}.parquet")
    books = feed.stream_book_events(spark, str(tmp_path), f"{tmp_path}/out")
    assert [r.arrival_seq for r in books.orderBy("arrival_seq").collect()] == [11, 12]
    assert not [file for file in books.inputFiles() if "/depth_" in file]
