"""Removal of long repeated strings through a distributed, common-prefix-aware suffix sort.

Every string of ``LENGTH`` bytes holds an anchor, the place of its smallest hashed ``GRAM``-byte piece,
so equal strings have equal anchors at equal distances, and only suffixes at anchors need sorting.
Suffixes whose surroundings occur once, or are a plain copy of an earlier place, are settled by hashes.
The rest are sorted where they lie, sent as front-coded runs (length of the prefix shared with the
suffix before, and the other bytes) and merged by loser trees that never compare a known prefix again.
Suffixes that share a piece are then neighbours, and their strings are compared byte for byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import read, stored, text_parts, whole_text

LENGTH = 100
GRAM = 32
CHUNK = 1 << 21  # bytes of text whose anchors are computed at once
MIX = np.uint64(0x9E3779B97F4A7C15)
LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """For every anchor: row, place, first and last start of its strings, hashes of piece and surroundings."""
    data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
    if len(data) < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    row = np.repeat(np.arange(len(texts)), sizes)
    begin, end = (np.cumsum(sizes) - sizes)[row], np.cumsum(sizes)[row]
    value, width = LETTERS[data], 1
    while width < GRAM:
        value = value[:-width] * np.uint64(pow(int(MIX), width, 1 << 64)) + value[width:]
        width *= 2
    gram = (value ^ value >> np.uint64(29)) * MIX
    least, at, width, span = gram, np.arange(len(gram)), 1, LENGTH - GRAM + 1
    while width < span:  # smallest piece, the leftmost of equals, of windows twice as long each time
        step = min(width, span - width)
        right = least[step:] < least[:len(least) - step]
        at = np.where(right, at[step:], at[:len(at) - step])
        least = np.where(right, least[step:], least[:len(least) - step])
        width += step
    start = np.flatnonzero(np.arange(len(at)) + LENGTH <= end[:len(at)])
    if not len(start):
        return tuple(np.empty(0, np.int64) for _ in range(6))
    place, of = at[start], row[start]
    new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (of[1:] != of[:-1])])
    place, low, high = place[new], start[new], start[np.r_[new[1:], len(start)] - 1]
    power = np.cumprod(np.r_[np.uint64(1), np.full(len(data), MIX)])
    sums = np.r_[np.uint64(0), np.cumsum(LETTERS[data] * power[:-1])]
    undo = np.cumprod(np.r_[np.uint64(1), np.full(len(data), np.uint64(pow(int(MIX), -1, 1 << 64)))])
    around = (sums[high + LENGTH] - sums[low]) * undo[low] + ((place - low) * 128 + high - low).astype(np.uint64) * LETTERS[0]
    return of[new], place - begin[place], low - begin[place], high - begin[place], gram[place].view(np.int64), around.view(np.int64)


def chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """Documents of a batch as bytes, about ``CHUNK`` bytes at a time, with the row of the first."""
    some, size, first = [], 0, 0
    for k, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
        some.append(text)
        size += len(text)
        if size >= CHUNK:
            yield first, some
            some, size, first = [], 0, k + 1
    if some:
        yield first, some


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    n = min(len(a), len(b))
    while known < n and a[known] == b[known]:
        known += 1
    return known


def front_coded(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    shared = [0, *(shared_prefix(a, b, 0) for a, b in zip(strings, strings[1:]))]
    return shared, [s[k:] for s, k in zip(strings, shared)]


def merged(runs: list[Iterator[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merge sorted front-coded runs of (shared, rest, value) with a loser tree; yields (shared, string, value).

    All waiting suffixes know how much they share with the last one sent out. The one that shares more
    is smaller; only at a tie are bytes compared, and only behind the shared prefix.
    """
    strings, ends = [b""] * len(runs), object()

    def advance(run: int):
        item = next(runs[run], ends)
        if item is ends:
            return None
        strings[run] = strings[run][:item[0]] + item[1]
        return [item[0], run, item[2]]

    def play(a, b):
        """(winner, loser); the loser then knows what it shares with the winner."""
        if a is None or b is None:
            return (a, b) if b is None else (b, a)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        x, y = strings[a[1]], strings[b[1]]
        k = shared_prefix(x, y, a[0])
        if x[k:k + 1] <= y[k:k + 1]:
            b[0] = k
            return a, b
        a[0] = k
        return b, a

    size = 1
    while size < len(runs):
        size *= 2
    losers: list = [None] * size
    level = [advance(k) if k < len(runs) else None for k in range(size)]
    for item in level:
        if item:
            item[0] = 0
    while len(level) > 1:
        half = len(level) // 2
        for k in range(half):
            level[k], losers[half + k] = play(level[2 * k], level[2 * k + 1])
        level = level[:half]
    top = level[0]
    while top is not None:
        run = top[1]
        yield top[0], strings[run], top[2]
        top, node = advance(run), (run + size) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def settle(frame: pd.DataFrame) -> pd.DataFrame:
    """Anchors that copy an earlier one (their strings go), and first ones whose piece has other surroundings."""
    gram, around, doc, place, low, high = (np.concatenate(frame[c].to_list()) for c in ("gram", "around", "docs", "place", "low", "high"))
    order = np.lexsort((place, doc, around, gram))
    columns = np.stack([x[order].astype(np.int64) for x in (gram, around, doc, place, low, high)])
    once = np.r_[True, (columns[:, 1:] != columns[:, :-1]).any(axis=0)]  # a row stored twice is no copy of itself
    gram, around, doc, place, low, high = columns[:, once]
    new_gram = np.r_[True, gram[1:] != gram[:-1]]
    first = new_gram | np.r_[True, around[1:] != around[:-1]]
    group = np.cumsum(new_gram) - 1
    open_ = first & (np.bincount(group, first) > 1)[group]
    keep = ~first | open_
    return pd.DataFrame({"doc_id": doc[keep], "place": place[keep], "low": low[keep], "high": high[keep], "open": open_[keep]})


def compare(frame: pd.DataFrame) -> pd.DataFrame:
    """Merge the runs of one part and find the strings that also start earlier."""
    runs = [iter(zip(r.shared, r.rest, zip(r.docs, r.place, r.low, r.high, r.left))) for r in frame.itertuples()]
    group, out = 0, []

    def numbered():
        nonlocal group
        for shared, string, value in merged(runs):
            group += shared < GRAM
            yield group, string, value

    for _, items in groupby(numbered(), key=lambda x: x[0]):
        seen: set[int] = set()
        for (doc, place, low, high, left), right in sorted({(value, string) for _, string, value in items}):
            text = left + right
            for start in range(low, high + 1):
                string = (place - start, text[start - low:start - low + LENGTH])
                if string in seen:
                    if out and out[-1][0] == doc and out[-1][2] == start + LENGTH - 1:
                        out[-1][2] += 1
                    else:
                        out.append([doc, start, start + LENGTH])
                else:
                    seen.add(string)
    return pd.DataFrame(out, columns=["doc_id", "from", "to"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, from, to: byte ranges covered by strings that also start earlier; ranges may overlap."""
    parts = text_parts(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            found = []
            for first, texts in chunks(batch):
                row, *rest = anchors(texts)
                found.append([ids[row + first], *rest])
            if not found:
                continue
            doc, place, low, high, gram, around = map(np.concatenate, zip(*found))
            part = (gram.view(np.uint64) >> np.uint64(20)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(group):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(part[group[0]])], pa.int32()), *(pa.array([x[group]]) for x in (gram, around, doc)),
                         *(pa.array([x[group].astype(np.int32)]) for x in (place, low, high))],
                        ["part", "gram", "around", "docs", "place", "low", "high"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dealt: dict[int, list] = {}
            for doc, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "found"))):
                raw = text.encode()
                for a in found:
                    place, low, high = a["place"], a["low"], a["high"]
                    right = raw[place:high + LENGTH]
                    part = int.from_bytes(hashlib.blake2b(right[:GRAM], digest_size=6).digest(), "big") % parts
                    dealt.setdefault(part, []).append((right, doc, place, low, high, raw[low:place]))
            for part, items in dealt.items():
                items.sort()
                right, *rest = zip(*items)
                shared, tails = front_coded(list(right))
                kinds = (pa.int32(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([list(x)], pa.list_(k)) for x, k in zip((shared, tails, *rest), kinds))],
                                                 ["part", "shared", "rest", "docs", "place", "low", "high", "left"])

    texts = docs.select("doc_id", whole_text().alias("text"))
    settled = stored(texts.mapInArrow(find, "part int, gram array<long>, around array<long>, docs array<long>, place array<int>, low array<int>, high array<int>")
                     .groupBy("part").applyInPandas(settle, "doc_id long, place int, low int, high int, open boolean"), "anchors")
    wanted = settled.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("place", "low", "high")).alias("found"))
    compared = (texts.join(wanted, "doc_id").mapInArrow(suffixes, "part int, shared array<int>, rest array<binary>, docs array<long>, "
                                                        "place array<int>, low array<int>, high array<int>, left array<binary>")
                .groupBy("part").applyInPandas(compare, "doc_id long, from int, to int"))
    return settled.where("NOT open").select("doc_id", F.col("low").alias("from"), (F.col("high") + LENGTH).alias("to")).union(compared)


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every document.

    Texts are UTF-8 bytes, null being empty; the cut may fall inside a character. doc_id identifies a
    document, and rows that repeat one are each cut alike. Other columns are dropped.
    """
    spans = repeated_spans(docs).groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("from", "to")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                kept, at, n = [], 0, 0
                last = -1
                for a, b in sorted((s["from"], s["to"]) for s in spans or ()):
                    if a > last:
                        n += 1
                        kept.append(text[at:a])
                    last = at = max(last, b)
                kept = b"".join([*kept, text[max(at, 0):]])
                rows.append((len(text), len(text) - len(kept), n, kept))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, (pa.int64(),) * 3 + (pa.binary(),)))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.select("doc_id", whole_text().alias("text")).join(spans, F.col("doc_id").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated strings takes from every document, with a digest of the rest."""
    return without_repeats(read(spark, root, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
