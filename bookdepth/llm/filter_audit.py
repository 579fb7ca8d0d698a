"""How text filters interact: what each removes first, again, or alone, in every order of applying them.

Five filters judge each document: few words (A), few distinct words (B), many capitals (C), symbols (D)
and copies of an earlier document's text (E). The first four are read off the text. For copies, a counting
Bloom filter over all texts clears those that are unique for certain; only possible repeats are shuffled
and grouped by their full text. A document's failures make a bit mask. Masks are counted per part of the
corpus, and these few counts are all that the 120 orders need.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import bitmaps, filter_bits, places, read, sliced, stored, where_set, whole_text

FILTERS = "ABCDE"
CAPITALS, SYMBOLS = np.zeros(256, bool), np.zeros(256, bool)
CAPITALS[ord("A"):ord("Z") + 1] = True
SYMBOLS[list(b"#$%&*|")] = True


def text_failures(texts: pa.Array) -> np.ndarray:
    """The bits of filters A to D that each text fails."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    held = lambda table: np.diff(np.r_[0, np.cumsum(table[raw])][ends - ends[0]])
    split = pc.ascii_split_whitespace(texts)
    row, word = pc.list_parent_indices(split).to_numpy().astype(np.int64), pc.list_flatten(split)
    full = pc.not_equal(word, "").to_numpy(zero_copy_only=False)
    coded, row = word.filter(pa.array(full)).dictionary_encode(), row[full]
    many = len(coded.dictionary) + 1
    distinct = np.bincount(np.unique(row * many + coded.indices.to_numpy()) // many, minlength=len(texts))
    words = np.bincount(row, minlength=len(texts))
    return ((words < 50) * 1 + (100 * distinct < 65 * words) * 2
            + (100 * held(CAPITALS) > 5 * pc.utf8_length(texts).to_numpy()) * 4 + (held(SYMBOLS) > 0) * 8)


def marked(docs: DataFrame, part: str) -> DataFrame:
    """doc_id, part, a hash of the text and the mask of filters A to D, for every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            mask = pa.array(text_failures(batch.column("text")).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "part", "hash")), mask], ["doc_id", "part", "hash", "mask"])

    return (docs.select("doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), F.xxhash64(whole_text()).alias("hash"), whole_text().alias("text"))
            .mapInArrow(run, "doc_id long, part string, hash long, mask int"))


def repeated_counters(hashes: DataFrame, size: int) -> DataFrame:
    """Bitmaps of the counters that two or more texts share: each task counts its own texts, then the counts are merged."""
    return bitmaps(hashes.select(F.explode(F.array_distinct(F.array(*places(size)))).alias("place")).groupBy("place").count().where("count > 1"))


def failures(docs: DataFrame, part: str = "source") -> DataFrame:
    """doc_id, part and the mask of failed filters of every document (bit 0 is A).

    A null text is empty, a null part the empty string. A text is a copy (E) if a smaller doc_id has the same
    one: rows without doc_id are no copies, nor are repeated rows copies of each other.
    """
    known = stored(marked(docs, part), "marked")
    size = filter_bits(known.count())
    shared = stored(repeated_counters(known, size), "bitmaps")
    texts = where_set(docs.select("doc_id", whole_text().alias("text"), F.xxhash64(whole_text()).alias("hash")), shared, size)
    firsts = texts.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.first("hash").alias("hash")).select("doc_id", "hash")
    copies = (where_set(known.where("doc_id IS NOT NULL").select("doc_id", "hash"), shared, size).distinct()
              .join(firsts, ["doc_id", "hash"], "left_anti").withColumn("copy", F.lit(16)))
    return known.join(copies, ["doc_id", "hash"], "left").select("doc_id", "part", (F.col("mask") + F.coalesce("copy", F.lit(0))).alias("mask"))


def in_every_order(counts: pd.DataFrame) -> pd.DataFrame:
    """The report of one part, from its counts by mask (32 rows at most)."""
    masks = counts["mask"].to_numpy()
    bits = np.array([[m >> k & 1 for k in range(len(FILTERS))] for m in masks], bool)
    n, good, toxic = (counts[c].to_numpy() for c in ("n", "good", "toxic"))
    orders = list(permutations(range(len(FILTERS))))
    removed_in = np.zeros(len(FILTERS), np.int64)
    rows = []
    for order in orders:
        gone = np.zeros(len(masks), bool)
        for step, k in enumerate(order, 1):
            fails, only = bits[:, k], bits[:, k] & (bits.sum(1) == 1)
            here = fails & ~gone
            removed_in[k] += n[here].sum()
            rows.append(("".join(FILTERS[x] for x in order), step, k, n[~gone & ~fails].sum(), n[here].sum(), n[fails & gone].sum(),
                         n[only].sum(), good[here].sum(), toxic[here].sum()))
            gone |= fails
    out = pd.DataFrame(rows, columns=["filter_order", "step", "k", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    out["shapley"] = removed_in[out.pop("k")]
    out.insert(0, "part", counts["part"].iloc[0])
    return out


def audit(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row per part, order of the filters and step in it, with what the step's filter does there.

    Documents labelled more than once count as good, or toxic, if any label says so.
    """
    labels = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                                                      F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    counts = failures(docs, part).join(labels, "doc_id", "left").groupBy("part", "mask").agg(F.count("*").alias("n"), total("good"), total("toxic"))
    return counts.groupBy("part").applyInPandas(in_every_order, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The interaction of the five filters on every source of the documents."""
    return audit(read(spark, root, "documents"), read(spark, root, "labels"))
