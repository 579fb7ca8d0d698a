"""Linking documents with similar shingle sets, given buckets in which similar documents meet.

The smallest document of a bucket is its hub. Every document is compared with hubs that it meets, and its set
is kept as the difference from theirs: few shingles for near copies. Where two documents share a hub, similarity follows from the two differences, without their full sets. A group of copies is therefore
joined by comparisons with its hub and with the document nearest to it; only documents that are still apart are
compared with each other, inside the join, which yields a row only for a link between different groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookdepth.llm.common import nearly_semi_join, sliced, stored, whole_text

BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and 64-bit hashes of the distinct shingles of every text, sorted by row and hash.

    A text with fewer words is one shingle; a text without words has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    row, found = pc.list_parent_indices(split).to_numpy().astype(np.int64), pc.list_flatten(split)
    full = pc.not_equal(found, "").to_numpy(zero_copy_only=False)
    coded, row = found.filter(pa.array(full)).dictionary_encode(), row[full]
    if not len(row):
        return row, np.empty(0, np.uint64)
    word = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), dtype=object), categorize=False)[coded.indices.to_numpy()]
    n = np.bincount(row, minlength=len(texts))[row]  # words of the text that each word is in
    word, ahead = np.r_[word, np.zeros(words, np.uint64)], np.r_[row, np.full(words, -1)]
    total = np.zeros(len(row), np.uint64)
    for k in range(words):  # a shorter text is one shingle: its words, then none
        total = total * BASE + np.where(ahead[k:k + len(row)] == row, word[k:k + len(row)] | np.uint64(1), np.uint64(0))
    last = ahead[words - 1:words - 1 + len(row)] == row
    first = np.r_[True, row[1:] != row[:-1]]
    keep = last | (first & (n < words))
    row, total = row[keep], mixed(total[keep])
    order = np.lexsort((total, row))
    row, total = row[order], total[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (total[1:] != total[:-1])]
    return row[new], total[new]


def set_signature(row: np.ndarray, shingle: np.ndarray, rows: int) -> list[pa.Array]:
    """Number of shingles of every text and two sums over them, which together identify its set."""
    sums = [np.zeros(rows, np.uint64) for _ in range(2)]
    for k, total in enumerate(sums):
        np.add.at(total, row, mixed(shingle ^ np.uint64(k + 1)))
    return [pa.array(np.bincount(row, minlength=rows), pa.int64()), *(pa.array(s.view(np.int64)) for s in sums)]


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, sum_a (of the set's signature) and shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            row, shingle = shingles(batch.column("text"), words)
            offsets = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), set_signature(row, shingle, batch.num_rows)[1],
                                              pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingle.view(np.int64)))], ["doc_id", "sum_a", "shingles"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, "doc_id long, sum_a long, shingles array<long>")


def alike(shared: Column, x: Column, y: Column, similar: int) -> Column:
    """Whether sets of x and y shingles with ``shared`` ones in common are similar enough."""
    return 100 * shared >= similar * (x + y - shared)


def differences(met: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """hub, doc_id, the sizes of their sets (n_hub, n), and what the document's set has more and less than the hub's.

    ``met`` holds doc_id and sum_a of documents, hub and hub_sum of the hubs that they meet.
    """
    wanted = stored(met.select("doc_id", "sum_a").union(met.select("hub", "hub_sum")).distinct(), "wanted")
    sets = shingle_sets(nearly_semi_join(docs, wanted), words).join(wanted, ["doc_id", "sum_a"], "left_semi").dropDuplicates(["doc_id", "sum_a"])
    sets = stored(sets.select("doc_id", "shingles"), "sets")
    own = sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("held"))
    return (met.select("doc_id", "hub").join(sets, "doc_id").join(own, "hub")
            .select("hub", "doc_id", F.size("held").alias("n_hub"), F.size("shingles").alias("n"),
                    F.array_except("shingles", "held").alias("more"), F.array_except("held", "shingles").alias("less")))


def with_hubs(buckets: DataFrame) -> DataFrame:
    """The rows of buckets with several documents (doc_id, sum_a, bucket), with the bucket's smallest document (hub, hub_sum)."""
    hubs = buckets.groupBy("bucket").agg(F.min(F.struct("doc_id", "sum_a")).alias("least"), F.count("*").alias("n")).where("n > 1")
    return buckets.join(hubs, "bucket").withColumns({"hub": F.col("least.doc_id"), "hub_sum": F.col("least.sum_a")}).drop("least", "n")


def link_groups(met: DataFrame, docs: DataFrame, words: int, similar: int) -> DataFrame:
    """member and component (the smallest doc_id) of documents linked by sets that are ``similar`` per cent alike.

    ``met`` holds distinct doc_id, sum_a, hub and hub_sum. Links are sought between documents that share a hub, and
    between them and the hub. Sets that are equal should be represented by one document.
    """
    apart = F.size("more") + F.size("less")
    known = stored(differences(met, docs, words).withColumn("apart", apart), "differences")

    def shared(x: str, y: str) -> Column:
        return (F.col(f"{x}.n_hub") - F.size(F.array_union(f"{x}.less", f"{y}.less")) + F.size(F.array_intersect(f"{x}.more", f"{y}.more")))

    def linked(x: str, y: str) -> Column:
        """The sets' difference is at least that of their differences from the hub; this settles most pairs."""
        n = F.col(f"{x}.n") + F.col(f"{y}.n")
        return (((100 + similar) * F.abs(F.col(f"{x}.apart") - F.col(f"{y}.apart")) <= (100 - similar) * n)
                & alike(shared(x, y), F.col(f"{x}.n"), F.col(f"{y}.n"), similar))

    to_hub = known.where("doc_id > hub").where(alike(F.col("n") - F.size("more"), F.col("n"), F.col("n_hub"), similar))
    nearest = known.where("doc_id > hub").groupBy("hub").agg(F.min(F.struct("apart", "doc_id", "n", "n_hub", "more", "less")).alias("y"))
    to_nearest = known.alias("x").join(nearest.select("hub", "y.*").alias("y"), "hub").where(F.col("x.doc_id") != F.col("y.doc_id")).where(linked("x", "y"))
    links = stored(to_hub.select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
                   .union(to_nearest.select("y.doc_id", "x.doc_id")).distinct(), "links")
    groups = components(links)

    placed = known.join(groups.withColumnRenamed("member", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    several = placed.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("hub")
    placed = stored(placed.join(several, "hub", "left_semi"), "placed")
    rest = (placed.alias("x").join(placed.alias("y"), (F.col("x.hub") == F.col("y.hub")) & (F.col("x.doc_id") < F.col("y.doc_id"))
                                   & (F.col("x.component") != F.col("y.component")) & linked("x", "y"))
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())
    rest = stored(rest, "rest")
    return groups if rest.isEmpty() else components(links.union(rest))


def verified(pairs: DataFrame, docs: DataFrame, words: int, similar: int) -> DataFrame:
    """The pairs (a, b, with the signatures sum_x and sum_y) whose whole shingle sets are similar enough."""
    met = stored(pairs.select(F.col("b").alias("doc_id"), F.col("sum_y").alias("sum_a"), F.col("a").alias("hub"), F.col("sum_x").alias("hub_sum")), "pairs")
    known = differences(met, docs, words)
    return stored(known.where(alike(F.col("n") - F.size("more"), F.col("n"), F.col("n_hub"), similar)).select(F.col("hub").alias("a"), F.col("doc_id").alias("b")), "links")


def components(links: DataFrame) -> DataFrame:
    """member and its component's smallest id, for all linked documents (alternating star contraction)."""
    edges, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        edges = stored(small.select("a", F.col("low").alias("b")).union(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
                       .where("a > b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("component"))
        before = now
