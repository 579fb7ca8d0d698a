"""Near duplicates by circulant MinHash.

One permutation scatters the shingles over a circle of 2^32 places. A second one, turned by one place for every
coordinate, ranks them; the least rank of a document's shingles is its coordinate. So two permutations give a
signature of any length. Documents meet in a bucket where a band of coordinates agrees, and are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import read, sliced, stored, whole_text
from bookdepth.llm.linking import BASE, link_groups, mixed, set_signature, shingles, with_hubs

WORDS = 3
SIMILAR = 85  # per cent of the union that the intersection must reach
# Sets that are 85 % alike share a band of six coordinates with probability 0.377, and none of 40 with 6e-9.
BANDS, ROWS = 40, 6
BLOCK = 1 << 14  # shingles ranked at once, few enough for the processor's cache


def ranked(place: np.ndarray, turn: int, rank: np.ndarray, spare: np.ndarray) -> None:
    """The second permutation, turned by ``turn`` places: multiplications by odd numbers and a shift are invertible."""
    np.add(place, np.uint32(turn), out=rank)
    np.multiply(rank, np.uint32(0x9E3779B1), out=rank)
    np.right_shift(rank, np.uint32(15), out=spare)
    np.bitwise_xor(rank, spare, out=rank)
    np.multiply(rank, np.uint32(0x85EBCA77), out=rank)


def bands(row: np.ndarray, shingle: np.ndarray) -> np.ndarray:
    """A hash for each band of the signature, for every document that has shingles."""
    place = (mixed(shingle) >> np.uint64(32)).astype(np.uint32)
    starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    rank, spare = np.empty_like(place), np.empty(BLOCK, np.uint32)
    out = np.zeros((len(starts), BANDS), np.uint64)
    for band in range(BANDS):
        for turn in range(band * ROWS, (band + 1) * ROWS):
            for a in range(0, len(place), BLOCK):
                part = place[a:a + BLOCK]
                ranked(part, turn, rank[a:a + BLOCK], spare[:len(part)])
            out[:, band] = (out[:, band] + np.minimum.reduceat(rank, starts) + np.uint64(1)) * BASE
        out[:, band] = mixed(out[:, band] + np.uint64(band))
    return out


def signed(docs: DataFrame) -> DataFrame:
    """doc_id, the signature of its shingle set (n_shingles, sum_a, sum_b) and the hashes of its bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            row, shingle = shingles(batch.column("text"), WORDS)
            known = bands(row, shingle).ravel() if len(row) else np.empty(0, np.uint64)
            sizes = np.bincount(np.unique(row), minlength=batch.num_rows) * BANDS
            offsets = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *set_signature(row, shingle, batch.num_rows),
                                              pa.ListArray.from_arrays(offsets, pa.array(known.view(np.int64)))],
                                             ["doc_id", "n_shingles", "sum_a", "sum_b", "bands"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>")


def deduplicate(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document; one document of each component is kept.

    A text with fewer than three words is one shingle. Without words, or null, it has none and is linked with
    nothing. Of rows that share a doc_id, the text with the smallest signature counts; very long texts are
    read whole. Other columns are dropped.
    """
    known = stored(signed(docs), "signed")
    own = known.groupBy("doc_id").agg(F.min(F.struct("n_shingles", "sum_a", "sum_b")).alias("s")).select("doc_id", "s.*")
    copies = stored(own.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("n_shingles", "sum_a", "sum_b").agg(F.min("doc_id").alias("first")), "copies")
    firsts = known.join(copies.withColumnRenamed("first", "doc_id"), ["doc_id", "n_shingles", "sum_a", "sum_b"], "left_semi")
    met = with_hubs(firsts.select("doc_id", "sum_a", F.explode("bands").alias("bucket"))).drop("bucket").distinct()
    groups = link_groups(stored(met, "met"), docs, WORDS, SIMILAR)
    return (own.join(copies, ["n_shingles", "sum_a", "sum_b"], "left").join(groups, F.col("first") == F.col("member"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies."""
    return deduplicate(read(spark, root, "documents"))
