"""What the corpus operators share: table reading, words, stored intermediates and labelled samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.session import run_folder

# White space that separates words: space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, 'corpus')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def filter_bits(rows: int) -> int:
    """Bits of a Bloom filter for so many rows: 16 each, but 2^30 (128 MB) at most; beyond, it lets more rows pass."""
    size = 1 << 15
    while size < min(1 << 30, 16 * rows):
        size *= 2
    return size


def places(size: int) -> list[Column]:
    """The two places of a row's ``hash`` in a Bloom filter."""
    return [F.pmod("hash", F.lit(size)), F.pmod(F.shiftrightunsigned("hash", 32), F.lit(size))]


def bitmaps(places: DataFrame) -> DataFrame:
    """A Bloom filter with each ``place`` set, as bitmaps of 2^15 bits."""
    return (places.groupBy(F.bitmap_bucket_number("place").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))


def where_set(df: DataFrame, bitmaps: DataFrame, size: int) -> DataFrame:
    """The rows of ``df`` whose ``hash`` has all its places set. The bitmaps are broadcast: they take ``size`` bits."""
    for place in places(size):
        bit = F.bitmap_bit_position(place)
        byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
        df = (df.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place) == F.col("bucket"))
              .where(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1).drop("bucket", "bits"))
    return df


def nearly_semi_join(df: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the rows of ``df`` whose doc_id is in ``ids``, and of a few others.

    It reads ``df`` in place, so that a join behind it shuffles little.
    """
    size = filter_bits(ids.count())
    known = stored(bitmaps(ids.select(F.xxhash64("doc_id").alias("hash")).select(F.explode(F.array(*places(size))).alias("place"))), "bitmaps")
    return where_set(df.select("doc_id", "text", F.xxhash64("doc_id").alias("hash")), known, size).select("doc_id", "text")


def labelled(labels: DataFrame) -> DataFrame:
    """doc_id and trusted of every labelled document.

    ``trusted`` marks good documents without toxic language. Repeated labels of a document count once;
    conflicting ones make it not trusted.
    """
    trusted = (F.coalesce(F.col("quality"), F.lit(0)) == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)
    return (labels.where("doc_id IS NOT NULL").select("doc_id", trusted.alias("trusted"))
            .groupBy("doc_id").agg(F.min("trusted").alias("trusted")))


def labelled_sample(labels: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """At most ``limit`` labelled documents, always the same ones: doc_id, trusted, held_out.

    A fifth is held out to set thresholds.
    """
    return (labelled(labels).orderBy(F.xxhash64(F.col("doc_id"), F.lit(seed)), "doc_id").limit(limit)
            .withColumn("held_out", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(5)) == 0))


def best_cut(scores: DataFrame, column: str, weight: int = 5, bins: int = 1 << 17) -> float | None:
    """The least score to keep, from labelled scores (``column``, trusted).

    The cut has the fewest mistakes, a lost trusted document counting ``weight`` times as much as one
    of the others that is kept. Every labelled row counts; the range of scores is cut into ``bins``, and
    only their counts and least scores reach the driver.
    """
    scores = scores.where(F.col(column).isNotNull()).select(F.col(column).alias("score"), "trusted")
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    if low is None:
        return None
    place = F.floor((F.col("score") - low) * (bins / (high - low))) if high > low else F.lit(0)
    rows = sorted(scores.groupBy(place.alias("bin")).agg(F.min("score").alias("least"), F.count_if("trusted").alias("trusted"), F.count("*").alias("n")).collect())
    cost = best = sum(row.n - row.trusted for row in rows)
    cut = low
    for row, after in zip(rows, rows[1:]):
        cost += weight * row.trusted - (row.n - row.trusted)
        if cost < best:
            best, cut = cost, after.least
    return cut


def text_parts(docs: DataFrame, megabytes: int = 16) -> int:
    """Into how many parts to deal what all texts yield, for about ``megabytes`` of text each."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(max(8, -(-size // (megabytes << 20))))


def sliced(batches: Iterator[pa.RecordBatch], megabytes: int = 6) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``megabytes`` of text, so that a task's memory stays small."""
    for batch in batches:
        if batch.num_rows:
            sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
            edges = np.flatnonzero(np.diff(sizes // (megabytes << 20))) + 1
            for a, b in zip([0, *edges], [*edges, batch.num_rows]):
                yield batch.slice(a, b - a)
