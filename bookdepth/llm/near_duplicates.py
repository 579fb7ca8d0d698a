"""Near duplicates by a Jaccard join over word shingles, with adaptive multi-match prefixes.

Shingles are ordered from rare to common. Similar documents must share a shingle among the first few
of this order, their prefixes. Where the prefix holds common shingles, many unlike documents would
meet; there the prefix is made longer by as many shingles as the estimated cost suggests, and as many
more shared ones are required before a pair is verified exactly.

Copies are joined as one document. The smallest document with a prefix shingle is its hub. Each document is first
compared with the hubs that it meets often, and with the others that meet them. This connects nearly all groups of near copies without listing their pairs. Only pairs that are still apart afterwards are
listed, counted by shared prefix shingles, and verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import bitmaps, filter_bits, places, read, sliced, stored, where_set, whole_text
from bookdepth.llm.linking import components, link_groups, set_signature, shingles, verified, with_hubs

WORDS = 5
SIMILAR = 75  # per cent of the union that the intersection must reach
SLICE = 1 << 12
SLICES = 1 << 8


def frequency_sketch(docs: DataFrame) -> np.ndarray:
    """Documents per hashed shingle, counted over the whole corpus in an array of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLICE * SLICES, np.int64)
        for batch in sliced(batches):
            total += np.bincount((shingles(batch.column("text"), WORDS)[1] >> np.uint64(44)).astype(np.int64), minlength=len(total))
        for k, part in enumerate(total.reshape(SLICES, SLICE)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part], pa.list_(pa.int64()))], ["slice", "n"])

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slice": frame.slice[:1], "n": [np.sum(frame.n.to_list(), axis=0)]})

    total = np.zeros((SLICES, SLICE), np.int64)
    for row in (docs.select(whole_text().alias("text")).mapInArrow(count, "slice int, n array<long>")
                .groupBy("slice").applyInPandas(add, "slice int, n array<long>").toLocalIterator()):
        total[row.slice] = row.n
    return total.ravel()


def prefixes(docs: DataFrame, sketch: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, a signature of the whole set, how many prefix shingles must match, the prefix."""
    shared, common = docs.sparkSession.sparkContext.broadcast(sketch), 4 * sketch.mean() + 16

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            row, shingle = shingles(batch.column("text"), WORDS)
            n = np.bincount(row, minlength=batch.num_rows)
            held = shared.value[(shingle >> np.uint64(44)).astype(np.int64)]
            order = np.lexsort((shingle, held, row))
            row, shingle, held = row[order], shingle[order], held[order]
            starts = np.cumsum(n) - n
            rank = np.arange(len(row)) - starts[row]
            least = -(-SIMILAR * n // 100)
            costly = np.bincount(row[(held > common) & (rank <= (n - least)[row])], minlength=batch.num_rows)
            match = 1 + np.minimum(costly, np.maximum(least - 1, 0))
            taken = rank < (n - least + match)[row]
            sizes = np.bincount(row[taken], minlength=batch.num_rows)
            offsets = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *set_signature(row, shingle, batch.num_rows),
                 pa.array(match.astype(np.int32)), pa.ListArray.from_arrays(offsets, pa.array(shingle[taken].view(np.int64)))],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "match", "prefix"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, sum_a long, sum_b long, match int, prefix array<long>")


def least_shared(x: str, y: str) -> Column:
    """How many prefix shingles two similar documents share at least.

    Of all that they must have in common, only so many can lie behind the prefix that ends first.
    """
    n, m = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    return F.ceil(SIMILAR * (n + m) / (100 + SIMILAR) - 1e-6) - F.greatest(n - F.col(f"{x}.length"), m - F.col(f"{y}.length"))


def group(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    A text with fewer than five words is one shingle. Without words, or null, it has none and is
    linked with nothing. doc_id identifies a document: of rows that share one, the text with the
    smallest signature counts. Very long texts are read whole. Other columns are dropped.
    """
    known = stored(prefixes(docs, frequency_sketch(docs)), "prefixes")
    own = known.groupBy("doc_id").agg(F.min(F.struct("n_shingles", "sum_a", "sum_b")).alias("s")).select("doc_id", "s.*")
    copies = stored(own.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("n_shingles", "sum_a", "sum_b").agg(F.min("doc_id").alias("first")), "copies")
    firsts = copies.select(F.col("first").alias("doc_id"), "n_shingles", "sum_a", "sum_b")

    # Most shingles stand in one document only. They are told by counts alone, and dropped where the prefixes are read.
    repeated = stored(known.select(F.explode("prefix").alias("hash")).groupBy("hash").count().where("count > 1").select("hash"), "repeated")
    size = filter_bits(repeated.count())
    shared = stored(bitmaps(repeated.select(F.explode(F.array(*places(size))).alias("place"))), "bitmaps")
    rows = where_set(known.select("doc_id", "n_shingles", "sum_a", "sum_b", "match", F.size("prefix").alias("length"), F.explode("prefix").alias("hash")), shared, size)
    rows = rows.join(firsts, ["doc_id", "n_shingles", "sum_a", "sum_b"], "left_semi").drop("sum_b").withColumnRenamed("hash", "bucket")
    met = stored(with_hubs(rows).distinct(), "met")

    # Each document is compared with the hubs that it meets over much of its prefix, as near copies do, and with the
    # other documents of these hubs. Where a hub has many near copies, all that meet it are compared there.
    hubs = (met.where("doc_id > hub").groupBy("doc_id", "sum_a", "match", "length", "hub", "hub_sum").count()
            .where("count >= match").withColumn("near", F.expr("4 * count >= length")))
    large = hubs.where("near").groupBy("hub").agg(F.count("*").alias("members")).where("members >= 8")
    hubs = stored(hubs.join(large, "hub", "left").where("near OR members IS NOT NULL").select("doc_id", "sum_a", "hub", "hub_sum", "count"), "hubs")
    links = link_groups(hubs.drop("count"), docs, WORDS, SIMILAR)

    # Of the pairs that are still apart and without a common home, the most frequent hub, those with enough shingles in common are verified.
    home = hubs.groupBy("doc_id").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("home"))
    placed = (met.select("doc_id", "sum_a", "n_shingles", "length", "bucket").join(links.withColumnRenamed("member", "doc_id"), "doc_id", "left").join(home, "doc_id", "left")
              .withColumns({"component": F.coalesce("component", "doc_id"), "home": F.coalesce("home", "doc_id")}))
    placed = stored(placed, "placed")
    apart = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    placed = placed.join(apart, "bucket", "left_semi")
    x, y = placed.alias("x"), placed.alias("y")
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    pairs = (x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.component") != F.col("y.component"))
                    & (F.col("x.home") != F.col("y.home")) & (F.col("x.doc_id") != F.col("y.home")) & (100 * n >= SIMILAR * m) & (100 * m >= SIMILAR * n))
             .groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
             .agg(F.count("*").alias("shared"), F.first(least_shared("x", "y")).alias("least"), F.first("x.sum_a").alias("sum_x"), F.first("y.sum_a").alias("sum_y"))
             .where("shared >= least").drop("shared", "least"))
    more = verified(pairs, docs, WORDS, SIMILAR)
    if not more.isEmpty():
        links = components(links.select(F.col("component").alias("a"), F.col("member").alias("b")).union(more))
    return (own.join(copies, ["n_shingles", "sum_a", "sum_b"], "left").join(links, F.col("first") == F.col("member"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group(read(spark, root, "documents"))
