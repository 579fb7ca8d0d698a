"""Quality classifier by importance resampling of documents.

Two generative models over hashed byte n-grams are fitted, one of text labelled as trusted and one of
the whole corpus. A document's log weight is the log ratio of its likelihoods. As the n-grams of a text
are far from independent, a long one counts as no more than a fixed number of them; otherwise a page of
text would weigh hundreds, and the draw would be a fixed cut. Gumbel noise added to the log weights turns "take the k largest" into sampling without replacement in proportion to the
weights. The noise comes from the document's id, so reruns draw the same documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import best_cut, labelled_sample, read, sliced, stored, whole_text

BUCKETS = 1 << 16
ORDER = 4


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte n-grams of the texts, one after another, and where each text starts.

    Texts are joined with ``ORDER`` zero bytes, so that n-grams never mix texts and none is empty.
    """
    raw = [t + b"\0" * ORDER for t in texts.cast(pa.binary()).to_pylist()]
    data = np.frombuffer(b"".join(raw) + b"\0" * ORDER, dtype=np.uint8).astype(np.uint32)
    n = len(data) - ORDER
    gram = data[:n] | data[1:n + 1] << 8 | data[2:n + 2] << 16 | data[3:n + 3] << 24
    starts = np.concatenate([[0], np.cumsum([len(r) for r in raw])[:-1]]).astype(np.int64)
    return (gram * np.uint32(2654435761)) >> np.uint32(16), starts


def fit_ratio(docs: DataFrame, sample: DataFrame, smoothing: float = 4.0) -> np.ndarray:
    """log(trusted / raw) per bucket, counted over every document; zeros without trusted text.

    ``smoothing`` is added to a bucket's count in trusted text and to the count expected from raw
    text, so n-grams too rare to tell the two apart weigh next to nothing.
    """
    trusted = sample.where("trusted AND NOT held_out").select("doc_id", F.lit(True).alias("in_target"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in sliced(batches):
            text = batch.column("text")
            for k, part in enumerate((text, text.filter(batch.column("in_target")))):
                if len(part):
                    totals[k] += np.bincount(hashed_ngrams(part)[0], minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *(pa.array(t[seen]) for t in totals)], ["bucket", "n", "n_target"])

    counts = (docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(trusted), "doc_id", "left")
              .select("text", F.coalesce("in_target", F.lit(False)).alias("in_target"))
              .mapInArrow(count, "bucket int, n long, n_target long")
              .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")).toPandas())
    ratio, n, n_target = np.zeros(BUCKETS), counts.n.sum(), counts.n_target.sum()  # one row per bucket at most
    if n_target:
        expected = counts.n.to_numpy() * (n_target / n)
        ratio[counts.bucket] = np.log((counts.n_target.to_numpy() + smoothing) / (expected + smoothing))
    return ratio


def log_weights(docs: DataFrame, ratio: np.ndarray, evidence: int = 100) -> DataFrame:
    """doc_id and log_weight of every row; an empty or null text weighs 0, its likelihoods being equal.

    A text of more n-grams than ``evidence`` weighs as much as so many of its average ones.
    """
    table = docs.sparkSession.sparkContext.broadcast(ratio)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            grams, starts = hashed_ngrams(batch.column("text"))
            total = np.add.reduceat(table.value[grams], starts)
            total *= np.minimum(1, evidence / np.diff(np.r_[starts, len(grams)]))
            total[pc.equal(batch.column("text"), "").to_numpy(zero_copy_only=False)] = 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total)], ["doc_id", "log_weight"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(score, "doc_id long, log_weight double")


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 1000) -> float | None:
    """The k-th largest value: finer and finer bins are counted until few values are left to sort."""
    low, high, n = df.agg(F.min(column), F.max(column), F.count(column)).first()
    if not n or k <= 0:
        return None
    k = min(k, n)
    while n > bins and high > low:
        at = F.least(F.floor((F.col(column) - low) * (bins / (high - low))), F.lit(bins - 1))
        counts = (df.where(F.col(column).between(low, high)).groupBy(at.alias("bin"))
                  .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect())
        for row in sorted(counts, key=lambda r: -r.bin):
            if k <= row.n:
                break
            k -= row.n
        low, high, n = row.low, row.high, row.n
    if high == low:
        return low
    return sorted((r[0] for r in df.where(F.col(column).between(low, high)).select(column).collect()), reverse=True)[k - 1]


def resample(docs: DataFrame, labels: DataFrame, size: int | None = None, max_labels: int = 20_000,
             seed: int = 0) -> DataFrame:
    """Draw ``size`` documents: doc_id, log_weight and priority (log weight plus Gumbel noise).

    At most ``max_labels`` labelled documents shape the target model. Without ``size``, as many are
    drawn as have at least the log weight that best parts trusted from other documents among the
    held-out labels; without labels every document is drawn. Rows that tie with the last one drawn
    are drawn too, so repeated rows stay or go together.
    """
    sample = labelled_sample(labels, max_labels)
    weights = log_weights(docs, fit_ratio(docs, sample))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = stored(weights.withColumn("priority", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    if size is None:
        least = best_cut(scored.join(F.broadcast(sample.where("held_out")), "doc_id"), "log_weight")
        size = scored.count() if least is None else scored.where(F.col("log_weight") >= least).count()
    cut = kth_largest(scored, "priority", size)
    return scored.where(F.lit(False) if cut is None else F.col("priority") >= cut)


def quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """The documents drawn by importance resampling towards trusted text."""
    return resample(read(spark, root, "documents"), read(spark, root, "labels"))
