"""Language-model scores: the difference of two cross-entropies.

A target model (trusted text) and a background model (the whole corpus) are bigram models over all
words of the corpus, with the same smoothing and the background's counts scaled to the target's size.
A document's score is the mean over its words of the target's loss minus the background's: the lower,
the more it reads like trusted text.

Words and word pairs are known by 64-bit hashes. The loss of a pair is one term of the pair and its
word, and one of the word before alone. So words are dealt out by word: one task sees all occurrences
of a word and of the pairs it ends, counts them, and returns both terms to the batch of documents that they came from, in one row per batch;
there they are added up. Words too frequent for one task, at most a fixed number, are counted
beforehand and dealt out by pair instead; pairs that are too frequent themselves are scored where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import labelled, read, sliced, stored, text_parts, whole_text

START = 0  # stands before the first word
BITS = 20  # of a hash, in the table that tells which words and pairs may be frequent
SLICE = 1 << 12
BROADCAST_ROWS = 1_000_000  # of trusted ids, about 16 MB; more are joined by a shuffle
ROWS = 1 << 15  # of a batch, so that their numbers take two bytes
LAST = np.uint64(1)  # lowest bit of a dealt pair: no word follows
PAIR_BYTES = 6  # of a dealt pair's hash; its word, dealt with it, tells the rest


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, hash of the word, hash of it with the word before, and whether it is the row's last, for every word."""
    split = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    row, found = pc.list_parent_indices(split).to_numpy().astype(np.int64), pc.list_flatten(split)
    full = pc.not_equal(found, "").to_numpy(zero_copy_only=False)
    coded, row = found.filter(pa.array(full)).dictionary_encode(), row[full]
    if not len(row):
        return row, np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, bool)
    names = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), dtype=object), categorize=False)
    word, new = names[coded.indices.to_numpy()], row[1:] != row[:-1]
    before = np.where(np.r_[True, new], np.uint64(START), np.r_[np.uint64(0), word[:-1]])
    pair = before * np.uint64(0x9E3779B97F4A7C15) + word
    pair = (pair ^ pair >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return row, word, (pair ^ pair >> np.uint64(32)) & ~LAST, np.r_[new, True]


def packed(pair: np.ndarray) -> bytes:
    """The low ``PAIR_BYTES`` bytes of each hash."""
    return pair.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PAIR_BYTES].tobytes()


def unpacked(pairs: bytes) -> np.ndarray:
    """What is left of the hashes that were packed."""
    whole = np.zeros((len(pairs) // PAIR_BYTES, 8), np.uint8)
    whole[:, :PAIR_BYTES] = np.frombuffer(pairs, np.uint8).reshape(-1, PAIR_BYTES)
    return whole.view("<u8").ravel()


def bucket(key: np.ndarray) -> np.ndarray:
    return (key >> np.uint64(64 - BITS)).astype(np.int64)


def bucket_sizes(docs: DataFrame) -> np.ndarray:
    """How many words and pairs fall into each bucket: no less than any single one of them occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BITS, np.int64)
        for batch in sliced(batches):
            _, word, pair, _ = word_pairs(batch.column("text"))
            total += np.bincount(bucket(word), minlength=1 << BITS) + np.bincount(bucket(pair), minlength=1 << BITS)
        for k, part in enumerate(total.reshape(-1, SLICE)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part], pa.list_(pa.int64()))], ["slice", "n"])

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slice": frame.slice[:1], "n": [np.sum(frame.n.to_list(), axis=0)]})

    total = np.zeros(((1 << BITS) // SLICE, SLICE), np.int64)
    for row in (docs.select("text").mapInArrow(count, "slice int, n array<long>")
                .groupBy("slice").applyInPandas(add, "slice int, n array<long>").toLocalIterator()):
        total[row.slice] = row.n
    return total.ravel()


@dataclass
class Counts:
    """Exact counts in corpus and target: of all words together, and of each frequent word or pair."""

    distinct: int
    total: tuple[int, int]
    start: tuple[int, int]
    words: np.ndarray  # rows: hash, count, count in the target; by hash
    pairs: np.ndarray

    def pair_term(self, pair: tuple, word: tuple, own: np.ndarray, weight: float = 50.0) -> np.ndarray:
        """Target loss minus background loss, without the part of the word before.

        ``pair`` and ``word`` are counts in corpus and target. An occurrence never vouches for itself:
        it is taken off the background's counts, and off the target's where ``own`` is 1, which marks
        documents of the target.
        """
        logs = []
        for seen, single, factor, less in ((pair[0], word[0], self.total[1] / self.total[0], 1), (pair[1], word[1], 1.0, own)):
            alone = ((single - less) * factor + 0.5) / (self.total[1] + 0.5 * self.distinct)
            logs.append(np.log((seen - less) * factor + weight * alone))
        return logs[0] - logs[1]

    def before_term(self, word: tuple, own: np.ndarray, weight: float = 50.0) -> np.ndarray:
        """The part of a word that another one follows."""
        return np.log(word[1] - own + weight) - np.log((word[0] - 1) * (self.total[1] / self.total[0]) + weight)


def look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each key is in the table, and its two counts or 0."""
    if not table.shape[1]:
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(table[0], keys), table.shape[1] - 1)
    known = table[0][at] == keys
    return known, *(np.where(known, n[at], np.uint64(0)).astype(np.int64) for n in table[1:])


def count_frequent(docs: DataFrame, least: int) -> Counts:
    """Exact counts; a word or pair is frequent above ``least`` occurrences and 1/16384 of all words."""
    sizes = bucket_sizes(docs.select("text"))
    frequent = max(least, int(sizes.sum()) >> 15)
    crowded = docs.sparkSession.sparkContext.broadcast(sizes > frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            target = batch.column("in_target").to_numpy(zero_copy_only=False).astype(bool)
            row, word, pair, last = word_pairs(batch.column("text"))
            some = crowded.value[bucket(pair)]
            for kind, keys, of in (("start", np.full(last.sum(), START, np.uint64), row[last]), ("word", word, row), ("pair", pair[some], row[some])):
                found, at = np.unique(keys, return_inverse=True)
                n, n_target = np.bincount(at, minlength=len(found)), np.bincount(at[target[of]], minlength=len(found))
                yield pa.RecordBatch.from_arrays([pa.array([kind] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n), pa.array(n_target)],
                                                 ["kind", "key", "n", "n_target"])

    counted = (docs.select("text", "in_target").mapInArrow(count, "kind string, key long, n long, n_target long")
               .groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")))
    listed = F.collect_list(F.when(F.col("n") > frequent, F.struct("key", "n", "n_target")))
    found = {r.kind: r for r in counted.groupBy("kind").agg(F.count("*").alias("distinct"), F.sum("n").alias("n"), F.sum("n_target").alias("n_target"),
                                                           listed.alias("frequent")).collect()}

    def table(kind: str) -> np.ndarray:
        rows = np.array(found[kind].frequent if kind in found else [], np.int64).reshape(-1, 3).T.astype(np.uint64)
        return rows[:, np.argsort(rows[0])]

    both = lambda kind: (found[kind].n, found[kind].n_target) if kind in found else (0, 0)
    return Counts(found["word"].distinct if found else 0, both("word"), both("start"), table("word"), table("pair"))


def document_losses(frame: pd.DataFrame) -> pd.DataFrame:
    """One row per document of a batch, from the losses that all parts found for it."""
    doc, at = np.unique(np.concatenate([np.cumsum(steps) for steps in frame.docs]), return_inverse=True)
    return pd.DataFrame({"doc_id": doc, "loss": np.bincount(at, np.concatenate(frame.losses.to_list()))})


def score(docs: DataFrame, labels: DataFrame, least: int = 1000) -> DataFrame:
    """doc_id, n_words and loss_difference (per word) of every document.

    All trusted labelled documents make the target; without trusted text every difference
    is 0. A null or empty text has no words and scores 0. Rows that share a doc_id are parts of one
    document; other columns are dropped. Words that occur up to ``least`` times never count as
    frequent, which only decides where they are counted.
    """
    trusted = stored(labelled(labels).where("trusted").select("doc_id", F.lit(True).alias("in_target")), "trusted")
    if trusted.count() <= BROADCAST_ROWS:  # then no text is shuffled
        trusted = F.broadcast(trusted)
    marked = (docs.select("doc_id", whole_text().alias("text")).join(trusted, "doc_id", "left")
              .select("doc_id", "text", F.coalesce("in_target", F.lit(False)).alias("in_target")))
    counts, parts = count_frequent(marked, least), text_parts(docs, 8)
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["batch", "part", "in_target", "docs", "rows", "words", "runs", "pairs", "losses"]
        longs, shorts = pa.list_(pa.int64()), pa.list_(pa.int16())
        steps = lambda ids: pa.array([np.diff(ids, prepend=0)])  # between ids: they take less room than these
        number = TaskContext.get().partitionId() << 32
        for batch in (b.slice(k, ROWS) for b in sliced(batches) for k in range(0, b.num_rows, ROWS)):
            number += 1
            row, word, pair, last = word_pairs(batch.column("text"))
            if not len(row):
                continue
            ids, target = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("in_target").to_numpy(zero_copy_only=False).astype(np.int64)
            model, own = shared.value, target[row]
            known, *single = look_up(model.words, word)
            often, *both = look_up(model.pairs, pair)
            follows = known & ~last
            loss = np.bincount(row[last], model.before_term(model.start, own[last]), batch.num_rows)
            loss += np.bincount(row[follows], model.before_term([n[follows] for n in single], own[follows]), batch.num_rows)
            loss += np.bincount(row[often], model.pair_term([n[often] for n in both], [n[often] for n in single], own[often]), batch.num_rows)
            some = int(word[0] >> np.uint64(32)) * parts >> 32  # any part will do
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([some], pa.int32()), pa.array([False]), steps(ids), *(pa.array([[]], k) for k in (shorts, longs, pa.list_(pa.int32()))), pa.array([b""]),
                                              pa.array([loss], pa.list_(pa.float64()))], names)
            row, word, pair, last, known = (x[~often] for x in (row, word, pair, last, known))
            part = (np.where(known, pair, word) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            part = part.astype(np.int64) * 2 + target[row]
            order = np.lexsort((word, part))
            row, word, pair, part = row[order], word[order], (pair | last)[order], part[order]
            edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
            for a, b in zip(edges, [*edges[1:], len(part)]):
                runs = np.flatnonzero(np.r_[True, word[a + 1:b] != word[a:b - 1]])
                there = np.bincount(row[a:b], minlength=batch.num_rows) > 0
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([part[a] // 2], pa.int32()), pa.array([bool(part[a] % 2)]), steps(ids[there]),
                                                  pa.array([(np.cumsum(there) - 1)[row[a:b]].astype(np.int16)], shorts),
                                                  pa.array([word[a:b][runs].view(np.int64)]), pa.array([np.diff(np.r_[runs, b - a]).astype(np.int32)]),
                                                  pa.array([packed(pair[a:b])]), pa.array([[]], pa.list_(pa.float64()))], names)

    def gather(frame: pd.DataFrame) -> pd.DataFrame:
        def counted(keys: np.ndarray, own: np.ndarray) -> list[np.ndarray]:
            found, at = np.unique(keys, return_inverse=True)
            return [np.bincount(x, minlength=len(found))[at] for x in (at, at[own == 1])]

        model = shared.value
        pair = unpacked(b"".join(frame.pairs))
        word = np.repeat(np.concatenate(frame.words.to_list()).view(np.uint64), np.concatenate(frame.runs.to_list()))
        own = np.repeat(frame.in_target.to_numpy().astype(np.int64), frame.rows.str.len())
        known, *single = look_up(model.words, word)
        for n, rare in zip(single, counted(word[~known], own[~known])):
            n[~known] = rare
        loss = model.pair_term(counted(pair & ~LAST ^ word, own), single, own)
        follows = ~known & (pair & LAST == 0)
        loss[follows] += model.before_term([n[follows] for n in single], own[follows])
        # Each row of the frame lists its documents once; its words name them by their place in that list.
        listed = frame.docs.str.len().to_numpy()
        first = np.r_[0, np.cumsum(listed)]
        place = np.concatenate(frame.rows.to_list()).astype(np.int64) + np.repeat(first[:-1], frame.rows.str.len())
        losses = np.bincount(place, loss, first[-1])
        losses[np.repeat(frame.losses.str.len().to_numpy() > 0, listed)] += np.concatenate(frame.losses.to_list())
        return pd.DataFrame({"batch": frame.batch, "docs": frame.docs, "losses": np.split(losses, first[1:-1])})

    sizes = docs.select("doc_id", F.regexp_count(whole_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_words"), F.lit(0.0).alias("loss"))
    if counts.total[1]:
        dealt = marked.mapInArrow(deal, "batch long, part int, in_target boolean, docs array<long>, rows array<short>, words array<long>, runs array<int>, pairs binary, losses array<double>")
        losses = (dealt.groupBy("part").applyInPandas(gather, "batch long, docs array<long>, losses array<double>")
                  .groupBy("batch").applyInPandas(document_losses, "doc_id long, loss double"))
        sizes = sizes.union(losses.select("doc_id", F.lit(0).cast("long"), "loss"))
    return (sizes.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("loss").alias("loss"))
            .select("doc_id", "n_words", (F.col("loss") / F.greatest("n_words", F.lit(1))).alias("loss_difference")))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Cross-entropy difference of every document."""
    return score(read(spark, root, "documents"), read(spark, root, "labels"))
