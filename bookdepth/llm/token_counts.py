"""Token counts per document without tokenising any text twice.

A white-space-delimited word is a pre-token unit: the tokenizer never joins text across white space.
Its pieces are counted once per distinct word of the corpus; the counts are then joined to the words'
frequencies in each document and summed. No list of token ids is ever kept.

Words are dealt out by word, so one task counts and joins all occurrences of its words. The most common
ones would be most of that traffic and crowd single tasks; their counts are known to all tasks from the
start, from a list of bounded length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import read, sliced, whole_text


@lru_cache(maxsize=1)
def load(tokenizer: str):
    """The tokenizer, loaded once per Python process: the memory of dropped ones does not all come back."""
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(tokenizer)
    model.no_truncation()
    model.no_padding()
    return model


def pieces(found: list[str], model) -> np.ndarray:
    """The number of tokens of every word."""
    return np.array([len(e.ids) for k in range(0, len(found), 5000)
                     for e in model.encode_batch_fast(found[k:k + 5000], add_special_tokens=False)], np.int64)


def common_words(docs: DataFrame, look_at: int, most: int) -> list[str]:
    """Up to ``most`` frequent words of ``look_at`` documents. Which ones only matters for speed."""
    counts = Counter(word for row in docs.select(F.substring(whole_text(), 1, 10_000)).take(look_at) for word in row[0].split())
    return [word for word, _ in counts.most_common(most)]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, look_at: int = 1000, most: int = 20_000) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every document.

    ``tokenizer`` is the path of a tokenizer's JSON file. A null or empty text has no bytes and no
    tokens. Rows that share a doc_id are parts of one document and are added up; other columns are
    dropped.
    """
    common = common_words(docs, look_at, most)
    shared = docs.sparkSession.sparkContext.broadcast((common, pieces(common, load(tokenizer))))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokens in common words per document (no word), and each other word's frequency in it."""
        known, sizes = pa.array(shared.value[0], pa.string()), np.r_[shared.value[1], 0]
        for batch in sliced(batches):
            split = pc.ascii_split_whitespace(batch.column("text"))
            doc, found = pc.list_parent_indices(split).to_numpy(), pc.list_flatten(split)
            at = pc.fill_null(pc.index_in(found, known), -1).to_numpy()
            sure = np.bincount(doc, sizes[at], batch.num_rows).astype(np.int64)
            n_bytes = pc.binary_length(batch.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows, pa.string()), batch.column("doc_id"), n_bytes, pa.array(sure)],
                                             ["word", "doc_id", "n_bytes", "n"])
            rest = (at < 0) & pc.not_equal(found, "").to_numpy(zero_copy_only=False)
            coded = found.filter(pa.array(rest)).dictionary_encode()
            key, n = np.unique(coded.indices.to_numpy().astype(np.int64) * batch.num_rows + doc[rest], return_counts=True)
            word, row = np.divmod(key, max(1, batch.num_rows))
            yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(word)), batch.column("doc_id").take(pa.array(row)),
                                              pa.array(np.zeros(len(n), np.int64)), pa.array(n.astype(np.int64))], ["word", "doc_id", "n_bytes", "n"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokens per document in the words of one part, each word being counted when first met."""
        counted: dict[str, int] = {}
        model = load(tokenizer)
        for batch in batches:
            coded = batch.column("word").dictionary_encode()  # no word: n is a number of tokens
            met = coded.dictionary.to_pylist()
            new = [w for w in met if w not in counted]
            counted.update(zip(new, pieces(new, model).tolist()))
            sizes = np.array([*(counted[w] for w in met), 1], np.int64)
            tokens = sizes[pc.fill_null(coded.indices, -1).to_numpy()] * batch.column("n").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    dealt = docs.select("doc_id", whole_text().alias("text")).mapInArrow(frequencies, "word string, doc_id long, n_bytes long, n long")
    part = F.when(F.col("word").isNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("word"))
    return (dealt.repartition(part).mapInArrow(join, "doc_id long, n_bytes long, n_tokens long")
            .groupBy("doc_id").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document with the lower-casing word BPE vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
