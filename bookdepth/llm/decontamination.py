"""Benchmark decontamination: find training passages that hold benchmark items.

The items form a BM25 inverted index whose postings lie in blocks of items. Every passage of every
document is a query. The sum of each term's largest impact in a block bounds the score of all items
in it, so only blocks whose bound reaches the threshold are scored (block-max WAND). Every item that
scores above the threshold is then verified by its word sequences: the passage must hold most of the
question and of the answer. Words are runs of letters and digits, so the symbols around them do not
matter; in scripts written without spaces every character is a word. The few items without any word are
looked up as they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import read, sliced, whole_text

BLOCK = 8
SEQUENCE = 5
# Scripts that put no spaces between words.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


@dataclass
class Index:
    """Items as word lists, and postings by block of items: a table of the block's terms by its items.

    Impacts are shares of an item's own score.
    """

    ids: list[int]
    questions: list[list[str]]
    answers: list[list[str]]
    terms: pa.Array
    blocks: list[tuple[np.ndarray, np.ndarray]]  # the block's terms; their impacts on its items
    bounds: np.ndarray  # terms x blocks: the largest impact in the block
    longest: int


def word_lists(texts: pa.Array) -> pa.ListArray:
    """Lower-case words of each text, and empty strings at its ends."""
    words = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}]+", " ")
    return pc.ascii_split_whitespace(pc.replace_substring_regex(words, UNSPACED, r" \1 "))


def item_words(text: str) -> list[str]:
    return [w for w in word_lists(pa.array([text], pa.string()))[0].as_py() if w]


def build_index(rows: list[tuple[int, str]], k1: float = 1.2, b: float = 0.75) -> Index:
    """Index of the items in ``rows``, all of which have words."""
    counts = [Counter(item_words(t)) for _, t in rows]
    sizes = np.array([sum(c.values()) for c in counts])
    held = Counter(w for c in counts for w in c)
    terms = sorted(held)
    at = {w: k for k, w in enumerate(terms)}
    found = []
    for item, c in enumerate(counts):
        norm = k1 * (1 - b + b * sizes[item] / sizes.mean())
        impact = {w: np.log(1 + (len(counts) - held[w] + 0.5) / (held[w] + 0.5)) * n * (k1 + 1) / (n + norm) for w, n in c.items()}
        total = sum(impact.values())
        found += [(at[w], item, x / total) for w, x in impact.items()]
    found.sort()
    term, items, impacts = (np.array(x) for x in zip(*found))
    bounds = np.zeros((len(terms), -(-len(rows) // BLOCK)))
    np.maximum.at(bounds, (term, items // BLOCK), impacts)
    blocks = []
    for block in range(bounds.shape[1]):
        own = items // BLOCK == block
        held_terms, at_row = np.unique(term[own], return_inverse=True)
        table = np.zeros((len(held_terms) + 1, BLOCK))  # the last row is for terms of other blocks
        table[at_row, items[own] % BLOCK] = impacts[own]
        blocks.append((held_terms, table))
    questions, answers = [], []
    for _, text in rows:  # the last sentence is the answer; a single sentence is both
        cut = [m.end() for m in re.finditer(r"[.?!:]\s+(?=\S)|[。？！：]\s*(?=\S)", text)]
        parts = [item_words(text[:cut[-1]]), item_words(text[cut[-1]:])] if cut else [[]]
        questions.append(parts[0] if all(parts) else item_words(text))
        answers.append(parts[-1] if all(parts) else item_words(text))
    return Index([i for i, _ in rows], questions, answers, pa.array(terms), blocks, bounds, int(sizes.max()))


def share_held(part: list[str], passage: set[tuple[str, ...]], words: set[str]) -> float:
    """Share of the part's word sequences in the passage; of its words where it is shorter than one."""
    if len(part) < SEQUENCE:
        return sum(w in words for w in part) / max(1, len(part))
    runs = list(zip(*(part[k:] for k in range(SEQUENCE))))
    return sum(r in passage for r in runs) / len(runs)


def search(index: Index, batch: pa.RecordBatch, threshold: float, overlap: float) -> Iterator[tuple]:
    """(row, item, score, question share, answer share) for the documents of one batch."""
    split = word_lists(batch.column("text"))
    row, words = pc.list_parent_indices(split).to_numpy().astype(np.int64), pc.list_flatten(split)
    term = pc.fill_null(pc.index_in(words, index.terms), -1).to_numpy()
    first = np.searchsorted(row, np.arange(batch.num_rows))
    known = np.flatnonzero(term >= 0)
    if not len(known):
        return
    # Passages are twice as long as the longest item and start every half passage: each run of words
    # as long as an item lies whole in one of them. A word is in its passage and the one before.
    step = index.longest
    near = (known - first[row[known]]) // step
    width = int(near.max()) + 2
    passage = np.concatenate([row[known] * width + near + 1, row[known] * width + near])
    n_terms = len(index.terms)
    key = np.unique(passage * n_terms + np.tile(term[known], 2))
    passage, term = np.divmod(key, n_terms)
    edges = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    ends = np.r_[edges[1:], len(passage)]
    best: dict[tuple[int, int], tuple] = {}
    for block, (terms, table) in enumerate(index.blocks):
        likely = np.flatnonzero(np.add.reduceat(index.bounds[term, block], edges) >= threshold)
        for some in np.array_split(likely, 1 + len(likely) // 5000) if len(likely) else []:
            sizes = (ends - edges)[some]
            starts = np.cumsum(sizes) - sizes
            wanted = term[np.repeat(edges[some] - starts, sizes) + np.arange(sizes.sum())]
            row_of = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
            row_of = np.where(terms[row_of] == wanted, row_of, len(terms))
            scores = np.add.reduceat(table[row_of], starts)
            for k, scored in zip(some[(scores >= threshold).any(axis=1)], scores[(scores >= threshold).any(axis=1)]):
                hits = [(block * BLOCK + int(i), float(scored[i])) for i in np.flatnonzero(scored >= threshold)]
                doc, part = divmod(int(passage[edges[k]]), width)
                stop = first[doc + 1] if doc + 1 < len(first) else len(words)
                start = int(first[doc]) + max(0, part - 1) * step
                text = words.slice(start, max(0, min(int(stop), int(first[doc]) + (part + 1) * step) - start)).to_pylist()
                runs, single = set(zip(*(text[j:] for j in range(SEQUENCE)))), set(text)
                for item, s in hits:
                    q, a = share_held(index.questions[item], runs, single), share_held(index.answers[item], runs, single)
                    if min(q, a) >= overlap and s > best.get((doc, item), (0,))[0]:
                        best[doc, item] = (s, q, a)
    for (doc, item), found in best.items():
        yield doc, index.ids[item], *found


def search_symbols(items: list[tuple[int, str]], batch: pa.RecordBatch) -> Iterator[tuple]:
    """The same for items without words, which must stand between white space."""
    for item, text in items:
        pattern = r"(?:^|[\s\pZ])" + r"[\s\pZ]+".join(map(re.escape, text.split())) + r"(?:[\s\pZ]|$)"
        for doc in np.flatnonzero(pc.match_substring_regex(batch.column("text"), pattern).to_numpy(zero_copy_only=False)):
            yield int(doc), item, 1.0, 1.0, 1.0


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.6, block: int = 1_000) -> DataFrame:
    """Pairs of document and benchmark item it holds: doc_id, item_id, score, question_held, answer_held.

    Case, white space and the symbols around words do not matter. The benchmark is indexed ``block`` items at a time, which
    bounds what a task holds; each block is searched by all documents. Null and empty texts match
    nothing; repeated rows are found each; other columns are dropped.
    """
    spark, schema = docs.sparkSession, "doc_id long, item_id long, score double, question_held double, answer_held double"
    items = [(r[0], r[1]) for r in benchmark.select("item_id", "text").where("text IS NOT NULL").orderBy("item_id", "text").toLocalIterator() if r[1].split()]
    found = spark.createDataFrame([], schema)
    for k in range(0, len(items), block):
        some = [x for x in items[k:k + block] if item_words(x[1])]
        symbols = [x for x in items[k:k + block] if not item_words(x[1])]
        shared = spark.sparkContext.broadcast((build_index(some) if some else None, symbols))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches):
                index, symbols = shared.value
                hits = [*(search(index, batch, threshold, overlap) if index else ()), *search_symbols(symbols, batch)]
                if hits:
                    row, *rest = zip(*hits)
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(rest[0], pa.int64()),
                                                      *(pa.array(x, pa.float64()) for x in rest[1:])],
                                                     ["doc_id", "item_id", "score", "question_held", "answer_held"])

        found = found.union(docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, schema))
    return found


def benchmark_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))
