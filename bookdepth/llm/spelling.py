"""Spelling variants: words one edit apart from a much more frequent one.

Words become vectors that count their letters by group, and the vectors a trie: each level holds the count of
one more group. One inserted, deleted or replaced letter changes a vector by a surplus of one, a deficit of one,
or one of each, so a depth-first search with that budget meets every near word. The words at its leaves are compared.

The trie is cut below its first levels (the word's length and some counts). Every subtree is one group of rows,
together with the words whose budget lets them in; deeper cuts keep subtrees small as the vocabulary grows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookdepth.llm.common import sliced, stored, whole_text

RUN = re.compile("[A-Za-zÀ-ÿ]+")
# Letters by group, about equally frequent in English text; other letters are dealt by code point.
GROUPS = ["e", "t", "ax", "oj", "iq", "nz", "sk", "rv", "hb", "ly", "dg", "cw", "up", "mf"]
GROUP_OF = np.arange(256) % len(GROUPS)
for _k, _letters in enumerate(GROUPS):
    GROUP_OF[[ord(x) for x in _letters]] = _k
SUBTREE = 100_000  # words that a subtree may hold before the trie is cut one level deeper
HELD = 500_000  # distinct words that a task counts before it passes them on
LETTERS = 1 << 22  # compared at once
TEXT = {"word": object}  # Arrow takes plain strings in one piece, pandas' own string columns in several


def count_words(docs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """word and n, its occurrences in all texts, of words with enough letters and occurrences.

    Words are runs of Latin letters, A to Z in lower case. A null text has none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in sliced(batches):
            for text in pc.ascii_lower(batch.column("text")):
                total.update(RUN.findall(text.as_py()))
                if len(total) > HELD:
                    yield counted(total)
                    total.clear()
        yield counted(total)

    def counted(total: Counter[str]) -> pa.RecordBatch:
        kept = [(w, n) for w, n in total.items() if len(w) >= shortest]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    return (docs.select(whole_text().alias("text")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def letters(words: pd.Series, length: int) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    return np.array(words.tolist(), dtype=f"U{length}").view(np.uint32).reshape(len(words), length)


def vectors(codes: np.ndarray) -> np.ndarray:
    """Letters of each group in every word."""
    group = GROUP_OF[codes & 255]
    return np.stack([(group == k).sum(1) for k in range(len(GROUPS))], axis=1)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of ``long`` are one edit from those of ``short``, which are as long or one letter shorter."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    before = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return before + after >= short.shape[1]


def search(tree: np.ndarray, asked: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> Iterator[tuple[np.ndarray, range]]:
    """Depth-first search for all words asked at once: (rows of ``asked``, rows of ``tree``) that meet at a leaf.

    ``tree`` is sorted by its columns, the trie's levels. The budgets say how much more, or less, of one group's
    letters a word of the tree may still have.
    """
    stack = [(0, 0, len(tree), np.arange(len(asked)), surplus, deficit)]
    while stack:
        level, low, high, rows, more, less = stack.pop()
        if level == tree.shape[1] or (high - low) * len(rows) <= 64:
            yield rows, range(low, high)
            continue
        column, wanted = tree[low:high, level], asked[rows, level]
        edges = [0, *(np.flatnonzero(np.diff(column)) + 1), high - low]
        for a, b in zip(edges, edges[1:]):
            change = int(column[a]) - wanted
            fits = (change == 0) | ((change == 1) & more) | ((change == -1) & less)
            if fits.any():
                change = change[fits]
                stack.append((level + 1, low + a, low + b, rows[fits], more[fits] & (change != 1), less[fits] & (change != -1)))


def visits(depth: int) -> Iterator[tuple[int, tuple[int, ...], int, int]]:
    """The subtrees that a word asks: change in length, changes of the first counts, surplus and deficit left.

    A pair of different length is sought from the shorter word, any other from the word that has more of the first
    group in which the first counts differ. Only words of one subtree and length seek each other.
    """
    changed = lambda *by: tuple(sum(v for at, v in by if at == k) for k in range(depth))
    yield 1, changed(), 1, 0
    yield 0, changed(), 1, 1
    for k in range(depth):
        yield 1, changed((k, 1)), 0, 0
        yield 0, changed((k, -1)), 1, 0
        for later in range(k + 1, depth):
            yield 0, changed((k, -1), (later, 1)), 0, 0


def dealt(words: DataFrame, depth: int, ask: bool = True) -> DataFrame:
    """Every word in its subtree (surplus -1) and, to ``ask``, in those that its budget reaches."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, part in frame.groupby(frame.word.str.len()):
                first = vectors(letters(part.word, length))[:, :depth]
                for longer, change, surplus, deficit in [(0, (0,) * depth, -1, 0), *(visits(depth) if ask else [])]:
                    counts = first + np.array(change, int)
                    real = (counts >= 0).all(1)
                    keys = [f"{length + longer}:" + ",".join(map(str, row)) for row in counts[real].tolist()]
                    yield part[real].assign(subtree=keys, surplus=surplus, deficit=deficit).astype(TEXT | {"subtree": object})

    return words.select("word", "n").mapInPandas(run, "word string, n long, subtree string, surplus int, deficit int")


def near_in_subtree(depth: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For the words of a subtree and those that ask it: how many near words they meet there, and the most frequent."""
    def compare(x: pd.DataFrame, own: np.ndarray, y: pd.DataFrame, codes: np.ndarray) -> pd.DataFrame:
        near = one_edit(own, codes)
        x, y = x[near], y[near]
        once = ((x.surplus + x.deficit).to_numpy() < 2) | (x.word.to_numpy() < y.word.to_numpy())
        x, y = x[once], y[once]
        return pd.DataFrame({"word": np.r_[x.word, y.word], "form": np.r_[y.word, x.word], "form_n": np.r_[y.n, x.n]})

    def run(group: pd.DataFrame) -> pd.DataFrame:
        here, found = group[group.surplus < 0], [pd.DataFrame({"word": [], "form": [], "form_n": []}).astype({"form_n": int})]
        if len(here):
            codes = letters(here.word, len(here.word.iloc[0]))
            counts = vectors(codes)
            order = np.lexsort(counts.T[::-1])
            here, codes, tree = here.iloc[order], codes[order], counts[order][:, depth:]
            asking = group[group.surplus >= 0]
            for length, asked in asking.groupby(asking.word.str.len()):
                own, left, right, held = letters(asked.word, length), [], [], 0
                for rows, leaf in chain(search(tree, vectors(own)[:, depth:], asked.surplus.to_numpy() == 1, asked.deficit.to_numpy() == 1), [([], [])]):
                    left.append(np.repeat(rows, len(leaf)))
                    right.append(np.tile(leaf, len(rows)))
                    held += len(left[-1]) * length
                    if held > LETTERS or not len(rows):
                        x, y = np.concatenate(left).astype(int), np.concatenate(right).astype(int)
                        found.append(compare(asked.iloc[x], own[x], here.iloc[y], codes[y]))
                        left, right, held = [], [], 0
        near = pd.concat(found).sort_values(["word", "form_n", "form"], ascending=[True, False, True])
        near["n_near"] = near.groupby("word")["form"].transform("size")
        return near.drop_duplicates("word")[["word", "n_near", "form", "form_n"]].astype(TEXT | {"form": object})

    return run


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, and the most frequent near word (form, form_n; ties: the first in code-point order)."""
    depth = 2
    while depth < len(GROUPS) - 1 and (dealt(words, depth, ask=False).groupBy("subtree").count().agg(F.max("count")).first()[0] or 0) > SUBTREE:
        depth += 1
    return (dealt(words, depth).groupBy("subtree").applyInPandas(near_in_subtree(depth), "word string, n_near long, form string, form_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form", "form_n")).alias("best"))
            .select("word", "n_near", "best.form", "best.form_n"))


def group_variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n for a table of distinct words and their numbers of occurrences, n.

    A word's form is its most frequent near word, if that occurs at least ``factor`` times as often. The root is
    the last word on the way from form to form; a word without a form is its own root.
    """
    words = stored(words.select("word", "n"), "words")
    known = words.join(near_words(words), "word", "left").withColumn("has", F.col("form_n") >= factor * F.col("n"))
    known = stored(known.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("has"), F.col("form")).alias("form"),
                                F.when(F.col("has"), F.col("form_n")).alias("form_n")), "forms")
    # Each step on the way multiplies n, so its length is bounded; each join below doubles the steps made.
    most = known.agg(F.max("n")).first()[0] or 1
    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, factor)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
