"""Quality rules: fixed text checks, then a hashed n-gram log-likelihood ratio for every document.

Two multinomials over hashed words and pairs of neighbouring words are compared: one of text labelled as trusted,
one of the whole corpus. A document's ratio is the mean over its words, so long and short texts share one threshold.
Documents are dealt to folds, and the trusted text of a document's own fold is left out of its ratio: none vouches for
itself, so all labels serve both the fit and the threshold. Everything runs as DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import best_cut, labelled, read, stored, whole_text, words

BUCKETS = 1 << 15  # one half for words, one for pairs
FOLDS = 5
BROADCAST_ROWS = 1_000_000  # of trusted ids, about 16 MB; more are joined by a shuffle
SYMBOLS = r"[#*$%&|<>]"


def fold() -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS))


def ngram_buckets(tokens: str) -> Column:
    """The buckets of every word, alone and with the next one; the last word pairs with the end of the text."""
    half = F.lit(BUCKETS // 2)
    return F.concat(F.transform(tokens, lambda word: F.pmod(F.xxhash64(word), half).cast("int")),
                    F.transform(tokens, lambda word, i: (half + F.pmod(F.xxhash64(word, F.get(tokens, i + 1)), half)).cast("int")))


def fit_ratio(docs: DataFrame, known: DataFrame, smoothing: float = 4.0) -> list[float]:
    """log(trusted / raw) per fold and bucket, without the fold's own trusted text; zero where no trusted text is left.

    ``smoothing`` is added to the trusted count of a bucket and to the count expected from raw text.
    ``known`` holds doc_id and trusted of every labelled document.
    """
    trusted = known.where("trusted").select("doc_id", fold().alias("fold"))
    if trusted.count() <= BROADCAST_ROWS:  # then no text is shuffled
        trusted = F.broadcast(trusted)
    counts = (docs.select("doc_id", whole_text().alias("text")).join(trusted, "doc_id", "left")
              .select("fold", words(F.col("text")).alias("tokens"))
              .select("fold", F.explode(ngram_buckets("tokens")).alias("bucket"))
              .groupBy("bucket", "fold").count().collect())  # at most one row per bucket and fold, and one for other text
    raw, target = [0] * BUCKETS, [[0] * BUCKETS for _ in range(FOLDS)]
    for bucket, own, n in counts:
        raw[bucket] += n
        if own is not None:
            target[own][bucket] = n
    every, n_raw = [sum(n) for n in zip(*target)], sum(raw)
    ratio = []
    for own in target:
        rest = [n - m for n, m in zip(every, own)]
        share = sum(rest) / max(n_raw, 1)
        ratio += [math.log((m + smoothing) / (n * share + smoothing)) if share else 0.0 for m, n in zip(rest, raw)]
    return ratio


def repeated_words(n_words: str, tokens: str) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Each window becomes one long: its hash above its position, so one sort puts equal windows side by
    side. The position takes only the bits that the text's length needs.
    """
    bits = F.length(F.bin(F.col(n_words)))
    window = F.transform(
        F.when(F.col(n_words) >= 3, F.sequence(F.lit(0), F.col(n_words).cast("int") - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.call_function("shiftleft", F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)),
                                  bits).bitwiseOR(i.cast("long")))
    return F.sort_array(window)


def _covered(keys: str, n_words: str) -> Column:
    bits = F.length(F.bin(F.col(n_words)))
    window = lambda x: F.call_function("shiftrightunsigned", x, bits)
    twice = F.filter(keys, lambda x, i: F.coalesce(window(x) == window(F.get(keys, i - 1)), F.lit(False))
                     | F.coalesce(window(x) == window(F.get(keys, i + 1)), F.lit(False)))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    at = F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(mask)))
    start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(at, start, lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3).cast("long"), p - a["last"])).alias("n")),
                       lambda a: a["n"])


def measure(docs: DataFrame, ratio: list[float]) -> DataFrame:
    """The fixed checks and the mean log ratio of every document."""
    # The fitted numbers, eight characters each, in one binary literal: planning stays quick, as it
    # does not with an array literal of this length, and a look-up is a slice.
    table = F.lit(bytearray("".join(f"{x:8.4f}" for x in ratio), "ascii"))
    weight = lambda bucket: F.call_function("substring", table, (F.col("first_bucket") + bucket) * 8 + 1, F.lit(8)).cast("string").cast("double")
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    tokens = (docs.select("doc_id", whole_text().alias("text"))
              .select("doc_id", words(F.col("text")).alias("tokens"),
                      F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"), lines.alias("lines"))
              .select("doc_id", "tokens", "n_symbols", (fold() * BUCKETS).cast("int").alias("first_bucket"), F.size("tokens").cast("long").alias("n_words"),
                      (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")))
    return (tokens.select(
                "doc_id", "n_words", F.aggregate("tokens", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
                "n_symbols", "n_dup_lines", repeated_words("n_words", "tokens").alias("windows"),
                F.aggregate(ngram_buckets("tokens"), F.lit(0.0), lambda a, b: a + weight(b)).alias("log_ratio"))
            # A one-row generator: filters on the measures stay above it instead of being pushed below,
            # which would copy the whole computation into every reference.
            .select(F.inline(F.array(F.struct(
                "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                _covered("windows", "n_words").alias("n_repeat_words"),
                (F.col("log_ratio") / F.greatest("n_words", F.lit(1))).alias("mean_log_ratio"))))))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures of every document with base_failed and the verdict ``kept``.

    All labelled documents shape the trusted multinomial and the threshold, which best parts trusted from other
    documents. Without labels only the fixed checks decide. A null or empty text has no words and fails; repeated
    rows are judged one by one; other columns of ``docs`` are ignored.
    """
    known = stored(labelled(labels), "labelled")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(measure(docs, fit_ratio(docs, known)).withColumn("base_failed", base_failed), "measures")
    least = best_cut(measured.where("NOT base_failed").join(known, "doc_id"), "mean_log_ratio")
    verdict = F.lit(True) if least is None else F.col("mean_log_ratio") >= F.lit(least)
    return measured.withColumn("kept", ~F.col("base_failed") & verdict)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(read(spark, root, "documents"), read(spark, root, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "mean_log_ratio")
