"""Filter audit, spelling variants and circulant MinHash against brute-force versions, on small rows made up here."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from bookdepth.llm import circulant_minhash, filter_audit, spelling
from bookdepth.llm.language_model import document_losses, packed, unpacked

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abdeginorst", k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 120).split()
    near = []
    for k in range(30):  # one group of near copies, some too far from all others
        words, r = list(base), random.Random(k)
        for at in r.sample(range(120), k % 9):
            words[at] = f"new{k}x{at}"
        near.append(" ".join(words))
    texts = [*near, near[0], near[0].upper(), None, "", "one two", "One  two", "a", "x$ " * 60, "WORD " * 70, prose(5, 9000), "é" * 40, prose(6, 60), prose(6, 60)]
    return [(k, t, ["a", None, "", "hot", "hot"][k % 5], "clash") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, hash string").repartition(4)


def test_circulant_minhash_equals_all_pairs(docs, rows):
    sets = {}
    for k, text, *_ in rows:
        w = WORD.findall((text or "").lower())
        sets[k] = set(zip(w, w[1:], w[2:])) if len(w) >= 3 else {tuple(w)} - {()}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in circulant_minhash.deduplicate(docs).collect()}
    assert got == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}
    assert circulant_minhash.deduplicate(docs.limit(0)).count() == 0


def test_filter_audit_equals_filtering_in_every_order(spark, docs, rows):
    marks = {k: (k % 4 // 2, int(k % 3 == 1)) for k in range(0, 40, 2)}
    labels = spark.createDataFrame([(k, *x) for k, x in marks.items()] + [(4, 0, None)], "doc_id long, quality int, toxic int")
    first, parts, want = {}, {}, {}
    for k, text, source, _ in rows:
        text = text or ""
        w = WORD.findall(text)
        fails = (len(w) < 50, 100 * len(set(w)) < 65 * len(w), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), first.setdefault(text, k) < k)
        good, toxic = marks.get(k, (0, 0))
        parts.setdefault(source or "", []).append((fails, good == 1, toxic == 1))
    for part, all_rows in parts.items():
        for order in permutations(range(5)):
            left = all_rows
            for step, k in enumerate(order, 1):
                gone, left = [r for r in left if r[0][k]], [r for r in left if not r[0][k]]
                fail = [r for r in all_rows if r[0][k]]
                want[part, "".join("ABCDE"[x] for x in order), step] = (len(left), len(gone), len(fail) - len(gone), sum(sum(r[0]) == 1 for r in fail),
                                                                     sum(r[1] for r in gone), sum(r[2] for r in gone))
    got = filter_audit.audit(docs, labels).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in got} == want and len(got) == len(want)
    for part in parts:  # the shares of the filters add up to what all of them remove
        one = [r for r in got if (r.part, r.filter_order) == (part, "ABCDE")]
        assert sum(r.shapley for r in one) == 120 * sum(r.removed for r in one)
    assert filter_audit.audit(docs.limit(0), labels).count() == 0


def test_spelling_variants_equal_all_pairs(spark, monkeypatch):
    r = random.Random(3)
    words = {"".join(r.choices("abe", k=r.randint(6, 8))): r.choice([5, 6, 40, 300, 2000]) for _ in range(400)}
    words |= {"straße": 9, "strasse": 50, "x" * 3000: 5, "x" * 2999: 30}
    near = {w: [v for v in words if v != w and abs(len(v) - len(w)) < 2 and any(
        v[:k] + v[k + (len(v) >= len(w)):] == w[:k] + w[k + (len(w) >= len(v)):] for k in range(max(len(v), len(w))))] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 5 * words[w] else None for w, v in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    want = {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    for subtree in (100_000, 40):  # with the trie cut at its first levels, and deeper
        monkeypatch.setattr(spelling, "SUBTREE", subtree)
        assert {x.word: (x.form, x.root, x.n, x.n_near, x.form_n) for x in spelling.group_variants(table).collect()} == want
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([(1, "Apples, apples! ÄPFEL-apples"), (2, None), (3, "apples apples short"), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.count_words(docs).collect()] == [("apples", 5)]


def test_losses_of_all_parts_give_one_row_per_document():
    # Made-up losses: two parts saw documents 5 and 9 of one batch, a third part only 9; ids are kept as steps.
    frame = pd.DataFrame({"batch": [1, 1, 1], "docs": [np.array([5, 4]), np.array([5, 4]), np.array([9])],
                          "losses": [np.array([1.0, 2.0]), np.array([0.5, 0.25]), np.array([4.0])]})
    assert document_losses(frame).values.tolist() == [[5, 1.5], [9, 6.25]]


def test_dealt_pairs_keep_their_low_six_bytes():
    pairs = np.array([0, 1, 0x0102030405060708, 2**64 - 1], np.uint64)
    assert len(packed(pairs)) == 24 and unpacked(packed(pairs)).tolist() == [0, 1, 0x030405060708, 2**48 - 1]
    assert unpacked(b"").tolist() == []
