"""Spelling variants against a plain version that compares all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ridelake.llm import spelling

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def _plain(texts):
    counts = Counter(w.translate(LOWER) for t in texts if t for w in RUN.findall(t))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        first = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = first if first and counts[first] >= 5 * counts[w] else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: common words, their misspellings, chains of ever rarer ones, accents, blanks and nulls."""
    pick = random.Random(5)
    letters = "abeéÉÀrst"
    words = ["".join(pick.choice(letters) for _ in range(pick.randint(5, 9))) for _ in range(120)]
    rows = []
    for w in words:
        rows += [w] * pick.choice((5, 6, 30, 200))
        for _ in range(5):
            at = pick.randrange(len(w))
            rows += [w[:at] + pick.choice(("", pick.choice(letters), w[at] + "x")) + w[at + 1 :]] * pick.choice((4, 5, 5, 25))
    rows += ["chained"] * 800 + ["chaine"] * 0 + ["chainer"] * 130 + ["chaingr"] * 25 + ["cheingr"] * 5 + ["TiesAB"] * 9 + ["tiesac"] * 9 + ["tiesad"] * 9
    rows += ["q" * 300] * 5 + ["q" * 299] * 26
    pick.shuffle(rows)
    return [" ".join(rows[i : i + 50]) for i in range(0, len(rows), 50)] + [None, "", " 12 \n", "a1b-c"]


def test_variants_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    assert sorted(map(tuple, spelling.spelling_variants(docs).collect())) == _plain(texts)


def test_variants_with_many_small_cells(spark, texts, monkeypatch):
    """The same result when a length's tree is cut into cells and leaves hold few words."""
    for name, size in (("CELL_WORDS", 12), ("LEAF_WORDS", 3), ("SAMPLED_WORDS", 4)):
        monkeypatch.setattr(spelling, name, size)
    counted = spark.createDataFrame([(t,) for t in texts], "text string")
    assert len(spelling._cuts(spelling.count_words(counted))) > 2
    assert sorted(map(tuple, spelling.spelling_variants(counted).collect())) == _plain(texts)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("few words",)], "text string")).count() == 0


def test_search_visits_few_leaves():
    """A search reaches every word in range but only a part of the tree."""
    letters = np.random.default_rng(3).integers(97, 123, (4000, 9)).astype(np.uint8)
    counts = spelling.letter_counts(letters)
    tree = spelling.LetterTree(counts, 8, tight=True)
    reached = {(int(r), int(m)) for leaf, rows in tree.reach(counts[:50], 2) for r in rows for m in tree.members[leaf]}
    gaps = np.abs(counts[:50, None].astype(int) - counts).sum(axis=2)
    assert set(map(tuple, np.argwhere(gaps <= 2).tolist())) <= reached
    assert len(reached) < 0.2 * 50 * 4000
