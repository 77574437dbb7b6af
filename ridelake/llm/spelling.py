"""Spelling variants: words one edit apart, found with k-d trees over letter counts.

One inserted or deleted letter changes a word's letter counts by one, one replaced
letter by two.  So the words near a given one lie in a small box around its counts,
among words of the same length or one letter more or less.  Each length has its own
tree; a search visits only the leaves whose box is within that distance and then
compares the letters in order.

A tree of a length with very many words is cut into cells, which tasks search
apart.  The cuts come from a bounded sample and only balance the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text import runs, text_slices, utf8
from ridelake.session import new_work_dir

# Bytes of text whose words are counted together in a task.
COUNTED_BYTES = 1 << 23
# Words of one length that a task searches as one tree, words in a leaf, and
# sampled words per cell when a tree is cut.
CELL_WORDS = 30_000
LEAF_WORDS = 256
SAMPLED_WORDS = 256
# Counts are kept for 26 letters and 6 groups of accented ones, up to this
# many; grouping and capping never enlarge a distance.
LETTERS = 32
MOST = 100

# The lead byte of the letters U+00C0 to U+00FF in UTF-8, and ASCII letters in lower case.
ACCENTED = 0xC3
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[[*range(65, 91), *range(97, 123), ACCENTED]] = True
_COLUMN = np.concatenate([np.zeros(97, np.int64), np.arange(26), np.full(69, 26), 26 + np.arange(64) % 6])


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each maximal run of ``A-Za-z`` and U+00C0 to U+00FF, and each row's first run."""
    inside = IS_LETTER[data]
    inside[1:] |= data[:-1] == ACCENTED
    return runs(inside, offsets)


def _counted(column: pa.Array, min_length: int) -> pa.Array:
    """Each distinct word of some texts with its occurrences."""
    data, offsets = utf8(column)
    starts, ends, _ = letter_runs(data, offsets)
    leads = np.concatenate([[0], np.cumsum(data == ACCENTED)])
    long_enough = ends - starts - (leads[ends] - leads[starts]) >= min_length
    starts, ends = starts[long_enough], ends[long_enough]
    step = np.zeros(len(data) + 1, np.int8)
    step[starts] += 1
    step[ends] -= 1
    letters = LOWER[data[np.cumsum(step[:-1], dtype=np.int8) > 0]]
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]).value_counts()


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)``: words of ``text`` with at least ``min_length`` letters and ``min_count`` occurrences.

    A word is a maximal run of letters, ``A``-``Z`` in lower case.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=COUNTED_BYTES):
                words, n = _counted(part.column("text"), min_length).flatten()
                yield pa.RecordBatch.from_arrays([words.cast(pa.string()), n], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letters_of(words: list[str], length: int) -> np.ndarray:
    """The words' letters, one row per word of ``length`` letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row."""
    counts = np.zeros((len(letters), LETTERS), np.int8)
    rows = np.arange(len(letters))
    for k in range(letters.shape[1]):
        column = _COLUMN[letters[:, k]]
        counts[rows, column] = np.minimum(counts[rows, column], MOST - 1) + 1
    return counts


class LetterTree:
    """A k-d tree over letter counts, split at medians until a leaf has at most ``leaf`` words.

    Words with equal counts share a leaf.  With ``tight``, boxes end at the words
    given; otherwise the leaves cover every possible word.
    """

    def __init__(self, counts: np.ndarray, leaf: int, tight: bool):
        self.boxes, self.children, self.members = [], [], []
        whole = np.zeros(LETTERS, np.int8), np.full(LETTERS, MOST, np.int8)
        open_parts = [(self._node(), np.arange(len(counts)), *whole)]
        while open_parts:
            node, members, low, high = open_parts.pop()
            some = counts[members]
            if tight and len(members):
                low, high = some.min(axis=0), some.max(axis=0)
            self.boxes[node] = low, high
            letter = int(some.std(axis=0).argmax()) if len(members) > leaf else 0
            if len(members) <= leaf or some[:, letter].min() == some[:, letter].max():
                self.members[node] = members
                continue
            cut = min(int(np.median(some[:, letter])), int(some[:, letter].max()) - 1)
            below = some[:, letter] <= cut
            upper, lower = high.copy(), low.copy()
            upper[letter], lower[letter] = cut, cut + 1
            self.children[node] = self._node(), self._node()
            open_parts += [(self.children[node][0], members[below], low, upper), (self.children[node][1], members[~below], lower, high)]

    def _node(self) -> int:
        for part in (self.boxes, self.children, self.members):
            part.append(None)
        return len(self.boxes) - 1

    def reach(self, counts: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of ``counts`` that are within ``radius`` of its box."""
        open_parts = [(0, np.arange(len(counts)))]
        while open_parts:
            node, rows = open_parts.pop()
            low, high = self.boxes[node]
            some = counts[rows]
            gap = np.maximum(np.maximum(low - some, some - high), 0).sum(axis=1, dtype=np.int32)
            rows = rows[gap <= radius]
            if len(rows) and self.children[node] is None:
                yield node, rows
            elif len(rows):
                open_parts += [(child, rows) for child in self.children[node]]


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter, or by one more letter in ``b``."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= a.shape[1]


def _packed(counts: np.ndarray) -> np.ndarray:
    """Two bits per letter, for one and for more occurrences: differing bits bound the distance from below."""
    bits = np.concatenate([counts > 0, counts > 1], axis=1)
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def near_words(words: list[str], n: np.ndarray, others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``others``, how many of ``words`` are one edit away, and the most frequent of these (-1: none).

    All of ``words`` have the same length.  Of equally frequent words the first
    in code-point order counts.
    """
    length = len(words[0])
    letters = letters_of(words, length)
    counts = letter_counts(letters)
    tree, signs = LetterTree(counts, LEAF_WORDS, tight=True), _packed(counts)
    order = np.lexsort((np.array([w.encode("latin-1") for w in words]), -n))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    near, best = np.zeros(len(others), np.int64), np.full(len(others), len(words))
    lengths = np.array([len(w) for w in others])
    for size in (length - 1, length, length + 1):
        who = np.flatnonzero(lengths == size)
        if not len(who) or not size:
            continue
        own_letters = letters_of([others[i] for i in who], size)
        own_counts = letter_counts(own_letters)
        own_signs, radius = _packed(own_counts), 2 if size == length else 1
        for leaf, rows in tree.reach(own_counts, radius):
            members = tree.members[leaf]
            for some in np.array_split(rows, -(-len(rows) // 4096)):
                row, member = np.nonzero(np.bitwise_count(own_signs[some, None] ^ signs[members]) <= radius)
                row, member = some[row], members[member]
                pair = (own_letters[row], letters[member]) if size <= length else (letters[member], own_letters[row])
                hit = one_edit(*pair)
                row, member = who[row[hit]], member[hit]
                near += np.bincount(row, minlength=len(near))
                np.minimum.at(best, row, rank[member])
    return near, np.append(order, -1)[best]


def _cuts(words: DataFrame) -> dict[int, LetterTree]:
    """Cells for each length that has too many words for one task."""
    lengths = words.groupBy(F.length("word").alias("length")).count().where(F.col("count") > CELL_WORDS).collect()
    trees = {}
    for length, count in sorted(map(tuple, lengths)):
        cells = -(-count // CELL_WORDS)
        part = max(1, count // (cells * SAMPLED_WORDS))
        sample = words.where((F.length("word") == length) & (F.pmod(F.xxhash64("word"), F.lit(part)) == 0)).select("word")
        found = sorted(row["word"] for row in sample.limit(4 * cells * SAMPLED_WORDS).collect())
        if found:
            trees[length] = LetterTree(letter_counts(letters_of(found, length)), SAMPLED_WORDS, tight=False)
    return trees


def _dealt(words: DataFrame, cuts: dict[int, LetterTree]) -> DataFrame:
    """Each word once for every cell that may hold words near it; ``home`` marks the cell that holds the word itself."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            lengths = np.array([len(w) for w in texts], np.int64)
            for length in np.unique(lengths):
                who = np.flatnonzero(lengths == length)
                counts = letter_counts(letters_of([texts[i] for i in who], length))
                for tree in (length - 1, length, length + 1):
                    cut = cuts.get(int(tree))
                    reached = cut.reach(counts, 2 if tree == length else 1) if cut else [(0, np.arange(len(who)))]
                    homes = {leaf: rows for leaf, rows in cut.reach(counts, 0)} if cut and tree == length else {0: np.arange(len(who))}
                    for leaf, rows in reached:
                        home = np.isin(rows, homes.get(leaf, [])) if tree == length else np.zeros(len(rows), bool)
                        taken = batch.take(pa.array(who[rows]))
                        columns = [pa.array(np.full(len(rows), v, np.int32)) for v in (tree, leaf)]
                        yield pa.RecordBatch.from_arrays([*columns, pa.array(home), *taken.columns], ["tree", "cell", "home", "word", "n"])

    return words.select("word", "n").mapInArrow(deal, "tree int, cell int, home boolean, word string, n long")


def _searched(table: pa.Table) -> pa.Table:
    """The words near each word of one cell."""
    home = table.filter(table.column("home"))
    others = table.column("word").to_pylist()
    near, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if home.num_rows:
        near, best = near_words(home.column("word").to_pylist(), home.column("n").to_numpy(), others)
    found = np.flatnonzero(near)
    best = home.select(["word", "n"]).take(pa.array(best[found]))
    columns = [table.column("word").take(pa.array(found)), pa.array(near[found]), best.column("n"), best.column("word")]
    return pa.Table.from_arrays(columns, ["word", "near", "form_n", "form"])


def _with_roots(forms: DataFrame, folder: str) -> DataFrame:
    """Follow each word's form to the last one; every round doubles the steps taken."""
    spark = forms.sparkSession
    forms.select("word", F.col("form").alias("root")).where("form IS NOT NULL").write.parquet(f"{folder}/0")
    step, moved = 0, True
    while moved:
        linked = spark.read.parquet(f"{folder}/{step}")
        ahead = linked.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step += 1
        linked.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(f"{folder}/{step}")
        moved = not spark.read.parquet(f"{folder}/{step}").where("moved").isEmpty()
    return forms.join(spark.read.parquet(f"{folder}/{step}").select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent word of ``text``.

    ``n_near`` counts the words that differ by exactly one inserted, deleted or
    replaced letter.  ``form`` is the most frequent of them (of equally frequent
    ones the first in code-point order) if it is at least ``times`` as frequent as
    the word, else null; ``root`` is where following forms ends.

    Null and empty texts have no words; texts of any length are read whole.
    Repeated rows count each time.  An empty table gives an empty result.  Only
    the column ``text`` is read.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "spelling")
    count_words(docs, min_length, min_count).write.parquet(f"{work}/words")
    words = spark.read.parquet(f"{work}/words")
    dealt = _dealt(words, _cuts(words))
    found = dealt.groupBy("tree", "cell").applyInArrow(_searched, "word string, near long, form_n long, form string")
    # The most frequent near word of all cells; of equally frequent ones the first.
    first = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("first")
    near = found.groupBy("word").agg(F.sum("near").alias("n_near"), first)
    common = -F.col("first.less") >= times * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(common, F.col("first.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("first.less")).alias("form_n"),
    )
    forms.write.parquet(f"{work}/forms")
    return _with_roots(spark.read.parquet(f"{work}/forms"), f"{work}/roots").select("word", "form", "root", "n", "n_near", "form_n")
