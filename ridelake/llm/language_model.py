"""Gated recurrent language model over words, trained and applied with Spark.

Word counts of all training texts give the vocabulary, the output biases and a
smoothed unigram model.  A small gated recurrent network then learns to predict
the next word from a carried state: its output is factored into a word class and
a word within the class, and it is trained by truncated backpropagation on every
partition at once, with the weights averaged after each pass.  More distinct words
give more classes of more words.  A word outside the vocabulary is predicted as unknown and then by its smoothed count, so the
model stays a distribution over all words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text import text_slices, utf8, word_hashes, word_spans
from ridelake.session import new_work_dir

END = np.uint64(1)  # hash of the token that ends each text
STATE = 16
# Classes, and words in each, are this power of the distinct training words.  The upper
# bound keeps the weights that every task holds under 20 MB.
SIDE_GROWTH = 0.3
SIDES = (64, 256)
WINDOW = 16
LANES = 256
# Exponentials of numbers between this and its negative can be summed as 32-bit floats.
SAFE_LOGIT = 60
# Words whose counts each task holds; the rest is looked up by a join.
COMMON_WORDS = 1 << 18


@dataclass
class Network:
    """Weights: gate inputs by word, recurrent gates, class and word outputs, whose last row is a bias.

    Word 0 is the unknown word and class 0 is its own; word ``w > 0`` is entry
    ``(w - 1) % side`` of class ``1 + (w - 1) // side``, where ``side`` is the
    number of classes and of the words in each.
    """

    inputs: np.ndarray
    gates: np.ndarray
    classes: np.ndarray
    words: np.ndarray

    @property
    def side(self) -> int:
        return self.classes.shape[1]

    def parts(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.parts()])

    def filled(self, values: np.ndarray) -> Network:
        cuts = np.cumsum([x.size for x in self.parts()])[:-1]
        pieces = np.split(values.astype(np.float32), cuts)
        return Network(*(v.reshape(x.shape) for v, x in zip(pieces, self.parts(), strict=True)))


@dataclass
class Vocabulary:
    """Hashes of the network's words (sorted) with their numbers, and counts of common words."""

    hashes: np.ndarray
    numbers: np.ndarray
    common: np.ndarray
    counts: np.ndarray

    def number(self, tokens: np.ndarray) -> np.ndarray:
        return _looked_up(tokens, self.hashes, self.numbers)


def _looked_up(tokens: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, tokens), len(keys) - 1)
    return np.where(keys[at] == tokens, values[at], 0)


def classes_for(distinct: int) -> int:
    """How many classes, and words in each, the network has for so many distinct training words."""
    return int(np.clip(distinct**SIDE_GROWTH, *SIDES))


def initial_network(word_counts: np.ndarray, unknown: float, side: int) -> Network:
    """Small random weights, with biases that reproduce the word counts."""
    random = np.random.default_rng(1)
    small = lambda *shape: (random.normal(size=shape) * 0.1).astype(np.float32)
    counts = np.full((side - 1) * side, 1e-3)
    counts[: len(word_counts)] = word_counts
    counts = counts.reshape(side - 1, side)
    by_class = np.log(np.concatenate([[max(unknown, 0.5)], counts.sum(axis=1)])).astype(np.float32)
    word_bias = np.log(counts).astype(np.float32)
    classes, words = np.zeros((STATE + 1, side), np.float32), np.zeros((side - 1, STATE + 1, side), np.float32)
    classes[-1], words[:, -1] = by_class - by_class.max(), word_bias - word_bias.max(axis=1, keepdims=True)
    return Network(small(1 + counts.size, 3 * STATE), small(STATE, 3 * STATE), classes, words)


def step(net: Network, words: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state after reading ``words``, with what backpropagation needs."""
    read, back = net.inputs[words], state @ net.gates
    gate = 1 / (1 + np.exp(-(read[:, : 2 * STATE] + back[:, : 2 * STATE])))
    fresh = np.tanh(read[:, 2 * STATE :] + gate[:, STATE:] * back[:, 2 * STATE :])
    return fresh + gate[:, :STATE] * (state - fresh), gate, fresh, back[:, 2 * STATE :]


def _softmax(logits: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probability of each row's chosen entry; all probabilities are the second result over the third."""
    rows = np.arange(len(logits))
    picked = logits[rows, chosen]
    if not (logits.max() < SAFE_LOGIT and picked.min() > -SAFE_LOGIT):
        logits -= logits.max(axis=1, keepdims=True)
        picked = logits[rows, chosen]
    np.exp(logits, out=logits)
    sums = logits @ np.ones(logits.shape[1], np.float32)
    return picked - np.log(sums), logits, sums


def _pull(states: np.ndarray, parts: np.ndarray, sums: np.ndarray, chosen: np.ndarray, weights: np.ndarray, slopes: np.ndarray) -> np.ndarray:
    """The states' gradient of what ``_softmax`` gave; that of the weights is added to ``slopes``."""
    parts[np.arange(len(parts)), chosen] -= sums
    scale = -1 / sums[:, None]
    slopes += (states * scale).T @ parts
    return parts @ weights[:STATE].T * scale


def predict(net: Network, states: np.ndarray, words: np.ndarray, slopes: Network | None = None):
    """Natural log probability of each word after its state; with ``slopes``, also the states' gradient."""
    group = np.where(words > 0, 1 + (words - 1) // net.side, 0).astype(np.uint16)
    # In order of class, each class's rows are a slice.
    order = np.argsort(group, kind="stable")
    group, entry = group[order], (words[order] - 1) % net.side
    near = np.ones((len(words), STATE + 1), np.float32)
    near[:, :STATE] = states[order]
    logs, parts, sums = _softmax(near @ net.classes, group)
    if slopes is not None:
        pull = _pull(near, parts, sums, group, net.classes, slopes.classes)
    cuts = np.searchsorted(group, np.arange(net.side + 1)).tolist()
    for k in range(1, net.side):
        own = slice(cuts[k], cuts[k + 1])
        if own.start == own.stop:
            continue
        more, parts, sums = _softmax(near[own] @ net.words[k - 1], entry[own])
        logs[own] += more
        if slopes is not None:
            pull[own] += _pull(near[own], parts, sums, entry[own], net.words[k - 1], slopes.words[k - 1])
    out = np.empty_like(logs)
    out[order] = logs
    if slopes is None:
        return out
    back = np.empty_like(pull)
    back[order] = pull
    return out, back


def train(net: Network, tokens: np.ndarray, totals: Network, rate: float = 0.05, last: int = 1) -> float:
    """One pass of truncated backpropagation over a stream of word numbers; word 1 ends a text.

    The stream is cut into lanes read side by side.  The state is carried from
    window to window and cleared after the end of a text.  What doesn't fill all
    lanes is read in fewer.  ``last`` is the word before the stream.  Returns the
    summed log probability.
    """
    lanes = min(LANES, max(1, len(tokens) // WINDOW))
    stream = np.concatenate([[last], tokens])[: len(tokens) // lanes * lanes + 1]
    length = (len(stream) - 1) // lanes
    before, after = stream[:-1].reshape(lanes, length), stream[1:].reshape(lanes, length)
    state, total = np.zeros((lanes, STATE), np.float32), 0.0
    slopes = net.filled(np.zeros(sum(x.size for x in net.parts())))
    for at in range(0, length, WINDOW):
        span, kept = range(at, min(at + WINDOW, length)), []
        for t in span:
            old = state * (before[:, t] != 1)[:, None]
            state, *rest = step(net, before[:, t], old)
            kept.append((old, state, *rest))
        logs, pull = predict(net, np.concatenate([k[1] for k in kept]), after[:, span].T.ravel(), slopes)
        total += float(logs.sum())
        carried, fed = np.zeros_like(state), np.empty((len(span), lanes, 3 * STATE), np.float32)
        for k in range(len(span) - 1, -1, -1):
            old, _, gate, fresh, back = kept[k]
            keep, reset = gate[:, :STATE], gate[:, STATE:]
            slope = pull[k * lanes : (k + 1) * lanes] + carried
            inner = slope * (1 - keep) * (1 - fresh**2)
            outer = np.concatenate([slope * (old - fresh) * keep * (1 - keep), inner * back * reset * (1 - reset)], axis=1)
            fed[k, :, : 2 * STATE], fed[k, :, 2 * STATE :] = outer, inner
            through = np.concatenate([outer, inner * reset], axis=1)
            slopes.gates += old.T @ through
            carried = (slope * keep + through @ net.gates.T) * (before[:, span[k]] != 1)[:, None]
        # Only the words that were read have a slope among the inputs.
        read, at_word = np.unique(before[:, span].T.ravel(), return_inverse=True)
        cells = at_word[:, None] * (3 * STATE) + np.arange(3 * STATE)
        slope = (np.bincount(cells.ravel(), fed.ravel()) / lanes).astype(np.float32).reshape(len(read), -1)
        totals.inputs[read] += slope**2
        net.inputs[read] += rate * slope / np.sqrt(totals.inputs[read])
        for weight, slope, sums in zip(net.parts()[1:], slopes.parts()[1:], totals.parts()[1:], strict=True):
            slope /= lanes
            sums += slope**2
            weight += rate * slope / np.sqrt(sums)
            slope[:] = 0
    if lanes * length < len(tokens):
        total += train(net, tokens[lanes * length :], totals, rate, int(stream[-1]))
    return total


def score(net: Network, words: np.ndarray, bounds: np.ndarray, chunk: int = 8192) -> np.ndarray:
    """Log probability (natural) of each complete text, its state carried from first to last word."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, falling = bounds[:-1][order], -lengths[order]
    out = np.zeros(len(lengths))
    state, last = np.zeros((len(order), STATE), np.float32), np.ones(len(order), np.int64)
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    waiting = 0
    for t in range(int(lengths.max(initial=0))):
        live = int(np.searchsorted(falling, -t, side="left"))
        state = step(net, last[:live], state[:live])[0]
        last = words[starts[:live] + t]
        held.append((state, last, order[:live]))
        waiting += live
        if waiting >= chunk:
            _settle(net, held, out, chunk)
            held, waiting = [], 0
    _settle(net, held, out, chunk)
    return out


def _settle(net: Network, held: list, out: np.ndarray, chunk: int) -> None:
    if held:
        states, words, rows = (np.concatenate(x) for x in zip(*held, strict=True))
        for at in range(0, len(words), chunk):
            part = slice(at, at + chunk)
            out += np.bincount(rows[part], predict(net, states[part], words[part]), minlength=len(out))


def tokens_of(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text followed by its end token, and where each text starts."""
    data, offsets = utf8(rows.column("text"))
    starts, ends, bounds = word_spans(data, offsets)
    return np.insert(word_hashes(data, starts, ends), bounds[1:], END), bounds + np.arange(len(bounds))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [tokens_of(rows)[0] for rows in text_slices(batch)]
        if parts:
            words, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "n": counts})


def _learn(batches: Iterator[pa.RecordBatch], net: Network, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Train a copy of the network on a partition; gives its weights times the tokens seen."""
    net, seen = net.filled(net.flat()), 0
    totals = net.filled(np.full(len(net.flat()), 1e-4))
    rest, last = np.zeros(0, np.int64), 1
    for batch in batches:
        for rows in text_slices(batch):
            tokens = vocabulary.number(tokens_of(rows)[0])
            seen += len(tokens)
            # Tokens that don't fill all lanes wait for the next slice.
            tokens = np.concatenate([rest, tokens])
            full = len(tokens) // LANES * LANES if len(tokens) >= LANES * WINDOW else 0
            if full:
                train(net, tokens[:full], totals, last=last)
                last = int(tokens[full - 1])
            rest = tokens[full:]
    train(net, rest, totals, last=last)
    if seen:
        yield pa.record_batch({"k": np.arange(len(net.flat())), "total": net.flat().astype(float) * seen, "seen": np.full(len(net.flat()), seen)})


def _score(batches: Iterator[pa.RecordBatch], net: Network, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    logs = np.log10(vocabulary.counts + 0.5)
    for batch in batches:
        numbers, sizes, kept, known, common, common_out, rare, rare_sizes = ([] for _ in range(8))
        for rows in text_slices(batch):
            tokens, bounds = tokens_of(rows)
            own = vocabulary.number(tokens)
            at = np.minimum(np.searchsorted(vocabulary.common, tokens), len(vocabulary.common) - 1)
            found = vocabulary.common[at] == tokens
            add = lambda x, cuts=bounds: np.add.reduceat(x, cuts[:-1])
            numbers.append(own.astype(np.int32))
            sizes.append(np.diff(bounds))
            known.append(add(found.astype(np.int64)))
            common.append(add(np.where(found, logs[at], 0)))
            common_out.append(add(np.where(found & (own == 0), logs[at], 0)))
            kept.append(add((own == 0).astype(np.int64)))
            rare.append(tokens[~found])
            rare_sizes.append(add((~found).astype(np.int64)))
        if not sizes:
            continue
        lengths = np.concatenate(sizes)
        total = score(net, np.concatenate(numbers), np.concatenate([[0], np.cumsum(lengths)]))
        cuts = np.concatenate([[0], np.cumsum(np.concatenate(rare_sizes))]).astype(np.int32)
        yield pa.record_batch(
            {
                "key": batch.column("key"),
                "held_out": batch.column("held_out"),
                "n_tokens": lengths,
                "known": np.concatenate(known),
                "unknown": np.concatenate(kept),
                "common": np.concatenate(common),
                "common_out": np.concatenate(common_out),
                "model": total / np.log(10),
                "rare": pa.ListArray.from_arrays(cuts, np.concatenate(rare).view(np.int64)),
            }
        )


def _learned(texts: DataFrame, net: Network, vocabulary: Vocabulary, passes: int) -> Network:
    for _ in range(passes):
        sums = texts.mapInArrow(partial(_learn, net=net, vocabulary=vocabulary), "k long, total double, seen long")
        weights = sums.groupBy("k").agg((F.sum("total") / F.sum("seen")).alias("w")).orderBy("k").toArrow()
        if weights.num_rows:
            net = net.filled(weights.column("w").to_numpy())
    return net


def score_texts(docs: DataFrame, held_out, key: str = "doc_id", passes: int = 1) -> DataFrame:
    """Log10 probability of every whole text under the unigram and the recurrent model.

    ``held_out`` is a boolean column; both models learn from all other rows, the
    network in ``passes`` over them.  Gives
    ``(key, held_out, n_tokens, n_known, train_tokens, base_score, score)``.  A null
    or blank text is only its end token.  Repeated and null keys keep their rows;
    other columns are ignored.  Without training rows every word is unseen.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "scores")
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("key"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learning = docs.where(~F.col("held_out"))
    learning.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    top = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    words, n = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    if not len(words):
        words, n = np.array([END]), np.array([0])
    side = classes_for(distinct)
    ranked = np.concatenate([[END], words[words != END][: (side - 1) * side - 1]])
    order, by_word = np.argsort(ranked), np.argsort(words)
    vocabulary = Vocabulary(ranked[order], order + 1, words[by_word], n[by_word])
    inside = _looked_up(ranked, vocabulary.common, vocabulary.counts)
    outside = tokens - int(inside.sum()) + 0.5 * (distinct - len(ranked) + 1)
    net = initial_network(np.maximum(inside, 0.5), outside, side)
    net = _learned(learning.select("text"), net, vocabulary, passes)

    columns = "held_out boolean, n_tokens long, known long, unknown long, common double, common_out double, model double, rare array<long>"
    scored = docs.mapInArrow(partial(_score, net=net, vocabulary=vocabulary), f"key {kind}, {columns}")
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{work}/scored")
    scored = spark.read.parquet(f"{work}/scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"), F.count("n").alias("seen"))
    joined = scored.drop("rare").join(rare, "row", "left").na.fill(0, ["logs", "seen"])
    everything = float(np.log10(tokens + 0.5 * (distinct + 1)))
    return joined.select(
        F.col("key").alias(key),
        "held_out",
        "n_tokens",
        (F.col("known") + F.col("seen")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common") + F.col("logs") - F.col("n_tokens") * everything).alias("base_score"),
        (F.col("model") + F.col("common_out") + F.col("logs") - F.col("unknown") * float(np.log10(max(outside, 0.5)))).alias("score"),
    )
