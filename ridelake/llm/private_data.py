"""Personal data in whole texts: fixed patterns plus a linear-chain CRF.

The patterns find plainly written mail addresses, IP addresses, card and phone
numbers.  A conditional random field over word shapes, trained from a small
labelled table, also finds looser spellings such as ``(212) 555-0100`` or
``name (at) host.org``.  Every such span contains a digit or ``@``-like word, so
the field decodes only the surroundings of those: words that lie wholly further
than ``REACH`` characters from one are outside by definition.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text import text_slices

KINDS = ("email", "ip", "card", "phone")
REACH = 48
Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]+|[(\[]at[)\]]")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.DOTALL)


def luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[Span]:
    # Starts from each "@", so that long runs without one cost nothing.
    low, at = 0, text.find("@")
    while at >= 0:
        before = text[low:at]
        start = low + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        low = domain.end() if domain else at + 1
        if domain:
            yield "email", start, low
        at = text.find("@", low)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by kind, then start; per kind leftmost and without overlap."""
    found = list(_emails(text))
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            for m in _IP.finditer(run[0]):
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                    found.append(("ip", run.start() + m.start(), run.start() + m.end()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def windows(text: str) -> list[tuple[int, int]]:
    """Stretches of text around digits and at-signs, made of whole words however long those are."""
    out: list[list[int]] = []
    end = 0
    for m in _TRIGGER.finditer(text):
        if out and m.start() - REACH <= end:
            end = max(end, m.end() + REACH)
        else:
            # The word that reaches into the stretch begins after the last space before it.
            start = text.rfind(" ", end, max(end, m.start() - REACH)) + 1 or end
            out.append([start, 0])
            end = m.end() + REACH
        if end < len(text):
            space = text.find(" ", end)
            end = space if space >= 0 else len(text)
        out[-1][1] = end
    return [(a, min(b, len(text))) for a, b in out]


_MARKS = ".@-+()[]_:/,%="


@lru_cache(maxsize=50_000)
def shape(token: str) -> int:
    """A small code for the form of a token: its class, length and case."""
    if token.isspace():
        return 1 + ("\n" in token)
    if token.isdecimal():
        return 3 + min(len(token), 20)
    if token.isalpha():
        if token.lower() in ("at", "dot"):
            return 24 + (token.lower() == "dot")
        case = 0 if token.islower() else 1 if token[1:].islower() else 2
        return 26 + 4 * case + min(len(token), 8) // 3
    return 38 + _MARKS.find(token) + 1


SHAPES = 38 + len(_MARKS) + 1
OFFSETS = range(-4, 5)
LABELS = 1 + 2 * len(KINDS)

# A label is 0 outside, then begin and inside for each kind; inside follows only its own kind.
_ALLOWED = np.ones((LABELS, LABELS), bool)
for _k in range(2, LABELS, 2):
    _ALLOWED[:, _k] = False
    _ALLOWED[[_k - 1, _k], _k] = True


@dataclass
class Field:
    """Weights of the chain: by offset, shape and label, and between labels."""

    shapes: np.ndarray
    steps: np.ndarray

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Label scores at every position of padded rows of shape codes (0 is padding)."""
        wide = np.pad(codes, ((0, 0), (-OFFSETS[0], OFFSETS[-1])))
        out = np.zeros((*codes.shape, LABELS), np.float32)
        for k in range(len(OFFSETS)):
            out += self.shapes[k][wide[:, k : k + codes.shape[1]]]
        return out

    def decode(self, rows: list[np.ndarray]) -> list[np.ndarray]:
        """The best label sequence of each row (Viterbi), for batches of rows of like length."""
        out: list[np.ndarray] = [np.zeros(0, np.int8)] * len(rows)
        order = sorted(range(len(rows)), key=lambda i: len(rows[i]))
        at = 0
        while at < len(order):
            size = max(1, min(512, 200_000 // max(1, len(rows[order[min(at + 511, len(order) - 1)]]))))
            part, at = order[at : at + size], at + size
            codes = _padded([rows[i] for i in part])
            scores, back = self.scores(codes), np.zeros((*codes.shape, LABELS), np.int8)
            best = np.where(_ALLOWED[0], scores[:, 0], -np.inf)
            live = codes > 0
            for t in range(1, codes.shape[1]):
                paths = best[:, :, None] + self.steps
                back[:, t] = paths.argmax(axis=1)
                best = np.where(live[:, t, None], paths.max(axis=1) + scores[:, t], best)
            last = best.argmax(axis=1)
            labels = np.zeros(codes.shape, np.int8)
            ends = live.sum(axis=1) - 1
            for t in range(codes.shape[1] - 1, -1, -1):
                labels[:, t] = last
                last = np.where(t <= ends, back[np.arange(len(part)), t, last], last)
            for i, own in zip(part, labels, strict=True):
                out[i] = own[: len(rows[i])]
        return out


def _padded(rows: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(rows), max(map(len, rows))), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _tokens(text: str) -> tuple[list[int], np.ndarray]:
    """Token starts (and the end of the text), and shape codes."""
    parts = _TOKEN.findall(text)
    starts = [0]
    for part in parts:
        starts.append(starts[-1] + len(part))
    return starts, np.array([shape(p) for p in parts], np.int64)


def _gold(starts: list[int], spans: list[Span]) -> np.ndarray:
    labels, where = np.zeros(len(starts) - 1, np.int64), np.array(starts[:-1])
    for kind, start, end in spans:
        inside = np.flatnonzero((where >= start) & (where < end))
        if len(inside) and not labels[inside].any():
            labels[inside] = 2 * KINDS.index(kind) + 2
            labels[inside[0]] -= 1
    return labels


def fit(labelled: list[tuple[str, list[Span]]], passes: int = 12, rate: float = 0.1, decay: float = 1e-4) -> Field:
    """Train the field by likelihood gradients (forward-backward, Adagrad) on labelled texts."""
    made = [(_tokens(text), spans) for text, spans in labelled if text]
    codes_of = [codes for (_, codes), _ in made]
    gold_of = [_gold(starts, spans) for (starts, _), spans in made]
    field = Field(np.zeros((len(OFFSETS), SHAPES, LABELS), np.float32), np.where(_ALLOWED, 0, -1e4).astype(np.float32))
    sums = [np.full_like(field.shapes, 1e-6), np.full_like(field.steps, 1e-6)]
    order = np.random.default_rng(3)
    for _ in range(passes):
        shuffled = order.permutation(len(made))
        for at in range(0, len(made), 128):
            part = sorted(shuffled[at : at + 128], key=lambda i: len(codes_of[i]))
            codes, gold = _padded([codes_of[i] for i in part]), _padded([gold_of[i] for i in part])
            for weights, total, slope in zip((field.shapes, field.steps), sums, _gradient(field, codes, gold), strict=True):
                slope = slope / len(part) - decay * np.where(weights > -1e3, weights, 0)
                total += slope**2
                weights += rate * slope / np.sqrt(total)
            field.steps[~_ALLOWED] = -1e4
    return field


def _gradient(field: Field, codes: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed minus expected feature counts of a padded batch."""
    live, (rows, length) = codes > 0, codes.shape
    scores = field.scores(codes)
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    steps = np.exp(field.steps)
    ahead, behind = np.zeros_like(local), np.ones_like(local)
    first = local[:, 0] * _ALLOWED[0]
    ahead[:, 0] = first / first.sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = (ahead[:, t - 1] @ steps) * local[:, t]
        ahead[:, t] = np.where(live[:, t, None], now / now.sum(axis=1, keepdims=True), ahead[:, t - 1])
    for t in range(length - 2, -1, -1):
        now = (behind[:, t + 1] * local[:, t + 1]) @ steps.T
        behind[:, t] = np.where(live[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1)
    chance = ahead * behind
    chance /= chance.sum(axis=2, keepdims=True)
    error = (np.eye(LABELS, dtype=np.float32)[gold] - chance) * live[:, :, None]
    wide = np.pad(codes, ((0, 0), (-OFFSETS[0], OFFSETS[-1])))
    by_shape = np.zeros_like(field.shapes)
    for k in range(len(OFFSETS)):
        own = wide[:, k : k + length].ravel()
        for label in range(LABELS):
            by_shape[k, :, label] = np.bincount(own, error[:, :, label].ravel(), minlength=SHAPES)
    pair = ahead[:, :-1, :, None] * steps * (local[:, 1:] * behind[:, 1:])[:, :, None, :]
    pair /= pair.sum(axis=(2, 3), keepdims=True)
    both = live[:, 1:]
    by_step = -pair[both].sum(axis=0)
    np.add.at(by_step, (gold[:, :-1][both], gold[:, 1:][both]), 1)
    return by_shape, by_step


# Made-up examples of loose spellings; "9" stands for any digit.
LOOSE_SPELLINGS = {
    "email": ("ann.lee (at) mail.example.org", "jo99 [at] example.com", "info @ shop.example.net", "kim(at)example.org"),
    "ip": ("99 . 99 . 99 . 99", "99.99.9.[9]"),
    "card": ("9999.9999.9999.9999", "9999/9999/9999/9999", "9999 999999 99999"),
    "phone": ("(999) 555-9999", "999-555-9999", "0099 99 9999999", "999.555.9999", "(099) 9999 9999"),
}
CONTEXTS = ("{}", "call {} today", "and the {}, or", "Reach us: {}.", "from {} to the", "in it ({}) was", "the {}\nOf which")
# Numbers that are none of these.
PLAIN_NUMBERS = ("in 1999 and 2024", "99 of 999 rows", "9999-99-99 99:99", "no. 99999", "9.99 or 99,999.99", "a9b8c7d6e5f4a9b8", "v9.9.9", "99-99 to 99-99")


def loose_examples(copies: int = 6) -> list[tuple[str, list[Span]]]:
    """A small labelled table of made-up loose spellings and plain numbers."""
    random = np.random.default_rng(5)
    fill = lambda form: re.sub("9", lambda _: str(random.integers(0, 10)), form)
    out: list[tuple[str, list[Span]]] = []
    for context in CONTEXTS:
        at = context.index("{}")
        for _ in range(copies):
            out += [(context.format(fill(form)), []) for form in PLAIN_NUMBERS]
            for kind, forms in LOOSE_SPELLINGS.items():
                out += [(context.format(text := fill(form)), [(kind, at, at + len(text))]) for form in forms]
    return out


def pattern_examples(docs: DataFrame, limit: int = 3000) -> list[tuple[str, list[Span]]]:
    """At most ``limit`` windows of ``docs`` with the spans of the fixed patterns, chosen by hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t[a : min(b, a + 400)] for t in batch.column("text").to_pylist() if t for a, b in windows(t)]
            yield pa.record_batch({"text": pa.array(texts, pa.string())})

    some = docs.select("text").mapInArrow(cut, "text string").distinct()
    rows = some.orderBy(F.xxhash64("text"), "text").limit(limit).collect()
    return [(r[0], pattern_spans(r[0])) for r in rows]


def plausible(kind: str, text: str) -> bool:
    """Whether a decoded span can be what its label says."""
    digits = _digits(text)
    if kind == "email":
        return bool(re.fullmatch(r"[\w.%+-]+ ?(?:@|[(\[]at[)\]]) ?[\w-]+(?:(?:\.| dot )[\w-]+)+", text))
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15 and text[-1].isdigit()


def _decoded(field: Field, texts: list[str | None]) -> list[list[Span]]:
    """Plausible spans that the field finds in each text."""
    places = [(i, a, *_tokens(t[a:b])) for i, t in enumerate(texts) if t for a, b in windows(t)]
    found: list[list[Span]] = [[] for _ in texts]
    for (i, base, starts, _), labels in zip(places, field.decode([p[3] for p in places]), strict=True):
        begins = np.flatnonzero(labels % 2)
        for t in begins:
            end = t + 1
            while end < len(labels) and labels[end] == labels[t] + 1:
                end += 1
            kind, span = KINDS[labels[t] // 2], (base + starts[t], base + starts[end])
            if plausible(kind, texts[i][span[0] : span[1]]):
                found[i].append((kind, *span))
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def _scan(batches: Iterator[pa.RecordBatch], field: Field) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch):
            texts = rows.column("text").to_pylist()
            base, spans = [], []
            for text, more in zip(texts, _decoded(field, texts), strict=True):
                own = pattern_spans(text) if text else []
                free = [s for s in more if all(s[2] <= a or b <= s[1] for _, a, b in own)]
                base.append(own)
                spans.append(sorted({*own, *free}, key=lambda s: (KINDS.index(s[0]), *s[1:])) if free else own)
            columns = {"key": rows.column("key")}
            for kind in KINDS:
                columns[f"n_{kind}"] = pa.array([sum(s[0] == kind for s in own) for own in base], pa.int64())
            columns["base_sha256"] = pa.array([hashlib.sha256(_joined(own).encode()).hexdigest() for own in base])
            columns["spans"] = pa.array([_joined(own) for own in spans], pa.string())
            yield pa.record_batch(columns)


def find_private_data(docs: DataFrame, field: Field, key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs`` with the spans of personal data in its whole ``text``.

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``base_sha256`` describe the
    fixed patterns; ``spans`` (``kind:start:end``, code points, end exclusive) also
    holds what the field adds where no pattern matched.  A null text counts as
    empty; null or repeated keys and any other columns change nothing.
    """
    kind = docs.schema[key].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    found = docs.select(F.col(key).alias("key"), "text").mapInArrow(
        partial(_scan, field=field), f"key {kind}, {counts}, base_sha256 string, spans string"
    )
    return found.withColumnRenamed("key", key)
