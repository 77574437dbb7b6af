"""Words and shingles of whole texts as hashes, computed on Arrow buffers.

Words are maximal runs of bytes other than space and ``\\x09``-``\\x0D``, with
``A``-``Z`` lower-cased.  Everything is vectorised over a slice of rows, so a
batch costs a few array passes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Bytes of text handled at a time: bounds the working arrays of a task.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(7)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_POWERS: dict[str, np.ndarray] = {}


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < count:
        size = max(count, SLICE_BYTES + (1 << 17))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:count], _POWERS["down"][:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``limit`` text bytes each; a longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and where each row starts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of marked bytes, cut where a row starts, and the index of each row's first run."""
    first, last = inside.copy(), inside.copy()
    inner = offsets[(offsets > 0) & (offsets < len(inside))]
    first[1:] &= ~inside[:-1]
    first[inner] = inside[inner]
    last[:-1] &= ~inside[1:]
    last[inner - 1] = inside[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each row's first word."""
    return runs(~SPACE[data], offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words, and where each row's start.

    A row with fewer words gives one hash of its whole sequence; a row without
    words gives none.
    """
    counts = np.diff(bounds)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for k in range(width):
        runs = runs * _STEP + padded[k : k + len(words)]
    index = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    keep = index + width <= np.repeat(counts, counts)
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        value = np.array([counts[row]], np.uint64)
        for k in range(bounds[row], bounds[row + 1]):
            value = mix(value * _STEP + words[k])
        runs[bounds[row]] = value[0]
        keep[bounds[row]] = True
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(made)])


def distinct_by_row(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's values sorted and without repeats, and where each row's start."""
    values = values.copy()
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        values[start:stop].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][bounds[:-1] < len(values)]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def shingle_sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row's ``text``, and where each row's start."""
    data, offsets = utf8(batch.column("text"))
    starts, ends, bounds = word_spans(data, offsets)
    return distinct_by_row(*shingle_hashes(word_hashes(data, starts, ends), bounds, width))
