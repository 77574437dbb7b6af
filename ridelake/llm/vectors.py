"""Embedding columns as integer matrices, so that products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Components beyond this count as this much: sums of products of some hundred
# components then fit 64 bits.  Ordinary embeddings stay far below it.
LARGEST = 1 << 26


def integer_rows(column: pa.Array, scale: int, width: int, exact: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which rows take part, and ``floor(scale * x)`` of each of their components.

    Null vectors and vectors that hold a null or non-finite component take no
    part.  With ``exact``, nor do vectors without exactly ``width``
    components; otherwise a shorter one is filled up with zeros and a longer
    one cut, which leaves its product with any vector of ``width`` unchanged.
    """
    column = column.cast(pa.large_list(pa.float64()))
    lengths = pc.list_value_length(column).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.append(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64), 0.0)
    ends = np.cumsum(np.maximum(lengths, 0))
    starts = ends - np.maximum(lengths, 0)
    odd = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
    rows = np.flatnonzero((lengths == width if exact else lengths >= 0) & (odd[ends] == odd[starts]))
    at = np.arange(width)
    inside = at < lengths[rows, None]
    values = flat[np.where(inside, starts[rows, None] + at, len(flat) - 1)]
    return rows, np.clip(np.floor(scale * values), -LARGEST, LARGEST).astype(np.int64)
