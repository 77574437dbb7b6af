"""Join helpers for small dimensions.

A dimension is broadcast only when its row count is known to be below a
bound; a larger one falls back to a shuffled join, which AQE may still turn
into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Zone lookups and centroid tables hold a few hundred rows per city.  A table
# above this many rows is not broadcast.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint if it has at most ``max_rows`` rows.

    The count is one small job; callers cache dimensions they reuse.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
