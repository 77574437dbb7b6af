"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a random place.  Exact byte counts below evenly spaced
probes bracket each boundary between shards, and finer probes inside the
brackets narrow them until the shards are equal within the tolerance.  The rows
are then exchanged once, by block of neighbouring places.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.session import new_work_dir

PLACE_BITS = 62
PROBE_BITS = 12
BLOCK_BYTES = 32 << 20
MAX_BLOCK_BITS = 20


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text and a separator; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def boundaries(rows: DataFrame, shards: int, tolerance: float) -> tuple[list[int], int]:
    """Places where shards 1, 2, ... begin, and the total bytes.

    ``rows`` has ``place`` and ``bytes``.  Each round counts only rows that lie
    in a bracket still wider than ``tolerance`` of a shard.
    """
    total = rows.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    targets = {s: total * s / shards for s in range(1, shards)}
    # Bracket of each boundary: its prefix at the current number of bits, and the bytes before it.
    open_, found, bits = {s: (0, 0) for s in targets}, {}, 0
    while open_:
        step = min(PROBE_BITS if not bits else 8, PLACE_BITS - bits)
        inside = F.shiftright("place", PLACE_BITS - bits).isin(sorted({p for p, _ in open_.values()}))
        probes = (rows.where(inside) if bits else rows).groupBy(F.shiftright("place", PLACE_BITS - bits - step).alias("p"))
        sizes = dict(probes.agg(F.sum("bytes")).collect())
        bits += step
        for s, (prefix, below) in list(open_.items()):
            for p in range(prefix << step, (prefix + 1) << step):
                size = sizes.get(p, 0)
                if below + size >= targets[s]:
                    break
                below += size
            if size <= tolerance * total / shards or bits == PLACE_BITS:
                nearer = p + (below + size - targets[s] < targets[s] - below)
                found[s] = nearer << (PLACE_BITS - bits)
                del open_[s]
            else:
                open_[s] = (p, below)
    return [found[s] for s in sorted(found)], total


def balanced_shards(docs: DataFrame, shards: int = 16, tolerance: float = 1e-4) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` (from 0) and ``slot`` (from 0, without gaps, in each shard).

    Shards differ in bytes of ``text`` by about ``tolerance`` or one row.  Rows are
    placed one by one, so equal rows, repeated or null keys and groups of copies
    spread like any others.  Columns named ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    work = f"{new_work_dir(spark, 'shards')}/rows"
    place = F.shiftright(F.xxhash64(F.monotonically_increasing_id()), 64 - PLACE_BITS).bitwiseAND((1 << PLACE_BITS) - 1)
    kept = docs.drop("shard", "slot")
    # Written once, so that a repeated task can't give a row another place.
    kept.select(F.struct("*").alias("row"), place.alias("place"), text_bytes().alias("bytes")).write.parquet(work)
    rows = spark.read.parquet(work)
    starts, total = boundaries(rows.select("place", "bytes"), shards, tolerance)

    bits = min(MAX_BLOCK_BITS, max(8, (total // BLOCK_BYTES).bit_length()))
    shard = reduce(add, [(F.col("place") >= F.lit(s)).cast("int") for s in starts], F.lit(0))
    rows = rows.withColumn("shard", shard).withColumn("block", F.shiftright("place", PLACE_BITS - bits))
    # At most 2**MAX_BLOCK_BITS blocks and one more for each shard.
    counts = rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    offsets = F.broadcast(counts.select("shard", "block", before.alias("before")))
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("place"))
    placed = rows.drop("bytes").join(offsets, ["shard", "block"]).withColumn("number", number)
    return placed.select("row.*", "shard", (F.col("before") + F.col("number") - 1).alias("slot"))
