"""Connected components of an edge table, by rounds of joins and aggregates.

Each round points every node at the smallest node in its neighbourhood (first
over larger, then over smaller neighbours), which shortens paths by half, and
writes the edges to the shared folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.session import new_work_dir


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _starred(edges: DataFrame, larger: bool) -> DataFrame:
    """Re-point the neighbours of each node at its smallest neighbour."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        both = both.union(edges.select("b", "a"))
    else:
        both = both.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = both.join(smallest, "u")
    if larger:
        out = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(smallest.select("u", "m"))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; ``edges`` has longs ``a`` and ``b``.

    The component is its smallest node.  No edges give an empty table; loops,
    repeats and either direction are allowed.
    """
    work = new_work_dir(edges.sparkSession, "components")
    edges = _written(edges.select("a", "b").where("a != b").distinct(), f"{work}/0")
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    before, step = edges.agg(mark).first()[0], 0
    while before[0]:
        step += 1
        edges = _written(_starred(_starred(edges, larger=True), larger=False), f"{work}/{step}")
        after = edges.agg(mark).first()[0]
        if after == before:
            break
        before = after
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b")).distinct()
