"""Partitioning helpers for CPU-heavy per-row work.

A source with few splits (one large row group, a topic with few partitions)
would parse JSON or geometry in a handful of tasks.  Such input is spread
round-robin over the cluster's parallelism first; input that already has
enough partitions, as any large table does, is left alone, so no shuffle is
added at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_narrow(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` repartitioned round-robin to ``min_partitions`` (default: the cluster's
    default parallelism) when it has at most half as many partitions.

    With more than half, the idle cores cost less than moving every row."""
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > target:
        return df
    return df.repartition(target)


# Rows per partition for iterative training: every partition returns a full
# array of split statistics per pass, so partitions much smaller than this
# cost more in merging than they gain in parallelism.  Every pass reads about
# 500 bytes a row for 100 trees, so much larger ones would read too much in one task.
TRAINING_ROWS_PER_PARTITION = 250_000


# A small table is still split for parallel training, into parts of this many rows.
SMALL_TRAINING_PARTITIONS = 16
SMALL_PARTITION_ROWS = 5_000


def size_for_training(df: DataFrame, rows: int, rows_per_partition: int = TRAINING_ROWS_PER_PARTITION) -> DataFrame:
    """``df`` spread evenly over a number of partitions that only ``rows`` decides.

    A forest draws its samples per partition, so a number taken from the
    cluster's size would give each cluster another model.
    """
    small = min(SMALL_TRAINING_PARTITIONS, -(-rows // SMALL_PARTITION_ROWS))
    return df.repartition(max(1, small, -(-rows // rows_per_partition)))
