"""Centroid clustering with exact integer arithmetic.

Every round builds a vantage-point tree over the centroids and sends it to the
tasks.  A vector walks the tree best first: it visits the node with the smallest
possible distance next and stops when no open node can hold a centroid as near
as the best one.  Tasks return one sum per centroid, so a round moves a few rows
per task and reads the vectors once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.vectors import integer_rows

# Vectors that walk the tree together; bounds a task's working arrays.
WALKERS = 4096
# Distances are compared with this much room, as square roots are rounded.
ROOM = 1e-6


@dataclass
class VantageTree:
    """One node per centroid: it holds the centroid and splits the rest into a nearer and a farther half.

    ``child`` gives the two halves' nodes (-1: none), ``near`` and ``far`` the
    smallest and largest distance of their centroids from the node's own.
    """

    centroids: np.ndarray
    number: np.ndarray
    child: np.ndarray
    near: np.ndarray
    far: np.ndarray


def vantage_tree(centroids: np.ndarray) -> VantageTree:
    """The tree over the rows of ``centroids``; equal rows are allowed."""
    k = len(centroids)
    tree = VantageTree(centroids, np.zeros(k, np.int64), np.full((k, 2), -1), np.zeros((k, 2)), np.zeros((k, 2)))
    made, open_parts = 1, [(0, np.arange(k))]
    while open_parts:
        node, members = open_parts.pop()
        tree.number[node], rest = members[0], members[1:]
        gaps = np.sqrt(((centroids[rest] - centroids[members[0]]) ** 2).sum(axis=1))
        order = np.argsort(gaps, kind="stable")
        for side, half in enumerate(np.array_split(order, 2)):
            if len(half):
                tree.child[node, side], tree.near[node, side], tree.far[node, side] = made, gaps[half[0]], gaps[half[-1]]
                open_parts.append((made, rest[half]))
                made += 1
    return tree


def nearest(tree: VantageTree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (of equally near ones the smallest number) and squared distance."""
    n, k = len(vectors), len(tree.centroids)
    best, label = np.full(n, np.iinfo(np.int64).max), np.full(n, k)
    least = np.full((n, k), np.inf)
    least[:, 0] = 0
    walking = np.arange(n)
    while len(walking):
        node = least[walking].argmin(axis=1)
        bound = least[walking, node]
        # A centroid exactly as near as the best one may have a smaller number, so its node stays open.
        going = bound <= np.sqrt(best[walking].astype(np.float64)) + ROOM
        walking, node, bound = walking[going], node[going], bound[going]
        least[walking, node] = np.inf
        number = tree.number[node]
        squared = ((vectors[walking] - tree.centroids[number]) ** 2).sum(axis=1)
        better = (squared < best[walking]) | ((squared == best[walking]) & (number < label[walking]))
        best[walking[better]], label[walking[better]] = squared[better], number[better]
        away = np.sqrt(squared.astype(np.float64))
        for side in (0, 1):
            child = tree.child[node, side]
            has = child >= 0
            gap = np.maximum(tree.near[node, side] - away, away - tree.far[node, side])
            least[walking[has], child[has]] = np.maximum(bound, gap)[has]
        walking = walking[np.isfinite(least[walking]).any(axis=1)]
    return label, best


def _assigned(batch: pa.RecordBatch, tree: VantageTree, scale: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows that take part with their integer vectors, centroids and squared distances, some thousand at a time."""
    width = tree.centroids.shape[1]
    for start in range(0, batch.num_rows, WALKERS):
        rows, vectors = integer_rows(batch.column("vector").slice(start, WALKERS), scale, width, exact=True)
        yield rows + start, vectors, *nearest(tree, vectors)


def _sums(vectors: DataFrame, tree: VantageTree, scale: int) -> list:
    """Per centroid the number of its vectors and their component sums."""
    k, width = tree.centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
        for batch in batches:
            for _, values, label, _ in _assigned(batch, tree, scale):
                np.add.at(sums, label, values)
                counts += np.bincount(label, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "vectors": counts[used], "sums": list(sums[used])}, schema=schema)

    schema = pa.schema([("cluster", pa.int32()), ("vectors", pa.int64()), ("sums", pa.list_(pa.int64()))])
    parts = vectors.select("vector").mapInArrow(add_up, "cluster int, vectors long, sums array<long>")
    total = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}") for i in range(width)]
    return parts.groupBy("cluster").agg(F.sum("vectors").alias("vectors"), F.array(*total).alias("sums")).collect()


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    clusters: int = 16,
    width: int = 64,
    scale: int = 64,
    rounds: int = 3,
    seed: int = 1,
) -> tuple[DataFrame, np.ndarray]:
    """``(id, cluster, distance)`` of every vector that takes part, and the final centroids.

    Components count as ``floor(scale * x)``; ``distance`` is squared and exact.
    The first centroids are the vectors whose hashed seed and id are smallest.
    A round moves each centroid to the rounded-down mean of its vectors; one
    without vectors stays.

    Vectors that are null, have another width or hold a null or non-finite
    component are left out.  Repeated rows each count.  With fewer vectors than
    ``clusters`` each one starts a cluster; an empty table gives an empty result.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = vectors.where((F.size("vector") == width) & finite)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(order, "vector").limit(clusters).collect()
    id_type = vectors.schema["id"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"id {id_type}, cluster int, distance long"), np.zeros((0, width), np.int64)
    centroids = integer_rows(pa.array([r["vector"] for r in first]), scale, width, exact=True)[1]
    for _ in range(rounds):
        for row in _sums(vectors, vantage_tree(centroids), scale):
            centroids[row["cluster"]] = [int(s) // row["vectors"] for s in row["sums"]]
    tree = vantage_tree(centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, cluster, distance in _assigned(batch, tree, scale):
                columns = [batch.column("id").take(pa.array(rows)), pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    return vectors.mapInArrow(label, f"id {id_type}, cluster int, distance long"), centroids


def centroid_digest(centroid: np.ndarray) -> str:
    """SHA-256 of a centroid's components as decimal text, for comparing runs."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
