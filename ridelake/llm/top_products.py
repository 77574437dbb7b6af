"""Exact search for the largest inner products, by MaxScore.

The dimensions are a query's terms; a dimension's postings are the stored
vectors' components there.  A term adds at most its bound: the query's component
times the largest or smallest component among the vectors.  The terms with the
smallest bounds, which together can't reach the query's present k-th best score,
are non-essential: the postings of the others are traversed for all vectors, and
the non-essential ones are only probed for vectors that may still get into the
first k.  Each task searches its own vectors; the tasks' lists are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.vectors import integer_rows
from ridelake.session import new_work_dir

# Queries sent to the tasks at a time (some megabytes), queries searched
# together in a task, and vectors whose postings are traversed at a time.
QUERIES_PER_PASS = 16_384
QUERIES_AT_ONCE = 256
VECTORS_AT_ONCE = 4096
# Vectors that give a query its first k-th best score.
FIRST_SCORED = 512
# Stands for a missing id; such a row comes last among equal scores.
NO_ID = np.iinfo(np.int64).max
# Below every score.
NO_SCORE = -(1 << 62)


class Best:
    """The k best scores of some queries so far, with the vectors' ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(queries, NO_SCORE)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Merge scored vectors in; of equal scores the smaller ids stay."""
        query, ids, score = (np.concatenate(x) for x in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < self.k
        self.query, self.id, self.score = query[keep], ids[keep], score[keep]
        full = rank == self.k - 1
        self.least[query[full]] = np.maximum(self.least[query[full]], score[full])


def _first_scores(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Score a few vectors in full, for a first k-th best score of each query."""
    scores = queries @ vectors[:FIRST_SCORED].T
    scores[own[:, None] == ids[:FIRST_SCORED]] = NO_SCORE
    if scores.shape[1] > best.k:
        best.least = np.maximum(best.least, np.partition(scores, -best.k, axis=1)[:, -best.k].astype(np.int64))


def max_score(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Add to ``best`` every vector that is among a query's k best; ``own`` ids are left out."""
    bounds = np.maximum(queries * vectors.max(axis=0), queries * vectors.min(axis=0))
    order = np.argsort(-bounds, axis=1, kind="stable")
    # What the terms from each place on can add together; after the last, nothing.
    rest = np.zeros((len(queries), queries.shape[1] + 1), queries.dtype)
    rest[:, :-1] = np.cumsum(np.take_along_axis(bounds, order, axis=1)[:, ::-1], axis=1)[:, ::-1]
    essential = (rest >= np.maximum(best.least, 0)[:, None]).sum(axis=1)
    essential = np.where(best.least > 0, np.minimum(essential, queries.shape[1]), queries.shape[1])
    places = np.argsort(order, axis=1, kind="stable")
    partial = np.where(places < essential[:, None], queries, 0) @ vectors.T
    query, vector = np.nonzero(partial + rest[np.arange(len(queries)), essential][:, None] >= best.least[:, None])
    score, place = partial[query, vector], essential[query]
    other = own[query] != ids[vector]
    query, vector, score, place = query[other], vector[other], score[other], place[other]
    done = []
    while len(query):
        over = place == queries.shape[1]
        done.append((query[over], ids[vector[over]], score[over].astype(np.int64)))
        query, vector, score, place = query[~over], vector[~over], score[~over], place[~over]
        term = order[query, place]
        score = score + queries[query, term] * vectors[vector, term]
        place = place + 1
        still = score + rest[query, place] >= best.least[query]
        query, vector, score, place = query[still], vector[still], score[still], place[still]
    if done:
        best.add(*(np.concatenate(x) for x in zip(*done, strict=True)))


def _numbers(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)


def _search(vectors: DataFrame, own: np.ndarray, queries: np.ndarray, k: int, scale: int) -> DataFrame:
    """Each task's k best vectors of every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = range(0, len(queries), QUERIES_AT_ONCE)
        found = [Best(len(queries[at : at + QUERIES_AT_ONCE]), k) for at in groups]
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
                part = batch.slice(start, VECTORS_AT_ONCE)
                rows, values = integer_rows(part.column("vector"), scale, queries.shape[1], exact=False)
                ids = _numbers(part.column("id"))[rows]
                if not len(rows):
                    continue
                # Floating-point products of integers are exact below 2**53.
                exact = np.abs(values).max(initial=0) * np.abs(queries).max(initial=0) * max(1, queries.shape[1]) < 2**53
                kind = np.float64 if exact else np.int64
                for at, best in zip(groups, found, strict=True):
                    some = slice(at, at + QUERIES_AT_ONCE)
                    args = queries[some].astype(kind), own[some], values.astype(kind), ids, best
                    if not len(best.id):
                        _first_scores(*args)
                    max_score(*args)
        for at, best in zip(groups, found, strict=True):
            ids = pa.array(best.id, mask=best.id == NO_ID)
            columns = [pa.array((best.query + at).astype(np.int32)), ids, pa.array(best.score.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["query", "vec_id", "score"])

    return vectors.mapInArrow(search, "query int, vec_id long, score long")


def _query_blocks(queries: DataFrame, folder: str) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The queries, at most ``QUERIES_PER_PASS`` at a time."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES_PER_PASS):
                part = batch.slice(start, QUERIES_PER_PASS)
                yield pa.RecordBatch.from_pydict({"ids": [part.column("id")], "vectors": [part.column("vector")]}, schema=schema)

    schema = pa.schema([("ids", pa.list_(pa.int64())), ("vectors", pa.list_(pa.list_(pa.float64())))])
    count = queries.count()
    parts = queries.repartition(max(1, -(-count // QUERIES_PER_PASS)))
    parts.mapInArrow(pack, "ids array<long>, vectors array<array<double>>").write.parquet(folder)
    for row in queries.sparkSession.read.parquet(folder).toLocalIterator():
        yield np.array(row["ids"], np.int64), pa.array(row["vectors"], pa.list_(pa.float64()))


def top_products(vectors: DataFrame, is_query, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k vectors with the largest inner product with each query.

    ``is_query`` is a condition on the table's columns.  Components count as
    ``floor(scale * x)``, so scores are exact integers.  Equal scores rank by
    smaller id, a null id last.  A query is never its own result, nor is a row
    that repeats its id; a repeated query row gives its results again.

    Null vectors and those with a null or non-finite component take no part;
    missing components of a shorter vector count as zero.  An empty table, or one
    without queries, gives an empty result.  Other columns are ignored.

    The queries go to the tasks in passes of bounded size, each of which reads the vectors once.
    """
    spark = vectors.sparkSession
    work = new_work_dir(spark, "top_products")
    stored = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    queries = vectors.where(is_query).select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    spark.createDataFrame([], "query_id long, rank int, vec_id long, score long").write.parquet(f"{work}/found/pass=none")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    for number, (ids, column) in enumerate(_query_blocks(queries.where(F.col("id").isNotNull() & F.col("vector").isNotNull()), f"{work}/queries")):
        width = max((len(v) for v in column), default=0)
        rows, values = integer_rows(column, scale, width, exact=False)
        if not len(rows):
            continue
        names = spark.createDataFrame(list(enumerate(ids[rows].tolist())), "query int, query_id long")
        best = _search(stored, ids[rows], values, k, scale).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = best.join(F.broadcast(names), "query").select("query_id", "rank", "vec_id", "score")
        ranked.write.parquet(f"{work}/found/pass={number}")
    return spark.read.parquet(f"{work}/found").drop("pass")
