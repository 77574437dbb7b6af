"""Exact product search and clustering against plain versions, on small made-up vectors with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import centroids, top_products

SCHEMA = "vec_id long, embedding array<float>, id string, query int, score double"


@pytest.fixture(scope="module")
def rows():
    """Random vectors, copies, ties, zeros, extremes, and vectors that take no part."""
    made = np.random.default_rng(2)
    vectors = [list(map(float, v)) for v in np.float32(made.normal(0, 0.3, (400, 8)))]
    vectors[50:90] = [vectors[49]] * 40
    vectors[100] = [0.0] * 8
    vectors[101] = [-1.0] * 8
    rows = [(i, v, "a", 1, 0.5) for i, v in enumerate(vectors)]
    odd = [None, [], [math.nan] * 8, [math.inf] + [0.0] * 7, [None] + [0.5] * 7, [0.5] * 7, [2.0] * 9, [1e30] + [0.0] * 7]
    rows += [(500 + 5 * i, v, None, None, None) for i, v in enumerate(odd)]
    rows += [rows[7], rows[20], (None, vectors[3], "n", 1, 0.5)]
    random.Random(1).shuffle(rows)
    return rows


def _integers(vector, scale):
    whole = vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    return [max(-(2**26), min(2**26, math.floor(scale * x))) for x in vector] if whole else None


def _top(rows, k):
    stored = [(i, _integers(v, 256)) for i, v, *_ in rows]
    stored = [(i, v) for i, v in stored if v is not None]
    out = []
    for q, x in stored:
        if q is not None and q % 10 == 0:
            found = [(-sum(a * b for a, b in zip(x, v, strict=False)), i is None, i) for i, v in stored if i != q]
            found.sort(key=lambda r: (r[0], r[1], r[2] or 0))
            out += [(q, rank, i, -less) for rank, (less, _, i) in enumerate(found[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("k", [5, 1, 1000])
def test_top_products_equal_all_products(spark, rows, k):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = top_products.top_products(table, F.col("vec_id") % 10 == 0, k)
    assert sorted(map(tuple, found.collect()), key=str) == _top(rows, k)


def test_top_products_in_several_passes(spark, rows, monkeypatch):
    for name, size in (("QUERIES_PER_PASS", 9), ("QUERIES_AT_ONCE", 4), ("VECTORS_AT_ONCE", 30), ("FIRST_SCORED", 7)):
        monkeypatch.setattr(top_products, name, size)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, top_products.top_products(table, F.col("vec_id") % 10 == 0).collect()), key=str) == _top(rows, 5)


def test_top_products_without_rows_or_queries(spark, rows):
    assert top_products.top_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    assert top_products.top_products(spark.createDataFrame(rows, SCHEMA), F.lit(False)).count() == 0


def test_non_essential_terms_are_skipped():
    """Only few vectors are scored in full once a query knows a good k-th best score."""
    made = np.random.default_rng(1)
    vectors = made.integers(-90, 90, (3000, 32)).astype(np.float64)
    query = vectors[:1] * 1.0
    best = top_products.Best(1, 3)
    best.add(np.zeros(3, np.int64), np.arange(3), np.full(3, int((query @ query.T)[0, 0] * 0.5)))
    added = []
    best.add = lambda q, ids, score: added.extend(ids)
    top_products.max_score(query, np.array([0]), vectors, np.arange(3000), best)
    assert len(added) < 300


def _clusters(rows, clusters, width, rounds):
    kept = [(i, _integers(v, 64)) for i, v, *_ in rows if v is not None and len(v) == width]
    kept = [(i, v) for i, v in kept if v is not None]
    name = lambda i: hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    centres = [v for _, v in sorted(kept, key=lambda r: (name(r[0]), r[1]))[:clusters]]
    squared = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((squared(v, c), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        labels = [nearest(v)[1] for _, v in kept]
        for k in set(labels):
            own = [v for (_, v), label in zip(kept, labels, strict=True) if label == k]
            centres[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return sorted(((i, *nearest(v)[::-1]) for i, v in kept), key=str), centres


@pytest.mark.parametrize("clusters", [1, 16, 1000])
def test_clusters_equal_plain_version(spark, rows, clusters):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found, final = centroids.cluster_vectors(table, clusters=clusters, width=8)
    expected, centres = _clusters(rows, clusters, 8, 3)
    assert sorted(map(tuple, found.collect()), key=str) == expected
    assert final.tolist() == centres


def test_clusters_without_rows(spark):
    found, final = centroids.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and len(final) == 0


def test_tree_prunes_far_centroids():
    """A walk meets ties at the exact radius and leaves out far branches."""
    centres = np.array([[0, 0], [100, 0], [100, 4], [104, 0], [-50, 50], [0, 0]], np.int64)
    tree = centroids.vantage_tree(centres)
    vectors = np.array([[100, 2], [0, 1], [50, 0], [102, 0]], np.int64)
    label, squared = centroids.nearest(tree, vectors)
    assert label.tolist() == [1, 0, 0, 1] and squared.tolist() == [4, 1, 2500, 4]
