"""Neighbour search and clustering against versions that compare all vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from waybill.llm.centroids import cluster, clustered_vectors
from waybill.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, node int"


def _vectors(n, dimensions, seed=1):
    r = np.random.default_rng(seed)
    centres = r.standard_normal((10, dimensions))
    return (centres[r.integers(0, 10, n)] + r.standard_normal((n, dimensions))).astype(np.float32).tolist()


def test_neighbours_against_all_pairs(spark):
    rows = [(i, v, 0) for i, v in enumerate(_vectors(3000, 24))]
    # A tenth are copies of one vector, and some are long.
    rows = [(i, rows[7][1] if i % 10 == 7 else [30 * x for x in v] if i % 500 == 3 else v, 0) for i, v, _ in rows]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 50 == 7, 10).collect()
    vectors = np.array([v for _, v, _ in rows], float)
    hits = 0
    for q in range(7, 3000, 50):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert np.allclose([s for _, _, s in own], scores[[v for _, v, _ in own]])
        assert [s for _, _, s in own] == sorted((s for _, _, s in own), reverse=True)
        hits += len({v for _, v, _ in own} & set(best.tolist()))
    assert hits >= 0.9 * 10 * 60


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (1, [0.0, 2.0], 1), (2, None, 1), (3, [0.0, 0.0], 1), (4, [float("nan"), 1.0], 1),
            (5, [float("inf"), 1.0], 1), (6, [None, 1.0], 1), (7, [], 1), (None, [1.0, 1.0], 1), (8, [3.0], 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = nearest_vectors(frame, F.col("vec_id") % 2 == 0, 5).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == [
        (0, 1, 8, 3.0), (0, 2, 1, 1.0), (0, 3, 1, 0.0), (8, 1, 0, 3.0), (8, 2, 1, 3.0), (8, 3, 1, 0.0)]
    assert nearest_vectors(frame.where("false"), F.lit(True), 5).count() == 0


def _clustered(vectors, ids, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        own = [nearest(v)[1] for v in vectors]
        groups = [[v for v, k in zip(vectors, own) if k == c] for c in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return {i: nearest(v)[::-1] for i, v in zip(ids, vectors)}, centroids


@pytest.mark.parametrize("copies", [False, True])
def test_clusters_against_all_distances(spark, copies):
    vectors = _vectors(400, 6, seed=2)
    if copies:  # among the first centroids too
        vectors = [vectors[i % 5] for i in range(400)]
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [1.0], 0), (902, [None] * 6, 0), (903, [float("nan")] * 6, 0), (904, [1e30] * 6, 0)]
    found, centroids = cluster(spark.createDataFrame(rows + odd, SCHEMA), clusters=7, rounds=5, dimensions=6)
    whole = [[int(np.floor(np.float64(np.float32(x)) * 1024)) for x in v] for v in vectors]
    expected, means = _clustered(whole, list(range(400)), 7, 5)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected
    assert centroids == means


def test_few_or_no_vectors_to_cluster(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (None, [0.0, 0.0], 0)], SCHEMA)
    found, centroids = cluster(frame, dimensions=2)
    assert len(centroids) == 3 and found.count() == 3
    found, centroids = cluster(frame.where("false"), dimensions=2)
    assert not centroids and found.count() == 0


def test_sums_of_distances(spark):
    rows = clustered_vectors(spark, data_dir("sf0.001")).collect()
    sums = {}
    for r in rows:
        sums[r["cluster"]] = sums.get(r["cluster"], 0) + r["distance"]
    assert all(r["cluster_inertia"] == sums[r["cluster"]] and r["inertia"] == sum(sums.values()) for r in rows)
