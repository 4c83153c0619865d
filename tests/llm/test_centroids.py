"""Clusters of whole-number vectors against plain rounds over all pairs."""

import hashlib
import math
import random

import numpy as np
import pytest

from skytrack.llm.centroids import Simplex, cluster_vectors, nearest
from skytrack.llm.queries import vector_clusters


def plain_clusters(rows, clusters, rounds, size, seed):
    """(id, cluster, squared distance) of every usable row, and the centroids."""
    kept = []
    for i, v in rows:
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v):
            kept.append((i, [math.floor(256 * x) for x in v]))
    name = lambda row: (hashlib.sha256(f"{seed}:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1])
    centroids = [v for _, v in sorted(kept, key=name)[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, found) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, k, d) for (i, _), (d, k) in zip(kept, assign())], centroids


def made_up_vectors(count, size, seed):
    pick = random.Random(seed)
    middles = [[pick.gauss(0, 1) for _ in range(size)] for _ in range(5)]
    rows = [(i, [x + pick.gauss(0, 0.3) for x in pick.choice(middles)]) for i in range(count)]
    rows += [(count, rows[0][1]), (0, rows[1][1]), (None, rows[2][1]), (None, rows[3][1]), (7, [0.0] * size), (8, [0.5] * size)]
    odd = [None, [], [1.0] * (size - 1), [None] + [1.0] * (size - 1), [float("nan")] + [1.0] * (size - 1), [float("inf")] * size]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)]


@pytest.mark.parametrize("clusters,pivots", [(12, None), (12, 3), (1, 1), (500, None)])
def test_clusters_equal_plain_rounds(spark, clusters, pivots):
    rows = made_up_vectors(150, 6, clusters)
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(5)
    found, centroids = cluster_vectors(vectors, clusters, 3, 6, seed=2, pivots=pivots)
    expected, middles = plain_clusters(rows, clusters, 3, 6, 2)
    order = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected, key=order)
    assert [r.centroid for r in centroids.orderBy("cluster").collect()] == middles


def test_no_vectors_and_equal_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    found, centroids = cluster_vectors(spark.createDataFrame([(1, None)], schema), 4, 2, 3)
    assert found.count() == 0 and centroids.count() == 0
    found, _ = cluster_vectors(spark.createDataFrame([(i, [1e300, -1e300, 2.0]) for i in range(9)], schema), 4, 2, 3)
    assert {tuple(r)[1:] for r in found.collect()} == {(0, 0)}


def test_bounds_leave_few_centroids():
    pick = np.random.default_rng(4)
    vectors = pick.integers(-256, 256, (3000, 32))
    centroids, simplex = vectors[:20], Simplex(vectors[:128], 32)
    cluster, squares, compared = nearest(vectors, simplex.apexes(vectors), centroids, simplex)
    full = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert (cluster == full.argmin(1)).all() and (squares == full.min(1)).all()
    assert compared < 3 * len(vectors)


def test_embeddings_table(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    expected, middles = plain_clusters(rows, 40, 5, 64, 2)
    sums = {}
    for _, k, d in expected:
        sums[k] = sums.get(k, 0) + d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middles]
    expected = sorted((i, k, d, sums[k], sum(sums.values()), digests[k]) for i, k, d in expected)
    assert sorted(map(tuple, vector_clusters(spark, sf0001).collect())) == expected
