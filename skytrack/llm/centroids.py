"""Clusters of vectors around centroids, in whole numbers, with few full distances.

Some of the vectors serve as pivots. They span a simplex, and a vector's
distances to them place it as one more corner, the apex: one coordinate for each
dimension of the simplex and its height above it. Vectors keep these
coordinates, so that each round only has to place the centroids anew. The
distance between two apexes is never more than that of what they stand for, and
with one apex mirrored at the simplex never less. A centroid whose lower bound
is above another one's upper bound cannot be the nearest, and only the rest are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.llm.steps import extended, save_step

# Pivots are chosen from this many vectors for each component.
CHOICES = 4
# Larger components count as this much, so that squared distances fit 64 bits.
LARGEST = 1 << 26
# Relative to the squared lengths involved; far above the rounding error of the bounds.
SLACK = 1e-5


def whole_vectors(vector: Column, size: int, scale: float) -> Column:
    """``floor(scale * x)`` of each component; null unless there are ``size`` finite ones."""
    v = vector.cast("array<double>")
    usable = (F.size(v) == size) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    most = F.lit(float(LARGEST))
    return F.when(usable, F.transform(v, lambda x: F.floor(F.greatest(-most, F.least(most, x * scale))).cast("int")))


class Simplex:
    """The simplex of some pivots, and the apexes of other vectors over it."""

    def __init__(self, choices: np.ndarray, most: int):
        """Take the first of ``choices``, then always the one highest above the simplex so far."""
        points = choices.astype(np.float64) if len(choices) else np.zeros((1, choices.shape[1]))
        rows, rest = [0], points - points[0]
        axes = np.zeros((0, points.shape[1]))
        while len(rows) < min(most, len(points)):
            heights = np.sqrt((rest ** 2).sum(1))
            best = int(heights.argmax())
            if heights[best] <= 1e-2 * np.sqrt(((points - points[0]) ** 2).sum(1).max(initial=1)):
                break
            axes = np.vstack([axes, rest[best] / heights[best]])
            rest = rest - np.outer(rest @ axes[-1], axes[-1])
            rows.append(best)
        self.pivots = points[rows].astype(np.int64)
        corners = (points[rows[1:]] - points[0]) @ axes.T
        self.lengths = (corners ** 2).sum(1)
        self.solve = np.linalg.inv(corners).T if len(corners) else corners

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's place from its distances to the pivots alone; the last column is the height."""
        squares = np.stack([((vectors - p) ** 2).sum(1) for p in self.pivots], 1).astype(np.float64)
        base = (squares[:, :1] - squares[:, 1:] + self.lengths) / 2 @ self.solve
        height = np.sqrt(np.maximum(squares[:, 0] - (base ** 2).sum(1), 0))
        return np.column_stack([base, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """For each vector the nearest centroid (the first of equals), its squared distance, and how many were compared."""
    places = simplex.apexes(centroids)
    own, other = (apexes ** 2).sum(1)[:, None], (places ** 2).sum(1)
    flat, heights = apexes[:, :-1] @ places[:, :-1].T, np.outer(apexes[:, -1], places[:, -1])
    slack = SLACK * (own + other) + 1
    low, high = own + other - 2 * (flat + heights) - slack, own + other - 2 * (flat - heights) + slack
    row, choice = np.nonzero(low <= high.min(1, keepdims=True))
    squares = np.empty(len(row), np.int64)
    for i in range(0, len(row), 65536):
        part = slice(i, i + 65536)
        squares[part] = ((vectors[row[part]] - centroids[choice[part]]) ** 2).sum(1)
    best = np.lexsort((choice, squares, row))
    first = best[np.searchsorted(row, np.arange(len(vectors)))]
    return choice[first], squares[first], len(row)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, size: int, scale: float = 256, seed: int = 0, pivots: int | None = None,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Two tables: each usable vector's id, ``cluster`` and squared ``distance``, and each ``cluster``'s ``centroid``.

    Components become ``floor(scale * x)``, and all further work is exact.
    Vectors without exactly ``size`` components, or with null or non-finite
    ones, are left out. The first centroids are the vectors with the least
    SHA-256 of ``seed:id`` (rows that share an id by their components; a null
    id is written as nothing); fewer vectors make fewer clusters. Each round
    assigns every vector to the nearest centroid, the lower number of equals,
    and moves each centroid to the floor of its vectors' mean; one without
    vectors stays. A last assignment follows.

    ``pivots`` changes the speed only. Evenly spread vectors need nearly as many
    as they have components, the default, for bounds that leave one or two
    centroids to compare; fewer do where vectors lie near a flat.

    The driver holds the centroids and their sums only. Other columns are not kept.
    """
    rows = vectors.select(F.col(f"`{id_col}`").alias("vec"), whole_vectors(F.col(f"`{vector_col}`"), size, scale).alias("v"))
    rows = rows.where("v is not null")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec").cast("string"), F.lit(""))).cast("binary"), 256)
    first = rows.select(rank.alias("rank"), "v").orderBy("rank", "v").limit(max(clusters, CHOICES * size)).collect()
    choices = np.array([r.v for r in first], np.int64).reshape(-1, size)
    centroids, simplex = choices[:clusters].copy(), Simplex(choices, pivots or size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apexes = simplex.apexes(_matrix(batch.column(1)).astype(np.int64))
                packed = pa.FixedSizeListArray.from_arrays(pa.array(apexes.ravel()), apexes.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, packed], ["vec", "v", "apex"])

    placed = save_step(rows.mapInArrow(place, extended(rows.schema, "apex array<double>")), "placed-vectors")
    for _ in range(rounds):
        for number, count, total in _sums(placed, centroids, simplex):
            centroids[number] = [t // count for t in total]
    assigned = save_step(_assign(placed, centroids, simplex), "assigned-vectors").withColumnRenamed("vec", id_col)
    table = vectors.sparkSession.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    return assigned, table


def _sums(placed: DataFrame, centroids: np.ndarray, simplex: Simplex) -> list[tuple[int, int, list[int]]]:
    """Number of vectors and componentwise sum of each centroid that has any, added up within each task first."""
    size = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column(0)).astype(np.int64)
                cluster, _, _ = nearest(v, _matrix(batch.column(1)), centroids, simplex)
                counts += np.bincount(cluster, minlength=len(centroids))
                order = np.argsort(cluster, kind="stable")
                found, starts = np.unique(cluster[order], return_index=True)
                totals[found] += np.add.reduceat(v[order], starts)
        used = np.flatnonzero(counts)
        sums = [pa.array(totals[used, i]) for i in range(size)]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), *sums], ["cluster", "n", *names])

    names = [f"s{i}" for i in range(size)]
    parts = placed.select("v", "apex").mapInArrow(add, ", ".join(f"{c} long" for c in ["cluster", "n", *names]))
    # Sums over the whole table may need more than 64 bits.
    sums = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in names])
    return [(r[0], r[1], [int(x) for x in r[2:]]) for r in sums.collect()]


def _assign(placed: DataFrame, centroids: np.ndarray, simplex: Simplex) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, squares, _ = nearest(_matrix(batch.column(1)).astype(np.int64), _matrix(batch.column(2)), centroids, simplex)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(squares)], ["vec", "cluster", "distance"])

    return placed.mapInArrow(assign, extended(placed.select("vec").schema, "cluster int, distance long"))
