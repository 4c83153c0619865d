"""Groups of vectors that point in nearly the same direction.

Random planes cut the space into cells, several times with other planes, and
all pairs within a cell are compared. Pairs that the exact cosine confirms are
united. Within the resulting groups every pair is then compared to count each
vector's links. Both comparisons run in tiles of bounded size, so that a cell or
group may hold any number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.llm.components import connected_components
from skytrack.llm.steps import save_step, sorted_groups

MISSED = 1e-6
BLOCK = 1024


def cuts_needed(rows: int, cosine: float) -> tuple[int, int]:
    """How many planes make the cells of a pass, and after how many passes a pair at ``cosine`` never shared a cell with chance ``MISSED``.

    Evenly spread vectors fill cells of up to ``BLOCK``. A random plane parts
    the pair with chance angle / pi, wherever the other vectors lie. Without
    planes, one pass compares all pairs.
    """
    planes = max(0, math.ceil(math.log2(max(rows, 1) / BLOCK)))
    if not planes:
        return 0, 1
    together = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(MISSED) / math.log1p(-together)) if together < 1 else 1


def units(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, all of one length, as double rows of length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def vector_groups(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their cosine, in double precision, is at least
    ``cosine``; ``component_id`` is the least id that links lead to, and
    ``kept`` marks the vector that has it. Null, empty and zero vectors, those
    with null or non-finite components, and vectors of different lengths link
    with nothing. Rows that repeat an id each get their own row; a row without
    an id takes part, and stands alone only if no linked row has an id.
    """
    v = F.col(vector_col).cast("array<double>")
    size = F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x)
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (size > 0)
    rows = vectors.select(F.col(id_col).alias("vec"), F.when(usable, v).alias("v"))
    rows = save_step(rows.withColumn("name", F.when(F.col("v").isNotNull(), F.xxhash64("v"))), "vectors")
    same = rows.where("v is not null").groupBy("name")
    classes = save_step(same.agg(F.min("vec").alias("vec"), F.count("*").alias("copies"), F.first("v").alias("v")), "vector-classes")

    links = _cell_links(classes, cosine)
    groups = save_step(connected_components(links), "vector-components").withColumnRenamed("node", "name")
    counts = _count_links(groups, classes, cosine)

    named = classes.select("name", "vec", "copies").join(groups, "name", "left").join(counts, "name", "left")
    named = named.withColumn("component", F.coalesce("component", "name"))
    least = named.groupBy("component").agg(F.min("vec").alias("component_id"))
    named = named.join(least, "component").select("name", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("vec", "name").join(named, "name", "left")
    component = F.coalesce("component_id", "vec")
    return out.select(F.col("vec").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec") == component, F.lit(True)).alias("kept"))


def _cell_links(classes: DataFrame, cosine: float) -> DataFrame:
    """Links that connect all vectors which confirmed pairs within cells connect."""
    planes, passes = cuts_needed(classes.count(), cosine)
    weights = 1 << np.arange(planes, dtype=np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            for n in np.unique(lengths).tolist():
                part = batch.take(pa.array(np.flatnonzero(lengths == n)))
                rows = units(part.column(1))
                for k in range(passes):
                    sides = rows @ np.random.default_rng([n, k]).standard_normal((n, planes)) > 0
                    order = pa.array(np.full(part.num_rows, n * passes + k), pa.int64())
                    yield pa.RecordBatch.from_arrays([order, pa.array(sides @ weights, pa.int64()), part.column(0)], ["pass", "cell", "name"])

    cells = classes.select("name", "v").mapInArrow(place, "pass long, cell long, name long")
    cells = save_step(cells.select(F.xxhash64("pass", "cell").alias("component"), "name"), "vector-cells")

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(batches, "tile"):
            a, b, linked = _compare(tile, cosine)
            i, j = np.nonzero(linked)
            if len(i):
                names = tile.column("name").to_numpy()
                first = _first_reached(a[i], b[j], len(names))
                rest = np.flatnonzero(first != np.arange(len(names)))
                yield pa.RecordBatch.from_arrays([pa.array(names[first[rest]]), pa.array(names[rest])], ["a", "b"])

    return _tiles(cells, classes).mapInArrow(connect, "a long, b long")


def _first_reached(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` places, the first place that the links from ``a`` to ``b`` lead to."""
    first = np.arange(count)
    while True:
        low = np.minimum(first[a], first[b])
        after = first.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if np.array_equal(after, first):
            return first
        first = after


def _tiles(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """The vectors of each group, sorted by ``tile``, with every pair of a group in one tile.

    ``groups`` has ``component`` and ``name``. A large group is cut into hashed
    blocks, and every pair of blocks is a tile of bounded size.
    """
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = groups.join(blocks, "component").join(classes.select("name", "copies", "v"), "name")
    members = members.withColumn("own", F.pmod(F.xxhash64("name"), F.col("blocks")))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low = F.least("own", "other")
    tile = F.xxhash64("component", low, F.greatest("own", "other"))
    tiles = members.select(tile.alias("tile"), (F.col("own") == low).alias("left"), (F.col("own") == F.col("other")).alias("whole"), "name", "copies", "v")
    return tiles.repartition("tile").sortWithinPartitions("tile")


def _compare(tile: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of a tile's two blocks (twice the same for a block with itself), and which pairs link."""
    rows = units(tile.column("v").combine_chunks())
    if tile.column("whole")[0].as_py():
        both = np.arange(len(rows))
        linked = rows @ rows.T >= cosine
        np.fill_diagonal(linked, False)
        return both, both, linked
    left = tile.column("left").to_numpy()
    return np.flatnonzero(left), np.flatnonzero(~left), rows[left] @ rows[~left].T >= cosine


def _count_links(groups: DataFrame, classes: DataFrame, cosine: float) -> DataFrame:
    """For each vector of a group, how many other vectors of the group it links with, copies included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = [], []
        for tile in sorted_groups(batches, "tile"):
            a, b, linked = _compare(tile, cosine)
            name, copies = tile.column("name").to_numpy(), tile.column("copies").to_numpy()
            names, counts = [*names, name[a]], [*counts, linked @ copies[b]]
            if a is not b:
                names, counts = [*names, name[b]], [*counts, linked.T @ copies[a]]
            if len(names) > 1000:
                yield _counts(names, counts)
                names, counts = [], []
        if names:
            yield _counts(names, counts)

    return _tiles(groups, classes).mapInArrow(count, "name long, n long").groupBy("name").agg(F.sum("n").alias("others"))


def _counts(names: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(names)), pa.array(np.concatenate(counts).astype(np.int64))], ["name", "n"])
