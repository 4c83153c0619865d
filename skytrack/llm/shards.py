"""Shards of nearly equal size from groups of rows that must stay together.

Groups too large to be levelled out by others are packed one by one; the many
small ones are first gathered into a fixed number of bundles by their key.
What is packed is therefore a list of bounded length, whatever the input's
size. Packing is best-fit decreasing: from the largest down, each item enters
the bin with the least room that still holds it, found in a balanced tree of
remaining room. The capacity is the least one, up to a small step, at which
the wanted number of bins is enough.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skytrack.llm.steps import save_step

BUNDLES = 4096
SLICES = 64

Node = tuple | None


class RoomTree:
    """A randomly balanced search tree of (room, bin) pairs."""

    def __init__(self):
        self.root: Node = None
        self.random = Random(5)

    def add(self, key: tuple[int, int]) -> None:
        less, more = self._split(self.root, key)
        self.root = self._join(self._join(less, (key, self.random.random(), None, None)), more)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the pair with the least room of at least ``size``."""
        less, more = self._split(self.root, (size, -1))
        if more is None:
            return None
        node = more
        while node[2] is not None:
            node = node[2]
        found = node[0]
        _, rest = self._split(more, (found[0], found[1] + 1))
        self.root = self._join(less, rest)
        return found

    def _split(self, node: Node, key: tuple[int, int]) -> tuple[Node, Node]:
        if node is None:
            return None, None
        own, weight, left, right = node
        if own < key:
            less, more = self._split(right, key)
            return (own, weight, left, less), more
        less, more = self._split(left, key)
        return less, (own, weight, more, right)

    def _join(self, a: Node, b: Node) -> Node:
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            return a[0], a[1], a[2], self._join(a[3], b)
        return b[0], b[1], self._join(a, b[2]), b[3]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """A bin for each item, in bins of ``capacity``; an item above that gets a bin of its own."""
    tree, bins, out = RoomTree(), 0, [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take_tightest(sizes[item])
        room, place = found or (max(capacity, sizes[item]), bins)
        bins += found is None
        out[item] = place
        tree.add((room - sizes[item], place))
    return out


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """Bins for all items, at the least capacity that needs no more than ``shards`` bins, to a 4096th."""
    total = sum(sizes)
    low = max(-(-total // shards), max(sizes, default=1), 1)
    step, high = max(1, low // 4096), 0
    packed = best_fit_decreasing(sizes, low)
    while max(packed, default=0) >= shards:
        high = high * 2 or 1
        packed = best_fit_decreasing(sizes, low + high * step)
    short = high // 2
    while high - short > 1:
        middle = (short + high) // 2
        tried = best_fit_decreasing(sizes, low + middle * step)
        if max(tried) < shards:
            packed, high = tried, middle
        else:
            short = middle
    return packed


def assign_shards(rows: DataFrame, shards: int, size_col: str, group_col: str, order_cols: list[str]) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (its place in the shard, without gaps, from 0).

    The sum of ``size_col`` (a whole number; null counts as 0) is nearly equal
    in all shards, and rows with equal ``group_col`` (null is a value like
    others) share a shard. ``order_cols`` fix the order of slots within each of
    a shard's slices; rows equal in them take any order. One group larger than
    an even share makes its shard larger. Columns named ``shard`` or ``slot``
    are replaced.
    """
    rows = rows.drop("shard", "slot").withColumn("_group", F.xxhash64(group_col))
    rows = save_step(rows, "sized-rows")
    size = F.coalesce(F.col(size_col), F.lit(0))
    groups = save_step(rows.groupBy("_group").agg(F.sum(size).alias("size")), "group-sizes")
    total = groups.agg(F.sum("size")).first()[0] or 0
    # At most BUNDLES groups can be this large.
    large = groups.where(F.col("size") > total / BUNDLES).select("_group", "size")
    bundle = F.pmod(F.col("_group"), F.lit(BUNDLES))
    small = groups.where(F.col("size") <= total / BUNDLES).groupBy(bundle.alias("_group")).agg(F.sum("size").alias("size"))
    items = sorted(("large", r[0], r[1]) for r in large.collect()) + sorted(("small", r[0], r[1]) for r in small.collect())
    places = pack_evenly([size for _, _, size in items], shards)

    schema = "kind string, item long, shard int"
    packed = rows.sparkSession.createDataFrame([(kind, item, place) for (kind, item, _), place in zip(items, places)], schema)
    own = F.broadcast(packed.where("kind = 'large'").select(F.col("item").alias("_group"), F.col("shard").alias("_own")))
    bundled = F.broadcast(packed.where("kind = 'small'").select(F.col("item").alias("_bundle"), F.col("shard").alias("_shared")))
    rows = rows.withColumn("_bundle", bundle).join(own, "_group", "left").join(bundled, "_bundle", "left")
    rows = rows.withColumn("shard", F.coalesce("_own", "_shared")).drop("_own", "_shared", "_bundle", "_group")
    return number_slots(rows, order_cols)


def number_slots(rows: DataFrame, order_cols: list[str]) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without gaps.

    A shard is numbered in slices, each behind the rows of the slices before
    it, so that no task has to sort a whole shard.
    """
    rows = rows.withColumn("_slice", F.pmod(F.xxhash64(*order_cols), F.lit(SLICES)).cast("int"))
    counts = rows.groupBy("shard", "_slice").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy(*order_cols))
    numbered = rows.withColumn("_place", place).join(F.broadcast(counts), ["shard", "_slice"])
    return numbered.withColumn("slot", (F.col("_before") + F.col("_place") - 1).cast("long")).drop("_slice", "_place", "_before")
