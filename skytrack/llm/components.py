"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.llm.steps import save_step


def connected_components(links: DataFrame) -> DataFrame:
    """The least node reachable from every node that has a link.

    ``links`` has two columns of one orderable type; direction, repeats, nulls
    and links to itself do not matter. Returns ``node`` and ``component``.

    Alternates two steps until nothing changes: every node points its larger
    neighbours to the least node it knows, then its smaller ones. All state is
    in tables of at most as many rows as there are links, so that neither a
    component nor a node's neighbours have to fit anywhere. The number of
    rounds grows with the logarithm of the longest path.
    """
    a, b = links.columns
    hi, lo = F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")
    stars = save_step(links.where(F.col(a) != F.col(b)).select(hi, lo).distinct(), "links")
    state = _state(stars)
    while True:
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(stars.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars = save_step(small.union(least.select("hi", "m")).distinct(), "links")
        before, state = state, _state(stars)
        if state == before:
            roots = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def _state(stars: DataFrame) -> tuple:
    """Row count and order-free sums over the rows, which tell two tables apart."""
    h = F.xxhash64("hi", "lo")
    sums = [F.sum(h.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(h, 32))]
    return tuple(stars.agg(F.count("*"), *sums).first())
