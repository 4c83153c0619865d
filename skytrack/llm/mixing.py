"""Mixtures of sources with target shares, laid out in shards.

Each source is cut into blocks of nearly equal size, in an order set by hashes.
Its target is a whole number of blocks; beyond all of its blocks, they are taken
again from the first. These quotas are split among the shards by a tree: every
node draws half of its blocks at random, without putting any back, for one half
of its shards, and leaves the rest to the other half. A source's share of the
draw therefore follows a multivariate hypergeometric distribution, and the
shards' quotas add up exactly. Each shard then takes the source's next blocks,
and puts their rows in an order of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skytrack.llm.steps import save_step

# Targets are met to half a block, a 2000th of the source.
BLOCKS = 1000
# Rows of a source that are ordered in one task.
SLICE_ROWS = 200_000


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target``.

    Sources in order of their names, null last, take the weights in turn. All
    together get ``share`` of the sum of sizes, by weight, but none more than
    ``most`` times its own size; what that leaves over goes to the others by
    weight. Sources are few beside rows: one task orders them.
    """
    every = Window.partitionBy(F.lit(0))
    number = F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * most)
    # The sources that reach their limit are those with the least limit for each unit of weight.
    up_to = every.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = up_to.rowsBetween(Window.unboundedPreceding, -1), up_to.rowsBetween(0, Window.unboundedFollowing)
    rest = F.sum("source_size").over(every) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumn("unit", rest / F.sum("weight").over(after)).withColumn("full", F.col("unit") * F.col("weight") >= F.col("most"))
    # Of the others, the first one's unit has nothing taken off that it should share.
    unit = F.max(F.when(~F.col("full"), F.col("unit"))).over(every)
    target = F.when(F.col("full"), F.col("most")).otherwise(unit * F.col("weight"))
    return rows.select(*sizes.columns, target.alias("target"))


def shard_quotas(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split ``blocks`` (``number`` of a source, its ``quota``) into one row for each ``shard`` and source."""
    nodes = blocks.select(F.lit(0).alias("shard"), F.lit(shards).alias("width"), "number", "quota")
    while shards > 1:
        ball = nodes.withColumn("ball", F.explode(F.sequence(F.lit(1), "quota")))
        node = Window.partitionBy("shard", "width")
        place = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), "shard", "width", "number", "ball"), "number", "ball"))
        left = F.floor(F.col("width") / 2).cast("int")
        drawn = place <= F.floor(F.count("*").over(node) * left / F.col("width"))
        side = ball.select(F.when(drawn, F.col("shard")).otherwise(F.col("shard") + left).alias("shard"),
                           F.when(drawn, left).otherwise(F.col("width") - left).alias("width"), "number")
        nodes = side.groupBy("shard", "width", "number").agg(F.count("*").alias("quota"))
        shards = -(-shards // 2)
    return nodes.select("shard", "number", "quota")


def mix_sources(rows: DataFrame, weights: list[int], share: float, most: float, shards: int, size_col: str, source_col: str, order_cols: list[str], seed: int = 0) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``places``, the shards that each row goes to.

    ``places`` has a ``shard`` (from 0) and ``position`` for each time that the
    mixture takes the row, and is empty where it does not. A source's rows are
    taken until they reach its ``target`` (see ``source_targets``), to within a
    2000th of the source and one row. ``size_col`` is a whole number; null
    counts as 0. A null source is one like others. ``order_cols`` should tell
    rows apart: they and ``seed`` decide which are taken, so that reruns agree.
    Columns with the names of new ones are replaced.
    """
    names = [c for c in rows.columns if c not in ("source_size", "target", "places")]
    size = F.coalesce(F.col(f"`{size_col}`"), F.lit(0)).cast("long")
    order = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in order_cols])
    rows = save_step(rows.select(*[F.col(f"`{c}`") for c in names], size.alias("_size"), F.col(f"`{source_col}`").alias("_source"), order.alias("_order")), "rows-to-mix")

    sizes = rows.groupBy(F.col("_source").alias("source")).agg(F.sum("_size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sizes, weights, share, most)
    quota = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * BLOCKS)).otherwise(0).cast("int")
    number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source")))
    targets = save_step(targets.select("*", number.alias("_number"), quota.alias("quota"), F.ceil(F.col("rows") / SLICE_ROWS).alias("_slices")), "mix-targets")

    # Blocks are the ranges of a source's running size, in the order of the
    # hashes. It is summed up by slices, each behind the sizes of those before it.
    sources = targets.select(F.col("source").alias("_name"), "source_size", "target", "_number", "_slices")
    rows = rows.join(sources, F.col("_source").eqNullSafe(F.col("_name"))).drop("_source", "_name")
    rows = rows.withColumn("_slice", F.floor((F.shiftrightunsigned("_order", 32) * F.col("_slices")) / (1 << 32)))
    parts = rows.groupBy("_number", "_slice").agg(F.sum("_size").alias("_part"))
    before = Window.partitionBy("_number").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_number", "_slice", F.coalesce(F.sum("_part").over(before), F.lit(0)).alias("_before"))
    running = Window.partitionBy("_number", "_slice").orderBy("_order", "_size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_sum", F.coalesce(F.sum("_size").over(running), F.lit(0))).join(parts, ["_number", "_slice"])
    at = F.col("_before") + F.col("_sum") + F.col("_size") / 2
    block = F.least(F.floor(at / F.greatest("source_size", F.lit(1)) * BLOCKS), F.lit(BLOCKS - 1)).cast("int")

    quotas = shard_quotas(targets.where("quota > 0").select("_number", "quota").withColumnRenamed("_number", "number"), shards, seed)
    ends = F.sum("quota").over(Window.partitionBy("number").orderBy("shard"))
    draws = quotas.withColumn("end", ends).withColumn("draw", F.explode(F.expr("sequence(end - quota, end - 1)")))
    taken = draws.groupBy(F.col("number").alias("_number"), (F.col("draw") % BLOCKS).cast("int").alias("_block"))
    taken = taken.agg(F.sort_array(F.collect_list(F.struct("draw", "shard"))).alias("_draws"))

    rows = rows.withColumn("_block", block).join(taken, ["_number", "_block"], "left")
    place = lambda d: F.struct(d["shard"].alias("shard"), F.xxhash64(d["draw"], F.col("_order")).alias("position"))
    places = F.transform(F.coalesce("_draws", F.array().cast("array<struct<draw:bigint,shard:int>>")), place)
    return rows.select(*[F.col(f"`{c}`") for c in names], "source_size", "target", places.alias("places"))


def lay_out(mixed: DataFrame) -> DataFrame:
    """The mixture itself: a row for each place, in ``shard`` order and shuffled within each shard.

    Partitions are ranges of shards and positions, so that a shard may be larger than a task can sort.
    """
    rows = mixed.withColumn("_place", F.explode("places"))
    rows = rows.drop("places", "shard", "position").select("*", "_place.shard", "_place.position").drop("_place")
    return rows.repartitionByRange("shard", "position").sortWithinPartitions("shard", "position")


def count_words(text: Column) -> Column:
    """How many words stand between blanks and the control characters from tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
