"""Groups of documents whose sets of word runs are nearly equal.

1. Each text becomes its set of distinct word runs (shingles), and documents
   with equal sets form one class.
2. Classes that agree on the least hashes of several shingles at once
   (MinHash bands) are gathered into loose groups. This only bounds where to
   look: with the defaults, two sets at the threshold miss each other once in
   several million pairs.
3. A loose group is compared in tiles of bounded size, cut by set size, since
   sets of very different sizes cannot be similar. Within a tile, hashed
   bitmaps bound each overlap from above, and only pairs that pass have their
   sorted arrays intersected exactly. Sets that are already connected are not
   compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.llm.components import connected_components
from skytrack.llm.hashing import mix
from skytrack.llm.steps import extended, save_step, sorted_groups
from skytrack.llm.text_words import WHITE_SPACE, find_words, shingles, text_bytes, text_slices

BANDS, ROWS = 48, 6
TILE_SHINGLES = 400_000
BITMAP_BYTES = 32 << 20

_random = np.random.default_rng(11)
FACTORS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)[:, None] | np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)[:, None]


def text_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text, a slice of the column in memory at a time."""
    raw, edges = text_bytes(column)
    for a, b in text_slices(edges):
        part = edges[a:b + 1]
        yield from shingles(find_words(raw[part[0]:part[-1]], part - part[0], WHITE_SPACE), size)


def set_name(values: np.ndarray) -> int:
    """A signed 64-bit name that equal sets share."""
    total = mix(np.array([np.add.reduce(mix(values)) + np.uint64(len(values))], np.uint64))
    return int(total.view(np.int64)[0])


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for each band, from the least of its hash functions over the set."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(least, (FACTORS * short[i:i + 2048] + SHIFTS).min(1), out=least)
    key = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
    return key.view(np.int64)


def find_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough pairs with ``100 * overlap >= percent * union`` to connect all that such pairs connect."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sets, sizes = [sets[i] for i in order], sizes[order]
    width = 64
    while width < 8 * sizes[-1] and width * len(sets) * 2 <= 8 * BITMAP_BYTES:
        width *= 2
    marks = np.zeros((len(sets), width // 64), np.uint64)
    for row, values in zip(marks, sets):
        bit = values & np.uint64(width - 1)
        np.bitwise_or.at(row, (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    waiting, links, stack = np.ones(len(sets), bool), [], []
    for seed in range(len(sets)):
        if waiting[seed]:
            waiting[seed] = False
            stack.append(seed)
        while stack:
            p = stack.pop()
            a = np.searchsorted(sizes, -(-percent * sizes[p] // 100))
            b = np.searchsorted(sizes, 100 * sizes[p] // percent, "right")
            near = a + np.flatnonzero(waiting[a:b])
            if not len(near):
                continue
            shared = np.bitwise_count(marks[near] & marks[p]).sum(1, dtype=np.int64)
            own, other = np.bitwise_count(marks[p]).sum(dtype=np.int64), np.bitwise_count(marks[near]).sum(1, dtype=np.int64)
            most = np.minimum(sizes[p] - (own - shared), sizes[near] - (other - shared))
            near = near[most * (100 + percent) >= percent * (sizes[p] + sizes[near])]
            if not len(near):
                continue
            values, starts = np.concatenate([sets[k] for k in near]), np.cumsum(sizes[near]) - sizes[near]
            at = np.minimum(np.searchsorted(sets[p], values), sizes[p] - 1)
            overlap = np.add.reduceat((sets[p][at] == values).astype(np.int64), starts)
            near = near[overlap * (100 + percent) >= percent * (sizes[p] + sizes[near])]
            waiting[near] = False
            links += [(int(order[p]), int(order[k])) for k in near]
            stack += near.tolist()
    return links


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Words are what lies between ASCII white space, with A-Z lower-cased. A text
    with fewer than ``words`` words is one shingle. Two documents link when
    their sets' overlap is at least ``percent`` hundredths of their union;
    ``component_id`` is the least id that a document reaches over links.

    A null, empty or blank text has 0 shingles and links with nothing. Rows
    without an id keep a row, and their ``component_id`` is that of their equals
    that have ids, else null. Rows that repeat an id each get their own row.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, keys = [], [], []
            for values in text_sets(batch.column(1), words):
                counts.append(len(values))
                names.append(set_name(values) if len(values) else None)
                keys.append(band_keys(values) if len(values) else None)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(names, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "name", "keys"])

    schema = extended(rows.select("doc").schema, "n long, name long, keys array<long>")
    profiles = save_step(rows.mapInArrow(profile, schema), "set-profiles")
    classes = profiles.where("name is not null").groupBy("name").agg(F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("keys").alias("keys"))
    classes = save_step(classes, "set-classes")

    bands = classes.select("name", F.explode("keys").alias("key"))
    hubs = bands.groupBy("key").agg(F.min("name").alias("hub"), F.max("name").alias("last")).where("hub != last")
    loose = connected_components(bands.join(hubs, "key").where("name != hub").select("name", "hub"))
    links = _verified_links(rows, classes, loose, words, percent)
    groups = connected_components(links)

    named = classes.select("name", "doc").join(groups.withColumnRenamed("node", "name"), "name", "left")
    named = named.select("name", "doc", F.coalesce("component", "name").alias("component"))
    least = named.groupBy("component").agg(F.min("doc").alias("component_id"))
    named = named.join(least, "component").select("name", "component_id")
    out = profiles.select("doc", "n", "name").join(named, "name", "left")
    return out.select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))


def _verified_links(rows: DataFrame, classes: DataFrame, loose: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between class names, from exact comparisons within the loose groups."""
    members = classes.select("name", "doc", "n").join(loose.withColumnRenamed("node", "name"), "name")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / TILE_SHINGLES).alias("blocks"))
    step = float(np.log(100 / percent))
    members = members.join(blocks, "component").withColumn("band", F.floor(F.log("n") / step))
    texts = rows.join(members, "doc")
    # A group that fills one tile is compared as a whole. A larger one is cut by
    # size band and, within neighbouring bands, into pairs of hashed blocks.
    own = F.pmod(F.xxhash64("name"), F.col("blocks"))
    texts = texts.withColumn("low", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array(F.col("band") - 1, F.col("band")))))
    texts = texts.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = F.xxhash64("component", "low", F.least("own", "other"), F.greatest("own", "other"))
    tiles = texts.select(tile.alias("tile"), "name", "text").repartition("tile").sortWithinPartitions("tile")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for group in sorted_groups(batches, "tile"):
            if group.num_rows > 1:
                sets = (s for chunk in group.column("text").chunks for s in text_sets(chunk, words))
                # Where an id is repeated, its other texts came along and are not the class's own.
                own = {n: s for n, s in zip(group.column("name").to_pylist(), sets) if n == set_name(s)}
                names = list(own)
                found += [(names[a], names[b]) for a, b in find_links(list(own.values()), percent)]
            if len(found) > 10_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    return tiles.mapInArrow(compare, "a long, b long")


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that are similar to one of a smaller id, in the columns of ``docs``.

    Where an id is repeated, each of its texts is a document of its own; a null
    id comes before all others. Rows that repeat both id and text stay or go
    together.
    """
    row = F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(f"`{text_col}`").alias("text"))
    rows = docs.select(row.alias("_row"), F.col(f"`{text_col}`").alias("text"))
    groups = similar_groups(rows, words, percent, "_row", "text")
    later = groups.where("_row != component_id").select("_row").distinct()
    return docs.withColumn("_row", row).join(later, "_row", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
