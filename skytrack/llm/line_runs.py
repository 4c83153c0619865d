"""Runs of lines that repeat across documents, and their removal everywhere but at their first place.

Every line is an id, and every document a sequence of ids. Within a task, prefix
doubling names the run of 1, 2, 4, ... lines at each position: a name is made
from the two names of half its length, so equal runs get equal names in every
task. Two overlapping names cover a run of any length.

Repeats are found by grouping equal names, in place of a suffix array and its
common-prefix lengths: those need all positions of all documents in one order,
sorted anew for each doubling. Only the shortest runs that have enough words and
begin, or end, at each line are grouped. Every line of a longer repeated run lies
in one of these that repeats too, so together they cover the maximal runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.llm.hashing import mix, slice_hashes
from skytrack.llm.steps import extended, save_step, small_batches
from skytrack.llm.text_words import WHITE_SPACE, text_bytes, text_slices

NEW_LINE = 10
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def doubled_names(lines: np.ndarray, longest: int) -> list[np.ndarray]:
    """Names of the runs of 1, 2, 4, ... lines at each position, up to ``longest`` lines."""
    levels = [lines]
    while 2 << (len(levels) - 1) <= longest:
        half, step = levels[-1], 1 << (len(levels) - 1)
        levels.append(mix(half[:-step] * FACTOR + half[step:]))
    return levels


def run_names(levels: list[np.ndarray], starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A name for each run, from the names of its first and its last 2**k lines."""
    out = np.zeros(len(starts), np.uint64)
    level = np.frexp(lengths)[1] - 1
    for k in np.unique(level).tolist():
        at = level == k
        first, last = levels[k][starts[at]], levels[k][starts[at] + lengths[at] - (1 << k)]
        out[at] = mix(first * FACTOR + last + lengths[at].astype(np.uint64))
    return out


def long_runs(raw: np.ndarray, edges: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Of each text, the shortest runs with ``min_words`` words that begin or end at each of its lines.

    Returns the text's number, the first line within it, the number of lines
    and the run's name.
    """
    cut = np.zeros(len(raw) + 1, bool)
    cut[edges[:-1][edges[:-1] < edges[1:]]] = True
    cut[1:] |= raw == NEW_LINE
    starts = np.flatnonzero(cut[:-1])
    ends = np.append(starts[1:], len(raw))
    text = np.searchsorted(edges, starts, "right") - 1
    ends -= (raw[ends - 1] == NEW_LINE) & (ends > starts)
    inside = ~WHITE_SPACE[raw]
    word = inside.copy()
    word[1:] &= ~inside[:-1] | cut[1:-1]
    words = np.concatenate([[0], np.cumsum(word)])
    total = np.append(words[starts], words[-1])
    first, last = np.searchsorted(text, text), np.searchsorted(text, text, "right")
    line = np.arange(len(starts))
    stop = np.searchsorted(total, total[:-1] + min_words)
    begin = np.searchsorted(total, total[1:] - min_words, "right") - 1
    ahead, back = stop <= last, (begin >= first) & (total[1:] >= min_words)
    runs = np.concatenate([line[ahead] * (1 << 32) + stop[ahead], begin[back] * (1 << 32) + line[back] + 1])
    runs = np.unique(runs)
    a, n = runs >> 32, (runs & 0xFFFFFFFF) - (runs >> 32)
    levels = doubled_names(slice_hashes(raw, starts, ends), int(n.max()) if len(n) else 1)
    return text[a], a - first[a], n, run_names(levels, a, n)


def drop_repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text", count_col: str = "lines_removed") -> DataFrame:
    """``docs`` with the later copies of repeated line runs cut from the text column.

    A run counts from ``min_words`` words on; the copy in the document of the
    least id, and there the first, stays; of copies that overlap it, only the
    lines behind it go. Adds ``count_col``, how many lines went,
    replacing a column of that name. Texts without a repeated run, and null texts, are
    unchanged; a text that consists of later copies becomes empty. Rows that
    repeat both id and text count as one document. A null id comes before all
    others.
    """
    row = F.xxhash64(id_col, text_col)
    rows = docs.select(F.col(id_col).alias("doc"), row.alias("row"), F.col(text_col).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, edges = text_bytes(batch.column(2))
            for a, b in text_slices(edges):
                part = edges[a:b + 1]
                if part[-1] == part[0]:
                    continue
                text, first, n, name = long_runs(raw[part[0]:part[-1]], part - part[0], min_words)
                at = pa.array(text + a)
                columns = [batch.column(0).take(at), batch.column(1).take(at), pa.array(first, pa.int32()), pa.array(n, pa.int32()), pa.array(name.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "row", "line", "n", "name"])

    schema = extended(rows.select("doc", "row").schema, "line int, n int, name long")
    runs = save_step(rows.mapInArrow(find, schema), "line-runs")
    place = F.struct("doc", "row", "line")
    interval = runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = runs.join(interval, "name").where(place > F.col("first"))
    # A copy that overlaps the first one loses only the lines behind it.
    beside = F.struct("doc", "row").eqNullSafe(F.struct("first.doc", "first.row"))
    start = F.when(beside, F.greatest("line", F.col("first.line") + F.col("n"))).otherwise(F.col("line"))
    later = later.select("row", start.alias("line"), (F.col("line") + F.col("n") - start).alias("n")).distinct()
    cuts = later.groupBy("row").agg(F.collect_list(F.struct("line", "n")).alias("cuts"))

    names = [c for c in docs.columns if c != count_col]
    kept = docs.select(*[F.col(f"`{c}`") for c in names], row.alias("_row"))
    kept = kept.join(cuts.withColumnRenamed("row", "_row").withColumnRenamed("cuts", "_cuts"), "_row", "left")
    kept = kept.select(*[F.col(f"`{c}`") for c in names], "_cuts")
    at = names.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            cuts, columns = batch.column(batch.num_columns - 1), list(batch.columns[:-1])
            removed = np.zeros(batch.num_rows, np.int32)
            touched = np.flatnonzero(cuts.is_valid().to_numpy(zero_copy_only=False)).tolist()
            if touched:
                texts = columns[at].to_pylist()
                for k in touched:
                    texts[k], removed[k] = cut_lines(texts[k], [(c["line"], c["n"]) for c in cuts[k].as_py()])
                columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], [*names, count_col])

    return kept.mapInArrow(cut, extended(kept.drop("_cuts").schema, f"`{count_col}` int"))


def cut_lines(text: str, cuts: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without the given (first line, number of lines), and how many lines went."""
    lines = text.split("\n")
    gone = np.zeros(len(lines) + 1, np.int64)
    for line, n in cuts:
        gone[line] += 1
        gone[min(line + n, len(lines))] -= 1
    gone = np.cumsum(gone)[:-1] > 0
    return "\n".join(line for line, out in zip(lines, gone.tolist()) if not out), int(gone.sum())
