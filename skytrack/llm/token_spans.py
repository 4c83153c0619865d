"""How many tokens each section of a document takes, from one encoding of the whole text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytrack.llm.bpe import codec, read_ranks
from skytrack.llm.steps import extended, small_batches

Spans = list[tuple[int, int]]


def line_spans(text: str) -> Spans:
    """The character ranges of a text's lines; a line's range includes its line break."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")]).tolist()
    ends[-1] -= 1
    return [(a, b) for a, b in zip([0, *ends[:-1]], ends) if a < b]


def tokens_before(text: str, token_bytes: np.ndarray, at: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens lie before each character position in ``at``.

    A token that crosses the position counts before it by ``rule``: ``start``
    (it belongs where its first character is), ``end`` (where its last
    character is) or ``share`` (to both sides, by characters).
    """
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    first_bytes = np.flatnonzero((raw & 0xC0) != 0x80)
    offsets = np.append(first_bytes, len(raw))[at]
    ends = np.cumsum(token_bytes)
    if rule == "start":
        return np.searchsorted(ends - token_bytes, offsets).astype(np.float64)
    if rule == "end":
        return np.searchsorted(ends, offsets, "right").astype(np.float64)
    if rule == "share":
        characters = np.searchsorted(first_bytes, np.append(0, ends))
        spread, token = np.unique(characters, return_index=True)
        last = np.append(token[1:] - 1, len(ends))
        return np.interp(at, spread, last)
    raise ValueError(f"rule must be start, end or share, not {rule}")


def count_section_tokens(docs: DataFrame, ranks_path: str, rule: str = "start", spans: Callable[[str], Spans] = line_spans, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens``, and ``sections`` with start, end and tokens of each.

    The whole text is encoded once. ``spans`` gives the character ranges of a
    text's sections, which may overlap or leave gaps. A token that crosses a
    boundary is allotted by ``rule`` (see ``tokens_before``). When sections
    tile the text their tokens add up to ``n_tokens``. Null and empty texts
    have 0 tokens and no sections. Only the two named columns are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("tokens", pa.float64())]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            totals, rows, starts, ends, tokens = [], [0], [], [], []
            for text, packed in zip(texts, bpe.encode(texts)):
                found = np.array(spans(text), np.int64).reshape(-1, 2)
                before = tokens_before(text, bpe.lengths[np.frombuffer(packed, "<u4")], found, rule)
                totals.append(len(packed) // 4)
                starts.append(found[:, 0])
                ends.append(found[:, 1])
                tokens.append(before[:, 1] - before[:, 0])
                rows.append(rows[-1] + len(found))
            join = lambda parts, type_: pa.array(np.concatenate(parts) if parts else [], type_)
            fields = pa.StructArray.from_arrays([join(starts, pa.int32()), join(ends, pa.int32()), join(tokens, pa.float64())], fields=list(kind.value_type))
            sections = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), fields).cast(kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), sections], [id_col, "n_tokens", "sections"])

    schema = extended(docs.select(id_col).schema, "n_tokens long, sections array<struct<start:int,end:int,tokens:double>>")
    return docs.select(id_col, text_col).mapInArrow(count, schema)
