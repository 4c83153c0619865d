"""Byte-level byte-pair encoding of whole texts, and its inverse.

Each text is cut into pieces by a split pattern. A piece's bytes start as one
token each; then, round after round, every piece merges its leftmost adjacent
pair of least rank, until no pair is in the vocabulary. Pieces are merged many
at a time: those of similar length share a padded matrix, pairs are looked up
in a hash table held in arrays, and rows that are finished leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from skytrack.llm.hashing import slice_hashes
from skytrack.llm.steps import extended, small_batches

# The split pattern that belongs to the public byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PAD = np.uint64(0xFFFFFFFF)
NO_PAIR = np.int64(1 << 40)
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WIDTHS = (4, 6, 8, 10, 12, 16, 20, 24, 32, 48, 64, 96, 128, 256)
MATRIX_CELLS = 1 << 18
CACHED_PIECES = 200_000
SLICE_CHARS = 1 << 19


LETTER, NUMBER, SPACE, OTHER = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For every code point, the class that the split pattern puts it in."""
    every = "".join(map(chr, range(0x110000)))
    kinds = np.full(len(every), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start():found.end()] = kind
    return kinds


def piece_starts(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where ``SPLIT_PATTERN`` starts its matches, for code points of texts that begin at ``edges``.

    A piece is a run of one class. The last white space before other characters
    is cut from its run, and joins them if it is a blank. An apostrophe that
    begins a run takes a contraction's letters with it.
    """
    n = len(points)
    kinds = character_kinds()[points]
    first = np.zeros(n + 1, bool)
    first[edges] = True
    run = first.copy()
    run[1:n] |= kinds[1:] != kinds[:-1]
    start = run.copy()
    ended = np.flatnonzero(run[1:] & ~first[1:] & (kinds == SPACE))
    start[ended] = True
    joins = ended[points[ended] == 32]
    start[joins + 1] = False
    for at in np.flatnonzero((points == 39) & start[:n] & run[:n]).tolist():
        if run[at + 1] and not first[at + 1]:
            end = int(edges[np.searchsorted(edges, at, "right")])
            tail = "".join(map(chr, points[at + 1:min(at + 3, end)]))
            for letters in CONTRACTIONS:
                if tail.startswith(letters):
                    start[at + 1] = False
                    start[at + 1 + len(letters)] = True
                    break
    return np.flatnonzero(start[:n])


def utf8_lengths(points: np.ndarray) -> np.ndarray:
    """How many bytes of UTF-8 each code point takes; a lone surrogate is written as one ``?``."""
    lengths = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
    lengths[(points >= 0xD800) & (points < 0xE000)] = 1
    return lengths


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged id."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        bits = max(4, int(len(pairs) * 4).bit_length())
        self.shift = np.uint64(64 - bits)
        self.last = (1 << bits) - 1
        self.keys = np.full(1 << bits, EMPTY, np.uint64)
        self.values = np.full(1 << bits, NO_PAIR, np.int64)
        for (left, right), merged in pairs.items():
            key = left << 32 | right
            slot = (key * int(MULTIPLIER) & 0xFFFFFFFFFFFFFFFF) >> int(self.shift)
            while self.keys[slot] != EMPTY:
                slot = slot + 1 & self.last
            self.keys[slot], self.values[slot] = key, merged

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids of the pairs, ``NO_PAIR`` where the vocabulary has none."""
        key = (left << np.uint64(32)) | right
        slot = ((key * MULTIPLIER) >> self.shift).astype(np.int64)
        held = self.keys[slot]
        out = np.where(held == key, self.values[slot], NO_PAIR)
        open_ = np.flatnonzero((held != key) & (held != EMPTY))
        flat_key, flat_slot, flat_out = key.ravel(), slot.ravel(), out.ravel()
        while len(open_):
            flat_slot[open_] = (flat_slot[open_] + 1) & self.last
            held = self.keys[flat_slot[open_]]
            found = held == flat_key[open_]
            flat_out[open_[found]] = self.values[flat_slot[open_[found]]]
            open_ = open_[~found & (held != EMPTY)]
        return flat_out.reshape(key.shape)


class BytePairCodec:
    """Encoder and decoder for one vocabulary of byte strings and ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.uint64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left, right] = rank
        self.pairs = pairs
        self.table = PairTable(pairs)
        self.fixed = self._fixed_pieces()
        self.cache = dict(self.fixed)

    def _fixed_pieces(self) -> dict[int, bytes]:
        """Pieces that are a token themselves although merging their bytes ends elsewhere."""
        ends = np.cumsum(self.lengths)
        merged = self._learn(np.frombuffer(b"".join(self.tokens), np.uint8), ends - self.lengths, ends)
        out = {}
        for rank, ids in enumerate(merged):
            if self.lengths[rank] and ids != rank.to_bytes(4, "little"):
                points = np.frombuffer(self.tokens[rank].decode("utf-8", "replace").encode("utf-32-le"), "<u4")
                name = slice_hashes(points, np.array([0]), np.array([len(points)]))
                out[int(name[0])] = rank.to_bytes(4, "little")
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as packed little-endian unsigned 32-bit integers."""
        out, start = [], 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and (end == start or chars + len(texts[end]) <= SLICE_CHARS):
                chars += len(texts[end])
                end += 1
            out += self._encode_slice(texts[start:end])
            start = end
        return out

    def _encode_slice(self, texts: list[str]) -> list[bytes]:
        whole = "".join(texts)
        edges = np.cumsum([0, *map(len, texts)])
        points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), "<u4")
        starts = piece_starts(points, edges)
        ends = np.append(starts[1:], len(points))
        names, first, piece = np.unique(slice_hashes(points, starts, ends), return_index=True, return_inverse=True)
        names = names.tolist()
        if len(self.cache) + len(names) > CACHED_PIECES:
            self.cache = dict(self.fixed)
        known = list(map(self.cache.get, names))
        new = [k for k, ids in enumerate(known) if ids is None]
        if new:
            raw = np.frombuffer(whole.encode("utf-8", "replace"), np.uint8)
            at = np.zeros(len(points) + 1, np.int64)
            np.cumsum(utf8_lengths(points), out=at[1:])
            learned = self._learn(raw, at[starts[first[new]]], at[ends[first[new]]])
            for k, ids in zip(new, learned):
                known[k] = self.cache[names[k]] = ids
        sequence = np.array([*known, None], object)[piece].tolist()
        cuts = np.searchsorted(starts, edges).tolist()
        return [b"".join(sequence[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def _learn(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Packed ids of the pieces ``raw[start:end]``, merged in matrices of similar lengths."""
        out: list[bytes] = [b""] * len(starts)
        sizes = ends - starts
        order = np.argsort(sizes, kind="stable")
        low = 0
        for width in WIDTHS:
            high = int(np.searchsorted(sizes[order], width, "right"))
            step = MATRIX_CELLS // width
            for i in range(low, high, step):
                rows = order[i:min(i + step, high)]
                cell = starts[rows, None] + np.arange(width)
                ids = self.byte_ids[raw[np.minimum(cell, len(raw) - 1)]]
                ids[cell >= ends[rows, None]] = PAD
                self._merge(ids, rows, out)
            low = high
        for k in order[low:].tolist():
            out[k] = self._merge_long(raw[starts[k]:ends[k]])
        return out

    def _merge(self, ids: np.ndarray, where: np.ndarray, out: list[bytes]) -> None:
        merged = self.table.find(ids[:, :-1], ids[:, 1:])
        while len(where):
            at = merged.argmin(1) if merged.shape[1] else np.zeros(len(where), np.int64)
            best = merged[np.arange(len(where)), at] if merged.shape[1] else np.full(len(where), NO_PAIR)
            live = best < NO_PAIR
            if not live.all():
                done = ids[~live]
                packed, stride = done.astype("<u4").tobytes(), 4 * ids.shape[1]
                for k, (row, n) in enumerate(zip(where[~live].tolist(), (done != PAD).sum(1).tolist())):
                    out[row] = packed[k * stride:k * stride + 4 * n]
                where, ids, merged, at, best = where[live], ids[live], merged[live], at[live], best[live]
                if not len(where):
                    break
            row, columns = np.arange(len(where)), ids.shape[1]
            ids[row, at] = best
            keep = np.ones(ids.shape, bool)
            keep[row, at + 1] = False
            ids = ids[keep].reshape(len(where), columns - 1)
            keep = np.ones(merged.shape, bool)
            keep[row, at] = False
            merged = merged[keep].reshape(len(where), columns - 2)
            left = at > 0
            merged[row[left], at[left] - 1] = self.table.find(ids[row[left], at[left] - 1], ids[row[left], at[left]])
            right = at < columns - 2
            merged[row[right], at[right]] = self.table.find(ids[row[right], at[right]], ids[row[right], at[right] + 1])

    def _merge_long(self, data: np.ndarray) -> bytes:
        """The same merges for one very long piece, with a heap of its pairs."""
        ids = self.byte_ids[data].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        find, heap = self.pairs.get, []
        for i in range(len(ids) - 1):
            if (rank := find((ids[i], ids[i + 1]))) is not None:
                heap.append((rank, i, ids[i], ids[i + 1]))
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (rank := find((ids[a], ids[b]))) is not None:
                    heapq.heappush(heap, (rank, a, ids[a], ids[b]))
        return np.array([x for x in ids if x >= 0], "<u4").tobytes()


def read_ranks(path: str) -> bytes:
    """The rank file's bytes (a vocabulary of fixed size, about a megabyte)."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> BytePairCodec:
    """The codec for a rank file's bytes, built once in each Python process."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    return BytePairCodec({base64.b64decode(token): int(rank) for token, rank in lines})


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Replace the text column by its packed token ids.

    Whole texts are encoded, without special tokens. ``ids_col`` is binary:
    little-endian unsigned 32-bit ids, four bytes a token. Null and empty texts
    give an empty value. Other columns pass through; a column that already has
    the name ``ids_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
            ids = pa.array(bpe.encode(texts), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], [*names, ids_col])

    names = [c for c in docs.columns if c not in (text_col, ids_col)]
    rows = docs.select(*[f"`{c}`" for c in names], f"`{text_col}`")
    schema = extended(docs.select(*[f"`{c}`" for c in names]).schema, f"`{ids_col}` binary")
    return rows.mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "text_bytes") -> DataFrame:
    """Add the bytes that packed token ids stand for, as ``bytes_col``. Null ids give empty bytes."""
    shared = rows.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    names = [c for c in rows.columns if c != bytes_col]
    at = names.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for batch in small_batches(batches):
            texts = [bpe.decode(ids or b"") for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*names, bytes_col])

    rows = rows.select(*[f"`{c}`" for c in names])
    return rows.mapInArrow(decode, extended(rows.schema, f"`{bytes_col}` binary"))
