"""Words of many texts as hashes, found in the UTF-8 bytes of a whole Arrow column at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytrack.llm.hashing import mix, slice_hashes

SLICE_BYTES = 1 << 20

# Between words: blanks and the control characters from tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Between words: every ASCII character but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and, for each text and the end, where it begins. Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[edges[0]:edges[-1]], edges - edges[0]


def text_slices(edges: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``most`` bytes; a longer text is a range of its own."""
    start = 0
    while start < len(edges) - 1:
        end = max(start + 1, int(np.searchsorted(edges, edges[start] + most, "right")) - 1)
        yield start, end
        start = end


@dataclass
class Words:
    """Lower-cased words of some texts: hash, byte range, and the first word of each text (and the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(raw: np.ndarray, edges: np.ndarray, between: np.ndarray) -> Words:
    """The words of texts that begin at ``edges`` in ``raw``; only A-Z are lower-cased."""
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~between[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[edges] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return Words(slice_hashes(LOWER[raw], starts, ends), starts, ends, np.searchsorted(starts, edges))


def shingles(words: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words as sorted hashes; a shorter text's words are one run."""
    n = max(0, len(words.hashes) - size + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words.hashes[k:k + n]
    runs = mix(runs)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            part = np.sort(runs[a:b - size + 1])
            out.append(part[np.append(True, part[1:] != part[:-1])] if len(part) > 1 else part)
        elif b > a:
            whole = np.uint64(b - a)
            for h in words.hashes[a:b]:
                whole = mix(np.array([whole ^ h]))[0]
            out.append(np.array([whole]))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
