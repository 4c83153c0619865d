"""Documents that contain test items, found by searching an index of the items.

Every passage of every document is a query to a BM25 index of the items. Each
score is taken as a share of what the item's own text would score. As in WAND
with block maxima, upper bounds decide what is scored: a passage whose words'
highest shares do not add up to the threshold is skipped, then every block of
items in which the highest shares of that block do not. Many passages are
searched at a time. What is retrieved is then checked for the item's question
and answer word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skytrack.llm.hashing import mix
from skytrack.llm.steps import extended
from skytrack.llm.text_words import PUNCTUATION, find_words, text_bytes, text_slices

K1, B = 1.2, 0.75
BLOCK = 8
SHORTEST_PASSAGE = 64
PASSAGES_AT_ONCE = 256
# Items are searched in sets of this many, so that an index stays small.
ITEMS_AT_ONCE = 5_000


class ItemIndex:
    """An inverted index of test items with blockwise maxima."""

    def __init__(self, texts: list[str], answer_share: float = 1 / 3):
        raw, edges = text_bytes(pa.array(texts, pa.string()))
        words = find_words(raw, edges, PUNCTUATION)
        items = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        # A question and its answer are one text here: its last words are the answer.
        cuts = [max(1, round(len(w) * (1 - answer_share))) for w in items]
        self.questions = [(runs(w[:c]), np.unique(w[:c])) for w, c in zip(items, cuts)]
        self.answers = [(runs(w[max(0, c - 2):]), np.unique(w[max(0, c - 2):])) for w, c in zip(items, cuts)]
        self.passage = max([SHORTEST_PASSAGE, *map(len, items)])
        item = np.repeat(np.arange(len(items)), [len(w) for w in items])
        pairs, tf = np.unique(np.rec.fromarrays([words.hashes, item], names="term,place"), return_counts=True)
        self.terms, term, held = np.unique(pairs.term, return_inverse=True, return_counts=True)
        size = np.array([len(w) for w in items], np.float64)
        norm = K1 * (1 - B + B * size[pairs.place] / max(1.0, size.mean() if len(size) else 1.0))
        value = np.log1p((len(items) - held[term] + 0.5) / (held[term] + 0.5)) * tf * (K1 + 1) / (tf + norm)
        own = np.bincount(pairs.place, value, len(items))
        self.shares = value / own[pairs.place]
        self.items = pairs.place
        self.begin = np.searchsorted(term, np.arange(len(self.terms) + 1))
        # Where each term's blocks begin among its postings, with the blocks' numbers and highest shares.
        block = self.items // BLOCK
        fresh = np.ones(len(block), bool)
        fresh[1:] = (block[1:] != block[:-1]) | (term[1:] != term[:-1])
        self.block_begin = np.append(np.flatnonzero(fresh), len(block))
        self.blocks = block[fresh]
        self.block_best = np.maximum.reduceat(self.shares, self.block_begin[:-1]) if len(block) else np.zeros(0)
        self.term_blocks = np.searchsorted(term[fresh], np.arange(len(self.terms) + 1))
        self.best = np.maximum.reduceat(self.shares, self.begin[:-1]) if len(block) else np.zeros(0)

    def term_of(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word's term, or -1."""
        if not len(self.terms):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def search(self, query: np.ndarray, term: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
        """All items of which a query's terms make up at least ``threshold``.

        ``query`` and ``term`` are pairs without repeats. Returns query, item
        and share of each find.
        """
        count = int(query.max()) + 1 if len(query) else 0
        pair, at = expand(self.term_blocks[term], self.term_blocks[term + 1])
        wide = int(self.blocks.max()) + 1 if len(self.blocks) else 1
        cell = query[pair] * wide + self.blocks[at]
        live = np.bincount(cell, self.block_best[at], count * wide)[cell] >= threshold - 1e-9
        pair, at = pair[live], at[live]
        inner, posting = expand(self.block_begin[at], self.block_begin[at + 1])
        cell = query[pair[inner]] * (wide * BLOCK) + self.items[posting]
        cells, place = np.unique(cell, return_inverse=True)
        share = np.bincount(place, self.shares[posting], len(cells))
        found = share >= threshold
        return cells[found] // (wide * BLOCK), cells[found] % (wide * BLOCK), share[found]


def expand(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position of the ranges, one after the other, behind the number of its range."""
    sizes = end - begin
    which = np.repeat(np.arange(len(sizes)), sizes)
    return which, np.arange(len(which)) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)


def runs(words: np.ndarray) -> np.ndarray:
    """The distinct runs of three words (all words if fewer), as sorted hashes."""
    if len(words) < 3:
        return np.unique(mix(words + np.uint64(1)))
    factor = np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mix((words[:-2] * factor + words[1:-1]) * factor + words[2:]))


def contains(words: np.ndarray, there: np.ndarray, part: tuple[np.ndarray, np.ndarray], least: float) -> tuple[float, bool]:
    """The share of a part's runs that is in a passage, and whether the passage contains the part.

    One changed word takes away three runs, so ``least`` of the runs stands for
    a third of the rest in changed words. In a short part that is less than one
    word, or less than fall there by chance; it is rounded up to whole words. A
    passage that lacks no more than these words and their runs contains the part.
    """
    wanted, own = part
    found = np.isin(wanted, there)
    share = float(found.mean()) if len(wanted) else 0.0
    changed = math.ceil((1 - least) / 3 * len(own) - 1e-9)
    if share >= least or not found.any() or np.count_nonzero(~found) > 3 * changed:
        return share, share >= least
    return share, np.count_nonzero(~np.isin(own, words)) <= changed


def find_contamination(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, question: float = 0.7, answer: float = 0.7, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and item it contains: both ids, ``score``, ``question_overlap`` and ``answer_overlap``.

    Words are runs of letters and digits in lower case. A passage is retrieved
    when its words make up ``threshold`` of the item's own BM25 score; it
    contains the item when it also has the given shares of the three-word runs
    of the question (the item's first two thirds) and the answer (the rest), or
    lacks no more than as many changed words take away: a tenth of the words of
    either, rounded up, for a share of 0.7.
    The values are those of the document's best passage. Passages overlap by
    half and are twice as long as the longest item, so no item is cut apart.

    Items without words, and null or empty texts, match nothing. Rows that
    repeat an id give a row each. Item sets of any size are searched, in parts.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    parts = -(-items.count() // ITEMS_AT_ONCE)
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    ids = StructType([rows.schema["doc"], items.schema["item"]])
    schema = extended(ids, "score double, question_overlap double, answer_overlap double")
    found = docs.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        found = found.union(_search_documents(rows, some, schema, (threshold, question, answer)))
    return found.withColumnRenamed("doc", id_col).withColumnRenamed("item", item_col)


def _search_documents(rows: DataFrame, items: list, schema, shares: tuple[float, float, float]) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast([tuple(r) for r in items])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [name for name, _ in shared.value]
        index = ItemIndex([text for _, text in shared.value])
        for batch in batches:
            raw, edges = text_bytes(batch.column(1))
            hits = []
            for a, b in text_slices(edges):
                part = edges[a:b + 1]
                words = find_words(raw[part[0]:part[-1]], part - part[0], PUNCTUATION)
                for text, item, *values in best_matches(index, words.hashes, words.first, *shares):
                    hits.append((a + text, names[item], *values))
            if hits:
                at, item, *values = zip(*hits)
                columns = [batch.column(0).take(pa.array(at)), pa.array(item, to_arrow_type(schema[1].dataType)), *map(pa.array, values, [pa.float64()] * 3)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(search, schema)


def best_matches(index: ItemIndex, hashes: np.ndarray, first: np.ndarray, threshold: float, question: float, answer: float) -> list[tuple]:
    """For texts whose words begin at ``first``: text, item, score and both overlaps of the best passage that contains the item."""
    half = index.passage
    sizes = np.diff(first)
    counts = np.maximum(1, -(-sizes // half) - 1)
    text = np.repeat(np.arange(len(sizes)), counts)
    start = first[text] + half * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    end = np.minimum(start + 2 * half, first[text + 1])
    term = index.term_of(hashes)
    worth = np.where(term >= 0, index.best[term], 0.0) if len(index.best) else np.zeros(len(term))
    total = np.concatenate([[0], np.cumsum(worth)])
    best: dict[tuple[int, int], tuple] = {}
    able = np.flatnonzero(total[end] - total[start] >= threshold)
    for i in range(0, len(able), PASSAGES_AT_ONCE):
        some = able[i:i + PASSAGES_AT_ONCE]
        query, at = expand(start[some], end[some])
        pairs = np.unique((query * (len(index.terms) + 1) + term[at])[term[at] >= 0])
        query, terms = pairs // (len(index.terms) + 1), pairs % (len(index.terms) + 1)
        live = np.bincount(query, index.best[terms], len(some))[query] >= threshold
        for k, item, score in zip(*(x.tolist() for x in index.search(query[live], terms[live], threshold))):
            k = some[k]
            words = hashes[start[k]:end[k]]
            there = runs(words)
            asked, has_question = contains(words, there, index.questions[item], question)
            answered, has_answer = contains(words, there, index.answers[item], answer)
            if has_question and has_answer:
                key, values = (int(text[k]), item), (score, asked, answered)
                best[key] = max(best.get(key, values), values, key=lambda v: (v[1] + v[2], v[0]))
    return [(*key, *values) for key, values in best.items()]
