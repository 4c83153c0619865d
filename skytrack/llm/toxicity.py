"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded before they are read: letters of other scripts that look like
Latin ones, and digits and signs that stand for letters, become those letters.
The lexicon's terms are whole words or beginnings of words. They are found by
an Aho-Corasick automaton, summed by weight, and set against the text's length.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.llm.steps import extended, small_batches

# Cyrillic and Greek letters that look like Latin ones, and the letters they pass for.
HOMOGLYPHS = ("авеѕіјкмнорстухԁӏαεικνορτυχ", "abesijkmhopctyxdlaeikvoptux")
# Digits and signs used in place of letters.
SUBSTITUTES = ("013457@$", "oieastas")
FOLD = str.maketrans(HOMOGLYPHS[0] + SUBSTITUTES[0], HOMOGLYPHS[1] + SUBSTITUTES[1])

# Harmless phrases that contain words of abuse.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "class clown", "sore loser", "foolproof")

WORD = re.compile(r"[^\W_]+")
PREFIXES = range(4, 8)
TERMS_HELD = 300_000
# A term must explain this many documents, and this share of the toxic ones.
FEWEST_DOCUMENTS, LEAST_SHARE = 3, 0.005


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with weights (a word's beginning ends in ``*``), and the curve from density to score."""

    terms: dict[str, float]
    slope: float
    offset: float
    exceptions: tuple[str, ...] = EXCEPTIONS


def fold(text: str) -> tuple[str, str]:
    """The text in lower case, and the same with look-alikes replaced, character by character."""
    lower = text.lower()
    return lower, lower.translate(FOLD)


class Lexicon:
    """An automaton that finds terms at the beginnings of words."""

    def __init__(self, terms: dict[str, float], exceptions: tuple[str, ...] = ()):
        self.machine = ahocorasick.Automaton()
        found: dict[str, list[tuple[str, float | None]]] = {}
        for term, weight in terms.items():
            found.setdefault(term.rstrip("*"), []).append((term, weight))
        for phrase in exceptions:
            found.setdefault(phrase, []).append((phrase, None))
        for key, entries in found.items():
            self.machine.add_word(key, (len(key), entries))
        if found:
            self.machine.make_automaton()

    def find(self, text: str) -> list[tuple[str, float]]:
        """The term and weight of every hit outside the exception phrases; each word counts once."""
        if not len(self.machine):
            return []
        lower, folded = fold(text)
        hits: dict[int, tuple[str, float]] = {}
        excused = []
        for last, (size, entries) in self.machine.iter(folded):
            start, end = last - size + 1, last + 1
            if start and folded[start - 1].isalnum() or not any(map(str.isalpha, lower[start:end])):
                continue
            whole = end == len(folded) or not folded[end].isalnum()
            for term, weight in entries:
                if weight is None:
                    if whole:
                        excused.append((start, end))
                elif (whole or term.endswith("*")) and weight > hits.get(start, ("", 0.0))[1]:
                    hits[start] = term, weight
        # Phrases in order of their ends: a hit is excused if any that ends behind it begins at or before it.
        excused.sort(key=lambda span: span[1])
        ends = [end for _, end in excused]
        begins = list(accumulate((start for start, _ in reversed(excused)), min))[::-1]
        covering = lambda at: bisect_right(ends, at)
        return [hit for at, hit in hits.items() if covering(at) == len(ends) or begins[covering(at)] > at]


def density(hits: list[tuple[str, float]], text: str) -> float:
    """The hits' weight against the text's length, on a logarithmic scale."""
    return float(np.log1p(1000 * sum(w for _, w in hits) / (len(text) / 6 + 20)))


def text_terms(text: str) -> set[str]:
    """The words of a folded text and the beginnings of its longer words."""
    words = set(WORD.findall(fold(text)[1]))
    return words | {w[:n] + "*" for w in words for n in PREFIXES if len(w) > n}


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   most_candidates: int = 4000, most_terms: int = 500, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn a model from the documents that ``labels`` marks 1 (toxic) or 0.

    If there are more than ``most_rows`` labels, a share of the ids, chosen by
    hash, is used instead of all. The lexicon has at most ``most_terms`` terms,
    chosen from the ``most_candidates`` words and beginnings that favour toxic
    documents most. Words within the phrases in ``exceptions`` (in lower case)
    do not count. Null ids, labels and texts teach nothing.
    Without both kinds of examples the model has no terms and scores every text
    near 0.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(id_col).agg(F.max(label_col).cast("int").alias("toxic"))
    share = min(1.0, most_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(id_col, F.col(text_col).alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(known), id_col).select("text", "toxic").distinct()
    sample = sample.persist()
    try:
        totals = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
        if not totals.get(0) or not totals.get(1):
            return ToxicityModel({}, 1.0, -5.0, exceptions)
        candidates = _candidates(sample, totals, most_candidates)
        terms = _choose(_term_sets(sample, candidates), totals, most_terms)
        return _fit(sample, terms, exceptions)
    finally:
        sample.unpersist()


def _candidates(sample: DataFrame, totals: dict[int, int], most: int) -> list[str]:
    """The terms that most favour toxic documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in small_batches(batches):
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic].update(text_terms(text))
            if len(seen[0]) + len(seen[1]) > TERMS_HELD:
                yield tally(*seen)
                seen = (Counter(), Counter())
        yield tally(*seen)

    def tally(clean: Counter, toxic: Counter) -> pa.RecordBatch:
        terms = list(clean.keys() | toxic.keys())
        numbers = [pa.array([count[t] for t in terms], pa.int64()) for count in (clean, toxic)]
        return pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *numbers], ["term", "clean", "toxic"])

    counts = sample.mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rates = (F.col("toxic") / totals[1]) / (F.col("toxic") / totals[1] + (F.col("clean") + 0.5) / totals[0])
    likely = counts.where((F.col("toxic") >= FEWEST_DOCUMENTS) & (rates > 0.8))
    best = likely.orderBy(F.desc(F.col("toxic") * (rates - 0.8)), "term").limit(most)
    return [r[0] for r in best.select("term").collect()]


def _term_sets(sample: DataFrame, candidates: list[str]) -> list[tuple[int, list[str]]]:
    """Which candidates each document has, for documents that have any (at most ``most_rows``)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = set(candidates)
        for batch in small_batches(batches):
            found = [sorted(text_terms(text) & wanted) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.string()))], ["toxic", "terms"])

    return [(r[0], r[1]) for r in sample.mapInArrow(find, "toxic int, terms array<string>").where("size(terms) > 0").collect()]


def _choose(documents: list[tuple[int, list[str]]], totals: dict[int, int], most: int) -> dict[str, float]:
    """Terms that between them explain the toxic documents, each by documents that others leave.

    A word that merely shares a few documents with real terms explains nothing
    more once those are chosen.
    """
    holders: dict[str, tuple[set[int], set[int]]] = {}
    for k, (toxic, terms) in enumerate(documents):
        for term in terms:
            holders.setdefault(term, (set(), set()))[toxic].add(k)
    open_ = {k for k, (toxic, _) in enumerate(documents) if toxic}
    chosen: dict[str, float] = {}
    while holders and len(chosen) < most:
        worth = lambda t: (len(holders[t][1] & open_) - 2 * len(holders[t][0]), len(t), t)
        term = max(holders, key=worth)
        if worth(term)[0] < max(FEWEST_DOCUMENTS, LEAST_SHARE * totals[1]):
            break
        clean, toxic = holders.pop(term)
        chosen[term] = float(np.log((len(toxic) + 0.5) / totals[1]) - np.log((len(clean) + 0.5) / totals[0]))
        open_ -= toxic
    # A term that stands in many toxic documents and no clean one is kept even
    # if others cover them, as one alone may mark the next document.
    for term, (clean, toxic) in holders.items():
        if not clean and len(toxic) >= max(20, totals[1] // 10) and not term.endswith("*"):
            chosen[term] = float(np.log((len(toxic) + 0.5) / totals[1]) - np.log(0.5 / totals[0]))
    top = max(chosen.values(), default=1.0)
    return {term: max(weight, 0.1) / max(top, 0.1) for term, weight in chosen.items()}


def _fit(sample: DataFrame, terms: dict[str, float], exceptions: tuple[str, ...]) -> ToxicityModel:
    """The logistic curve over density; both labels weigh the same in all."""
    rows = _densities(sample, ToxicityModel(terms, 1.0, 0.0, exceptions)).groupBy("toxic", "density").count().collect()
    y, x, n = (np.array(c, np.float64) for c in zip(*rows))
    weight = n / np.where(y == 1, n[y == 1].sum(), n[y == 0].sum())
    features = np.column_stack([x, np.ones_like(x)])
    beta = np.array([1.0, -1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ beta))
        gradient = features.T @ (weight * (p - y)) + 1e-3 * beta
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(2)
        beta = beta - np.linalg.solve(curve, gradient)
    return ToxicityModel(terms, float(beta[0]), float(beta[1]), exceptions)


def _densities(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.terms, model.exceptions)
        for batch in small_batches(batches):
            values = [round(density(lexicon.find(t), t), 2) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(values, pa.float64())], ["toxic", "density"])

    return sample.mapInArrow(measure, "toxic int, density double")


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1; from 0.5 on a text counts as toxic.

    Null and empty texts have the score of a text without hits. A column that
    already has the name ``score_col`` is replaced.
    """
    names = [c for c in docs.columns if c != score_col]
    docs = docs.select(*[F.col(f"`{c}`") for c in names])
    at = names.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.terms, model.exceptions)
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column(at).to_pylist()]
            x = np.array([density(lexicon.find(t), t) for t in texts])
            scores = 1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -50, 50)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*names, score_col])

    return docs.mapInArrow(score, extended(docs.schema, f"`{score_col}` double"))
