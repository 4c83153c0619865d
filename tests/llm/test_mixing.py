"""Source mixtures against targets worked out step by step."""

import random
import re
from collections import Counter, defaultdict

import pytest

from skytrack.llm.mixing import BLOCKS, count_words, lay_out, mix_sources, shard_quotas
from skytrack.llm.queries import source_mixture


def plain_targets(sizes, weights, share, most):
    """Share by weight; while some target is above its limit, cut it there and share the excess among the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    open_ = set(names)
    while left > 1e-9 and open_:
        unit = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in sorted(open_, key=str):
            target[s] += unit * weight[s]
            if target[s] > most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


def made_up_rows():
    pick = random.Random(6)
    rows = [(i, pick.choice(["a", "a", "a", "b", "c", "\xe9", None]), pick.randrange(1, 60)) for i in range(4000)]
    rows += [(4000 + i, "tiny", 5) for i in range(3)] + [(5000, "empty", 0), (5001, "empty", None), (5002, "B", 700), (7, "a", 9), (None, "a", 4)]
    return rows


@pytest.mark.parametrize("shards", [1, 2, 5, 16])
def test_mixture_meets_targets(spark, shards):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1.0) for r in rows], "doc_id long, source string, size int, places string, draw double").repartition(4)
    mixed = mix_sources(docs, [3, 1, 2], 1.5, 2, shards, "size", "source", ["doc_id"])
    assert mixed.columns == ["doc_id", "source", "size", "draw", "source_size", "target", "places"]
    out = mixed.collect()
    assert Counter(r.doc_id for r in out) == Counter(r[0] for r in rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in out:
        size = r["size"] or 0
        sizes[r.source] += size
        taken[r.source] += size * len(r.places)
        largest[r.source] = max(largest[r.source], size)
        assert len(r.places) <= 2
    target = plain_targets(sizes, [3, 1, 2], 1.5, 2)
    for r in out:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
    for s in sizes:
        assert abs(taken[s] - target[s]) <= largest[s] + sizes[s] / BLOCKS
    again = mix_sources(docs.repartition(7), [3, 1, 2], 1.5, 2, shards, "size", "source", ["doc_id"])
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r["size"] or 0)
    assert [r.places for r in sorted(again.collect(), key=key)] == [r.places for r in sorted(out, key=key)]
    laid = lay_out(mixed).collect()
    assert len(laid) == sum(len(r.places) for r in out) and {r.shard for r in laid} == set(range(shards))
    assert [(r.shard, r.position) for r in laid] == sorted((r.shard, r.position) for r in laid)


def test_quotas_add_up_and_vary_by_chance(spark):
    quotas = {1: 1000, 2: 30, 3: 1}
    blocks = spark.createDataFrame(list(quotas.items()), "number int, quota int")
    shares = []
    for seed in range(6):
        found = shard_quotas(blocks, 7, seed).collect()
        by_source, by_shard = Counter(), Counter()
        for r in found:
            by_source[r.number] += r.quota
            by_shard[r.shard] += r.quota
        assert by_source == quotas and len(by_shard) == 7 and max(by_shard.values()) - min(by_shard.values()) <= 3
        shares.append(tuple(sorted((r.shard, r.quota) for r in found if r.number == 2)))
    assert len(set(shares)) > 1


def test_words_and_empty_tables(spark):
    texts = ["one two", " \t\x0b", None, "", "a\xa0b\x1cc d\r\ne", "x" * 500_000 + " y"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in docs.select(count_words(docs.text)).collect()] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    rows = spark.createDataFrame([], "doc_id long, source string, size int")
    assert mix_sources(rows, [1], 1.5, 2, 4, "size", "source", ["doc_id"]).count() == 0


def test_documents_table(spark, sf0001):
    out = source_mixture(spark, sf0001).toPandas()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert len(out) == docs.count() and (out.taken <= 2 * out["size"]).all()
    assert abs(out.taken.sum() - 1.5 * out["size"].sum()) < 0.1 * out["size"].sum()
