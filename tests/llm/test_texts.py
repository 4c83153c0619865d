"""Token coding, section counts, similar groups, line runs and benchmark search against plain Python."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from skytrack.llm import jaccard_join
from skytrack.llm.bpe import SPLIT_PATTERN, codec, decode_ids, encode_texts, read_ranks
from skytrack.llm.components import connected_components
from skytrack.llm.decontamination import ItemIndex, find_contamination
from skytrack.llm.jaccard_join import keep_one_of_each, similar_groups
from skytrack.llm.line_runs import drop_repeated_runs
from skytrack.llm.queries import ranks_file
from skytrack.llm.token_spans import count_section_tokens

# Made-up words and texts for the tests.
WORDS = "ba be bi bo bu da de di do du fa fe fi fo fu ga ge gi go gu".split()


def words(seed, n, choices=400):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) + str(pick.randrange(choices) % 7) for _ in range(n))


def edited(text, seed, changes):
    pick, out = random.Random(seed), text.split(" ")
    for _ in range(changes):
        out[pick.randrange(len(out))] = "edit%d" % pick.randrange(10**6)
    return " ".join(out)


@pytest.fixture(scope="module")
def reference():
    bpe = codec(read_ranks(ranks_file()))
    return bpe, tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})


def test_codec_equals_tiktoken(reference):
    bpe, plain = reference
    pick = random.Random(1)
    letters = "ab \n\t\r\x1c\x85\xa0\u200b\u3000'sstrevll01\uff11\xb2\xbd\xe9\xdf\xf1\u4e2d\u6587\U0001f642\x00\u0301\u01c5\xaa.,!?$"
    texts = ["", " ", "\n\n", "don't we'll ''s 's's I'M", "a" * 3000, " " * 700, "ab" * 900, words(3, 500)]
    texts += ["".join(pick.choice(letters) for _ in range(pick.randrange(40))) for _ in range(3000)]
    packed = bpe.encode(texts)
    for text, ids in zip(texts, packed):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text), repr(text[:60])
        assert bpe.decode(ids) == text.encode()


def test_encode_and_decode_tables(spark, reference):
    rows = [(1, "one two", 5), (1, "one two", 5), (2, None, None), (None, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, token_ids int")
    out = decode_ids(encode_texts(docs, ranks_file()), ranks_file()).collect()
    assert sorted((r.doc_id or 0, bytes(r.text_bytes)) for r in out) == [(0, b""), (1, b"one two"), (1, b"one two"), (2, b"")]
    assert encode_texts(docs.limit(0), ranks_file()).count() == 0


@pytest.mark.parametrize("rule", ["start", "end", "share"])
def test_section_tokens_add_up(spark, reference, rule):
    bpe, _ = reference
    texts = ["\xe9t\xe9 one\n\n  two\xdf three\n", "\U0001f642\U0001f643\nx", "", None, "no break", "\n", words(5, 300).replace(" ba", "\nba")]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    for row in count_section_tokens(docs, ranks_file(), rule).collect():
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(bpe.encode([text])[0]) // 4
        assert sum(s.tokens for s in row.sections) == pytest.approx(row.n_tokens)
        assert "".join(text[s.start:s.end] for s in row.sections) == text
        if rule == "start":
            ends = np.cumsum(bpe.lengths[np.frombuffer(bpe.encode([text])[0], "<u4")])
            begins = [0, *ends[:-1]] if len(ends) else []
            for s in row.sections:
                a, b = len(text[:s.start].encode()), len(text[:s.end].encode())
                assert s.tokens == sum(a <= x < b for x in begins)


def test_components(spark):
    pick = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(pick.randrange(60), pick.randrange(60)) for _ in range(40)] + [(None, 3), (900, 900)]
    parent = {x: x for pair in links for x in pair if None not in pair and pair[0] != pair[1]}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = connected_components(spark.createDataFrame(links, "a int, b int"))
    assert {r.node: r.component for r in found.collect()} == {x: root(x) for x in parent}
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0


def brute_groups(rows, size, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    least = {}
    for g, (doc, _) in zip(group, rows):
        least[g] = min(least.get(g, doc), doc)
    return sorted((doc, len(s), least[g]) for (doc, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("tile", [400_000, 3_000])
def test_similar_groups_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", tile)
    texts = [None, "", " \n\t", "one two", "ONE  two", "one two three", "\xc4B c d e", "\xe4B c d e"]
    for k, (length, copies, changes) in enumerate([(60, 8, 1), (200, 40, 5), (200, 40, 9), (30, 6, 1), (900, 4, 20)]):
        base = words(k, length)
        texts += [base, base.upper()] + [edited(base, 100 * k + i, i % (changes + 1)) for i in range(copies)]
    rows = list(enumerate(texts))
    random.Random(3).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(docs, 4, 85).collect())) == brute_groups(rows, 4, 85)


def test_similar_groups_odd_rows(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (1, "other words here in this text", "y"), (None, "a b c d e f", "z"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in similar_groups(docs).collect())
    assert found == [(0, 0, 0), (0, 2, 1), (1, 2, 1), (1, 2, 1), (1, 2, 1)]
    assert similar_groups(docs.limit(0)).count() == 0
    kept = keep_one_of_each(docs.where("doc_id is not null").union(spark.createDataFrame([(2, "a b c d e f", "w")], docs.schema)))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1}


def test_similar_groups_keep_the_texts_of_a_repeated_id_apart(spark):
    one, two = words(21, 80), words(22, 80)
    rows = [(5, one), (5, two), (3, one + " end"), (7, two + " end")]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (5, 3), (5, 5), (7, 5)]


def brute_cut(texts, min_words):
    """Texts without the runs of at least ``min_words`` words that also begin at an earlier place, but for lines of that copy."""
    places = [(d, i) for d, t in enumerate(texts) for i in range(len(t))]
    gone = [[False] * len(t) for t in texts]
    for k, (d, i) in enumerate(places):
        for e, j in places[:k]:
            n = 0
            while i + n < len(texts[d]) and j + n < len(texts[e]) and texts[d][i + n] == texts[e][j + n]:
                n += 1
            for m in range(1, n + 1):
                start = max(i, j + m) if d == e else i
                if sum(len(x.split()) for x in texts[d][i:i + m]) >= min_words:
                    gone[d][start:i + m] = [True] * (i + m - start)
    return ["\n".join(x for x, out in zip(t, g) if not out) for t, g in zip(texts, gone)]


def test_line_runs_equal_all_pairs(spark):
    pick = random.Random(7)
    lines = [words(i, n) for i, n in enumerate([1, 2, 3, 5, 8, 12, 4, 6])] + [""]
    texts = []
    for _ in range(40):
        text = [pick.choice(lines) if pick.random() < 0.7 else words(pick.random(), 3) for _ in range(pick.randrange(1, 12))]
        if texts and pick.random() < 0.4:
            other = pick.choice(texts)
            at = pick.randrange(len(other))
            text += other[at:at + 5]
        texts.append(text + ["end"] * (text[-1] == ""))
    docs = spark.createDataFrame([(i, "\n".join(t), 0) for i, t in enumerate(texts)], "doc_id long, text string, lines_removed int")
    found = {r.doc_id: r.text for r in drop_repeated_runs(docs, 10).collect()}
    assert [found[i] for i in range(len(texts))] == brute_cut(texts, 10)


def test_first_copy_of_overlapping_runs_stays_whole(spark):
    line, other = words(1, 25), words(2, 30)
    rows = [(1, "\n".join([line] * 3)), (2, "\n".join([line] * 9)), (3, "\n".join([other, line] * 4)), (4, "\n".join([line, "x", line]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_runs(docs).collect()}
    assert found == {1: (f"{line}\n{line}", 1), 2: ("", 9), 3: (f"{other}\n{line}", 6), 4: (rows[3][1], 0)}


def test_line_runs_odd_rows(spark):
    long = words(1, 60)
    rows = [(5, long, "a"), (5, long, "a"), (6, f"x\n{long}\ny", "b"), (None, "short", None), (7, None, "c"), (8, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    out = sorted(((r.doc_id or 0), r.text, r.line, r.lines_removed) for r in drop_repeated_runs(docs).collect())
    assert out == [(0, "short", None, 0), (5, long, "a", 0), (5, long, "a", 0), (6, "x\ny", "b", 1), (7, None, "c", 0), (8, "", "d", 0)]
    assert drop_repeated_runs(docs.limit(0)).count() == 0


def test_contamination_finds_hidden_items(spark):
    items = [(i, words(1000 + i, 15 + 3 * i)) for i in range(30)] + [(90, None), (91, ""), (92, "...")]
    rows = []
    for i in range(60):
        before, after = words(i, 150 * (i % 4)), words(i + 500, 70 * (i % 3))
        hidden = items[i % 30][1] if i % 2 else edited(items[i % 30][1], i, 12)
        rows.append((i, f"{before} {hidden.upper() if i % 3 else hidden}, {after}", i))
    rows += [(70, None, 0), (71, "", 0), (None, items[3][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = find_contamination(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert {(i, i % 30) for i in range(60) if i % 2} | {(None, 3)} <= pairs
    for r in found:
        text, item = dict((a, b) for a, b, _ in rows)[r.doc_id], dict(items)[r.item_id]
        assert len(set(item.split()) & set(re.sub(",", "", text.lower()).split())) >= 0.6 * len(set(item.split()))
    assert find_contamination(docs, spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_contamination_finds_items_with_a_changed_word(spark):
    items = {n: words(2000 + n, n) for n in range(12, 33, 4)}
    rows, expected = [], set()
    for n, item in items.items():
        for at in range(n):
            # One word of the item is replaced by an invented one.
            copy = item.split(" ")
            copy[at] = "changed"
            expected.add((len(rows), n))
            rows.append((len(rows), f"{words(at, 90)} {' '.join(copy)} {words(at + 50, 40)}"))
        cut = round(n * 2 / 3)
        rows.append((len(rows), " ".join([*item.split(" ")[:cut + 1], words(n, n - cut - 1)])))
        rows.append((len(rows), words(n + 300, 400)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame(list(items.items()), "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_index_search_equals_full_scoring():
    pick = random.Random(4)
    index = ItemIndex([words(i, 30, 20) for i in range(100)])
    for _ in range(50):
        terms = np.array(sorted(pick.sample(range(len(index.terms)), 60)))
        total = np.zeros(100)
        for t in terms:
            part = slice(index.begin[t], index.begin[t + 1])
            total[index.items[part]] += index.shares[part]
        _, items, shares = index.search(np.zeros(60, int), terms, 0.3)
        assert items.tolist() == np.flatnonzero(total >= 0.3).tolist()
        assert np.allclose(shares, total[items])


def test_digests_of_the_documents_table(spark, sf0001, reference):
    from skytrack.llm.queries import token_digests

    _, plain = reference
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    for row in token_digests(spark, sf0001).collect():
        ids = np.array(plain.encode_ordinary(texts[row.doc_id]), "<u4").tobytes()
        assert (row.n_tokens, row.ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
