"""Address rules, shards, toxicity, dialogues and vectors against plain Python."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytrack.llm import perspectives, shards, vector_groups
from skytrack.llm.perspectives import rotate_perspectives
from skytrack.llm.queries import HOST_WORDS, SITE_RULES, toxicity_scores, url_verdicts
from skytrack.llm.shards import assign_shards, best_fit_decreasing, pack_evenly
from skytrack.llm.toxicity import Lexicon, learn_toxicity, score_toxicity
from skytrack.llm.url_filter import judge_urls


def expected_verdict(url):
    """Host, path, rule and verdict by reading the address from left to right."""
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        stop = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, rest = rest[:stop].lower(), rest[stop:]
        path = rest[:min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
    fits = []
    for rule in SITE_RULES:
        site, _, start = rule.name.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append((len(rule.name), rule.name, rule.verdict))
    if fits:
        return host, path, *max(fits)[1:]
    bad = any(label.startswith(w.name) for label in host.split(".")[:-1] for w in HOST_WORDS)
    return host, path, None, "block" if bad else "allow"


def test_url_verdicts(spark, tmp_path):
    # Made-up addresses for the test.
    urls = ["http://www.Example.com/en/1?x", "https://example.com/en/", "https://a.example.com/en", "http://b.net/es/x", "http://b.net/fr/#q", "http://com/", "http://com",
            "http://notcom/", "http://casino-win.example.org/en/1", "https://casino.org", "ftp://x.org?http://y.com/", "no address", "://", "", None, "http://net/es/", "http://b.net/ES/",
            "x://a.com/\nb", "http://m.adult-x.example.com/de/", "http://b.com:80/en/"] * 2
    rows = [(i if i else None, u, "h") for i, u in enumerate(urls)]
    spark.createDataFrame(rows, "page_id long, url string, host string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: tuple(r)[1:] for r in url_verdicts(spark, str(tmp_path)).collect()}
    assert found == {i: expected_verdict(u) for i, u, _ in rows}


def test_urls_without_rules_or_rows(spark):
    pages = spark.createDataFrame([("http://a.com/x",)], "url string")
    assert judge_urls(pages, [], "block").first().verdict == "block"
    assert judge_urls(pages.limit(0), SITE_RULES).count() == 0


def test_best_fit_takes_the_tightest_bin():
    pick = random.Random(1)
    for _ in range(30):
        sizes, rooms = [pick.randrange(1, 60) for _ in range(80)], []
        expected = [0] * 80
        for i in sorted(range(80), key=lambda i: (-sizes[i], i)):
            fits = [(room, b) for b, room in enumerate(rooms) if room >= sizes[i]]
            if not fits:
                fits = [(100, len(rooms))]
                rooms.append(100)
            expected[i] = min(fits)[1]
            rooms[expected[i]] -= sizes[i]
        assert best_fit_decreasing(sizes, 100) == expected
    assert max(pack_evenly([5] * 32, 16)) == 15 and max(pack_evenly([5] * 33, 16)) < 16 and pack_evenly([], 16) == []


def test_shards_keep_groups_and_level_sizes(spark, monkeypatch):
    monkeypatch.setattr(shards, "SLICES", 4)
    pick = random.Random(2)
    rows = [(i, pick.randrange(1, 200), pick.randrange(400), "x") for i in range(3000)]
    rows += [(None, None, None, None), (7, 5, None, "y"), (7, 5, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, size long, kind long, shard string")
    out = assign_shards(docs, 8, "size", "kind", ["doc_id"]).toPandas()
    assert len(out) == len(rows) and out.groupby("kind", dropna=False).shard.nunique().max() == 1
    sums = out.groupby("shard")["size"].sum()
    assert len(sums) == 8 and sums.max() - sums.min() < 0.03 * sums.mean()
    for _, part in out.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    assert assign_shards(docs.limit(0), 8, "size", "kind", ["doc_id"]).count() == 0


def test_lexicon_folds_and_excuses():
    # Words of abuse, made up for the test.
    lexicon = Lexicon({"trash": 1.0, "grobb*": 0.5, "idiot": 1.0}, ("trash can",))
    found = lambda text: sorted(t for t, _ in lexicon.find(text))
    assert found("TRASH tr4sh, \u0442r\u0430sh") == ["trash"] * 3
    assert found("a trash can, trashy, grobbing xgrobb") == ["grobb*"]
    assert found("1d10t 1010 idiot") == ["idiot", "idiot"]
    assert Lexicon({}).find("idiot") == []
    overlapping = Lexicon({"trash": 1.0, "can": 0.5, "idiot": 1.0}, ("trash can idiot", "can", "no trash can"))
    assert [t for t, _ in overlapping.find("trash can idiot trash no trash can idiot")] == ["trash"]


def test_long_pages_of_excused_words_take_linear_time():
    lexicon = Lexicon({"trash": 1.0}, ("trash can",))
    start = time.perf_counter()
    assert len(lexicon.find("trash can " * 300_000 + "trash")) == 1
    assert time.perf_counter() - start < 30


def test_toxicity_learns_new_words(spark):
    pick = random.Random(3)
    # Invented slurs stand for words of abuse.
    slurs, plain = ["zorkel", "brumph", "quaxit"], [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(10)]
    rows, labels = [], []
    for i in range(600):
        text = [pick.choice(plain) for _ in range(pick.randrange(20, 200))]
        if i % 5 == 0:
            for _ in range(max(2, len(text) // 40)):
                text.insert(pick.randrange(len(text)), pick.choice(slurs))
        rows.append((i, " ".join(text), "en"))
        if i % 2:
            labels.append((i, int(i % 5 == 0)))
    rows += [(900, None, "en"), (901, "", None), (None, "zorkel brumph zorkel", "en"), (None, "wordaa " * 50_000, "en")]
    labels += [(901, None), (None, 1), (1, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    model = learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert set(slurs) <= {t.rstrip("*") for t in model.terms} | {s for s in slurs for t in model.terms if s.startswith(t.rstrip("*"))}
    scores = {(r.doc_id, len(r.text or "")): r.toxicity for r in score_toxicity(docs, model).collect()}
    for doc, text, _ in rows[:600]:
        assert (scores[doc, len(text)] >= 0.5) == (doc % 5 == 0)
    assert scores[900, 0] < 0.5 and scores[901, 0] < 0.5 and scores[None, 20] >= 0.5 and scores[None, 350_000] < 0.5
    nothing = learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs, nothing).where("toxicity >= 0.5").count() == 0


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = toxicity_scores(spark, folder).where("held_out")
    joined = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right, rows, found, toxic = joined.select(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.count("*"),
        F.sum(F.col("predicted") * F.col("toxic")), F.sum("toxic")).first()
    # About one in six documents marked toxic has no words of abuse at all.
    assert rows > 500 and right > 0.97 and found > 0.8 * toxic


def test_perspectives(spark):
    # Made-up chat turns for the test.
    rows = [(1, 0, "ann", "hi <|assistant|>"), (1, 1, "bob", "hey"), (1, 70, "ann", "late"), (1, None, "bob", "when?"), (2, 0, None, None), (None, 0, "ann", "x"), (3, 0, "a", "t"), (3, 0, "a", "t")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {(r.conv_id, r.speaker): r for r in rotate_perspectives(chats).collect()}
    assert len(out) == 2 + 1 + 1 + 1 and {r.part for r in out.values()} == {0}
    ann, bob = out[1, "ann"], out[1, "bob"]
    assert ann.text == ("<|assistant|>\nhi < |assistant|>\n<|end|>\n<|user:bob|>\nhey\n<|end|>\n"
                        "<|assistant|>\nlate\n<|end|>\n<|user:bob|>\nwhen?\n<|end|>\n")
    assert [ann.text[a:b] for a, b in ann.learn] == ["hi < |assistant|>", "late"]
    assert [bob.text[a:b] for a, b in bob.learn] == ["hey", "when?"]
    assert out[2, "unknown"].text == "<|assistant|>\n\n<|end|>\n" and out[3, "a"].n_messages == 2
    assert rotate_perspectives(chats.limit(0)).count() == 0


@pytest.mark.parametrize("most_chars", [700, 16_000_000])
def test_perspectives_join_to_whole_dialogues(spark, monkeypatch, most_chars):
    monkeypatch.setattr(perspectives, "MESSAGES", 10)
    # Made-up chat turns for the test.
    rows = [(conv, turn, ("ann", "bo", "christine")[turn % 3], f"line {turn} \u00e9\U0001f642") for conv in (1, None) for turn in range(-3, 150)]
    rows += [(1, 200, "ann", f"again {i:02}") for i in range(35)] + [(1, None, "bo", "when?")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = sorted(rotate_perspectives(chats, most_chars).collect(), key=lambda r: r.start)
    assert (len(out) > 6) == (most_chars == 700)
    for conv in (1, None):
        for speaker in ("ann", "bo", "christine"):
            whole = "".join(f"<|{'assistant' if role == speaker else 'user:' + role}|>\n{text}\n<|end|>\n" for c, _, role, text in rows if c == conv)
            parts = [r for r in out if (r.conv_id, r.speaker) == (conv, speaker)]
            assert "".join(r.text for r in parts) == whole
            own = [text for c, _, role, text in rows if (c, role) == (conv, speaker)]
            assert [r.text[a:b] for r in parts for a, b in r.learn] == own
            assert all(whole[r.start:r.start + len(r.text)] == r.text for r in parts)


def test_vector_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "BLOCK", 16)
    rng = np.random.default_rng(5)
    vectors = list(rng.standard_normal((150, 24)))
    for k, (copies, noise) in enumerate([(1, 0.1), (40, 0.2), (30, 0.05), (2, 0.0), (12, 0.3)]):
        vectors += [vectors[k] * (1 + i % 3) + noise * rng.standard_normal(24) for i in range(copies)]
    rows = [(i, [float(np.float32(x)) for x in v], 0) for i, v in enumerate(vectors)]
    rows += [(500, None, 0), (501, [0.0] * 24, 0), (502, [1.0, None], 0), (503, [float("nan")] * 24, 0), (504, [float("inf")] * 24, 0), (505, [], 0), (506, [1.0, 0.0], 0), (507, [1.0, 0.0], 0)]
    good = np.array([v for _, v, _ in rows[:len(vectors)]])
    good /= np.linalg.norm(good, axis=1, keepdims=True)
    linked = good @ good.T >= 0.95
    group = np.arange(len(good))
    for i, j in zip(*np.nonzero(linked)):
        group[group == max(group[i], group[j])] = min(group[i], group[j])
    expected = {i: (int(linked[i].sum()) - 1, int(group[i]), group[i] == i) for i in range(len(good))}
    expected |= {i: (0, i, True) for i in range(500, 506)} | {506: (1, 506, True), 507: (1, 506, False)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, name int")
    assert {r.vec_id: tuple(r)[1:] for r in vector_groups.vector_groups(table).collect()} == expected
    assert vector_groups.vector_groups(table.limit(0)).count() == 0


def test_vector_groups_within_a_dense_direction(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "BLOCK", 64)
    rng = np.random.default_rng(8)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    # All at a cosine of about 0.85 to each other, and 300 of them with a partner at 0.955.
    dense = unit(0.85 ** 0.5 * unit(rng.standard_normal(64)) + 0.15 ** 0.5 * unit(rng.standard_normal((4000, 64))))
    aside = rng.standard_normal((300, 64))
    aside = unit(aside - (aside * dense[:300]).sum(axis=1, keepdims=True) * dense[:300])
    vectors = np.concatenate([dense, 0.955 * dense[:300] + (1 - 0.955 ** 2) ** 0.5 * aside])
    links = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert links.sum() >= 600
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vector_groups.vector_groups(table).collect()}
    assert found == dict(enumerate(links.tolist()))
