"""Every stage of the corpus pipeline, and all of them, on odd rows."""

import random

import pytest

import corpus_pipeline

from .test_texts import edited, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, lines_removed string, best string"


def row(doc, text):
    return (doc, text, "en", "s", len(text or ""), "t", "l", "b")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with made-up labels and benchmark items; the word of abuse is invented."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = words(900, 40)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, None, i % 2) for i in range(100, 160)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    long, run = words(1, 200), "\n".join(words(50 + i, 20) for i in range(4))
    pick = random.Random(5)
    rows = [row(i, words(i, 60) + (" zorgface you zorgface" if i % 2 else "")) for i in range(100, 160)]
    rows += [row(1, long), row(2, edited(long, 3, 2)), row(2, words(2, 90)), row(None, words(3, 80)), row(4, None), row(5, ""),
             row(6, f"{words(6, 30)}\n{run}"), row(7, f"{run}\n{words(7, 30)}"), row(8, f"{words(8, 50)} {item} {words(9, 50)}"), row(8, words(10, 90)),
             row(9, words(11, 40)), row(9, words(11, 40))]
    pick.shuffle(rows)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_all_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.schema.names == spark.read.parquet(f"{tables}/documents.parquet").schema.names
        kept[name] = docs.collect()
        assert {(r.toxicity, r.lines_removed, r.best) for r in kept[name]} == {("t", "l", "b")}
        docs = spark.createDataFrame(kept[name], docs.schema)
    texts = {name: [(r.doc_id, r.text) for r in rows] for name, rows in kept.items()}
    assert not any("zorgface" in (t or "") for _, t in texts["toxicity"]) and len(texts["toxicity"]) == 42
    assert dict(texts["line dedup"])[7] == words(7, 30) and len(texts["line dedup"]) == 42
    # Of the two texts with id 2, only the near copy goes; of those with id 8, only the one with the item.
    assert sorted(t for d, t in texts["near duplicates"] if d == 2) == [words(2, 90)]
    assert [t for d, t in texts["decontamination"] if d == 8] == [words(10, 90)]
    assert len(texts["decontamination"]) == 40
    assert corpus_pipeline.run(spark, tables).count() == 40


def test_empty_documents(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
