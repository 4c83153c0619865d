"""From raw documents to token ids, in five stages that each leave a table behind.

``STAGES`` names the stages in order. A stage takes the session, the documents
that the stage before it kept, and the folder of the other tables. All but the
last return documents in their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.llm.bpe import encode_texts
from skytrack.llm.decontamination import find_contamination
from skytrack.llm.jaccard_join import keep_one_of_each
from skytrack.llm.line_runs import drop_repeated_runs
from skytrack.llm.queries import ranks_file, read
from skytrack.llm.steps import save_step
from skytrack.llm.toxicity import learn_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half, by a lexicon learned from the labels."""
    model = learn_toxicity(docs, read(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, score_col="_toxicity").where("_toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long line runs seen before; those with nothing left go, and lengths follow the text."""
    cut = drop_repeated_runs(docs, count_col="_removed").where("_removed = 0 or trim(text) != ''")
    length = F.when(F.col("_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return keep_one_of_each(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    # An id may be repeated; only the rows that contain an item go.
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    leaks = find_contamination(rows, read(spark, sf_dir, "benchmark"), id_col="_row").select("_row").distinct()
    return rows.join(leaks, "_row", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids (packed little-endian unsigned 32-bit integers) and their number."""
    coded = encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks_file())
    return coded.withColumn("n_tokens", F.floor(F.octet_length("token_ids") / 4))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each reads what the one before it wrote."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
