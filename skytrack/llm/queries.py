"""The text preparation jobs over a folder of Parquet tables.

Each job takes the session and the folder that holds ``documents.parquet``,
``pages.parquet`` and the other tables, and returns its whole result.
Vocabulary files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skytrack.llm.bpe import decode_ids, encode_texts
from skytrack.llm.centroids import cluster_vectors
from skytrack.llm.decontamination import find_contamination
from skytrack.llm.jaccard_join import similar_groups
from skytrack.llm.line_runs import drop_repeated_runs
from skytrack.llm.mixing import count_words, mix_sources
from skytrack.llm.perspectives import rotate_perspectives
from skytrack.llm.shards import assign_shards
from skytrack.llm.token_spans import count_section_tokens
from skytrack.llm.steps import extended, small_batches
from skytrack.llm.toxicity import learn_toxicity, score_toxicity
from skytrack.llm.turn_repair import repair_conversations
from skytrack.llm.url_filter import judge_urls, site_rule, word_rule
from skytrack.llm.vector_groups import vector_groups
from skytrack.session import configure

SITE_RULES = [
    site_rule("com/", "allow"),
    site_rule("example.com/en/", "block"),
    site_rule("www.example.com/en/", "allow"),
    site_rule("net/es/", "block"),
    site_rule("net/fr/", "block"),
]
# Hosts that no site rule decides are blocked if a label of theirs begins so.
HOST_WORDS = [word_rule(w, "block") for w in ("adult", "casino", "free-bets", "porn", "spam-farm")]

SHARDS = 16


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return configure(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def ranks_file() -> str:
    """The rank file of the multilingual byte-level vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path and verdict, with the site rule that decided it."""
    judged = judge_urls(read(spark, tables_dir, "pages").select("page_id", "url"), SITE_RULES + HOST_WORDS)
    site = F.when(F.col("rule").isin([r.name for r in SITE_RULES]), F.col("rule"))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the bytes they decode to."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, ranks_file()), ranks_file())
    return coded.select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text_bytes", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in shards of nearly equal bytes, equal texts together."""
    text = F.col("text")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same_text"))
    packed = assign_shards(docs, SHARDS, "size", "same_text", ["doc_id"])
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned without a fifth of the ids, which are held out."""
    remainder = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, read(spark, tables_dir, "labels").where(remainder != 0))
    scored = score_toxicity(docs, model, score_col="score")
    return scored.select("doc_id", (remainder == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the side of each of its speakers."""
    return rotate_perspectives(read(spark, tables_dir, "conversations"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of four-word runs, and the group of documents that share 85 in 100 of them."""
    return similar_groups(read(spark, tables_dir, "documents"), words=4, percent=85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it is there."""
    return find_contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long runs of lines that stand in an earlier one."""
    return drop_repeated_runs(read(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's number of near copies and its group."""
    return vector_groups(read(spark, tables_dir, "embeddings"), cosine=0.95)


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, and that of each of its lines."""
    return count_section_tokens(read(spark, tables_dir, "documents"), ranks_file())


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, its source's words and target, and how many of its words a mixture in 16 shards takes."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    mixed = mix_sources(docs, weights=[3, 1, 2], share=1.5, most=2, shards=SHARDS, size_col="size", source_col="source", order_cols=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding of 64 components with its cluster out of 40, the squared distances and the centroid's digest."""
    vectors, centroids = cluster_vectors(read(spark, tables_dir, "embeddings"), clusters=40, rounds=5, size=64, seed=2)
    sums = vectors.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    whole = F.try_sum("cluster_inertia").over(Window.partitionBy(F.lit(0))).alias("inertia")
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")).cast("binary"), 256).alias("centroid_sha256")
    sums = sums.join(centroids, "cluster").select("cluster", "cluster_inertia", whole, digest)
    return vectors.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


REPAIR_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_report(messages: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and initials of the edits that repair it, and a digest of the result.

    ``gaps`` are turn numbers missing between the first and the last;
    ``illegal`` counts neighbouring messages whose roles may not follow each
    other. The digest covers the repaired ``role:text``, joined by line breaks.
    """
    repaired = repair_conversations(messages)
    columns = ["conv_id", "turn", "role", "text", "edit", "fault", "repaired_role", "cost"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A conversation's rows come in order, so that its digest never needs all of them.
        done: list[tuple] = []
        now: dict = {}
        for batch in small_batches(batches):
            for conv, turn, role, text, edit, fault, new_role, cost in zip(*(c.to_pylist() for c in batch.columns)):
                if not now or now["conv"] != conv:
                    done += [_report_row(now)] if now else []
                    now = {"conv": conv, "turns": 0, "first": None, "last": None, "role": None, "sha": hashlib.sha256(), "kept": 0, "audit": [],
                           "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}
                now["cost"] += cost
                now["audit"].append(edit[0].upper())
                if fault:
                    now[fault] += 1
                if edit != "insert":
                    initials = (role or " ")[0]
                    now["illegal"] += now["role"] is not None and now["role"] + initials not in ("su", "ua", "au")
                    now["role"] = initials
                    if turn is not None and turn != now["last"]:
                        now["first"] = turn if now["first"] is None else now["first"]
                        now["turns"], now["last"] = now["turns"] + 1, turn
                if new_role is not None:
                    now["sha"].update(("\n" * (now["kept"] > 0) + f"{new_role}:{text}").encode())
                    now["kept"] += 1
            if done:
                yield _report_batch(done, batch.schema.types[0])
                done = []
        if now:
            yield _report_batch([_report_row(now)], batch.schema.types[0])

    return repaired.select(columns).mapInArrow(report, extended(repaired.select("conv_id").schema, REPAIR_REPORT))


def _report_row(now: dict) -> tuple:
    gaps = now["last"] - now["first"] + 1 - now["turns"] if now["turns"] else 0
    return (now["conv"], gaps, now["blank"], now["duplicate"], now["truncated"], now["illegal"], now["cost"], "".join(now["audit"]), now["sha"].hexdigest())


def _report_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
    names = ["conv_id", *(c.split()[0] for c in REPAIR_REPORT.split(", "))]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
