"""Prepare a document corpus for training: five stages, each written before the next one reads it.

Toxic documents go first; then exact copies, near copies and documents that repeat benchmark
items; what is left is tokenised. Every stage but the last keeps the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm import byte_bpe, decontaminate, exact_dedup, queries, simhash, toxicity
from marketspark.sources.store import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = queries.toxicity_model(docs, queries.table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of each document, and whether they decode to exactly its text."""
    coded = byte_bpe.encode(docs, queries.tokenizer_file(), decoded="decoded")
    return coded.select("doc_id", "lang", "source", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``; each result is written below ``out_dir`` or the checkpoint folder."""
    out_dir = job_dir(spark, "corpus", out_dir)
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
