"""Corpus preparation as queries over a folder of tables: ``documents``, ``labels``, ``benchmark``, ``pages``,
``conversations`` and ``embeddings``.

Each function takes (spark, folder), applies one operator of this package to every whole
text and returns its result as a table, with digests in place of long texts.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm import (byte_bpe, chat, decontaminate, exact_dedup, fill_in_middle, language, piece_bpe, pseudonyms, repeats, simhash,
                             toxicity, webpages, whitening)

TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int, doc_id: str = "doc_id") -> Column:
    """A stable fold number of each document, from the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with checksums of its ids and of the text they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    coded = byte_bpe.encode(docs, tokenizer_file(), decoded="decoded")
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model that has seen no label of the held-out fold."""
    return toxicity.fit(docs, labels.where(fold(TOXICITY_FOLDS) != TOXICITY_HELD_OUT))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, marking those whose labels the model never saw."""
    docs = table(spark, folder, "documents")
    scored = toxicity.score(docs, toxicity_model(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", (fold(TOXICITY_FOLDS) == TOXICITY_HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy stays for every document, and how many copies its text has."""
    return exact_dedup.exact_copies(table(spark, folder, "documents"), keep="largest")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items word for word, and which items."""
    found = decontaminate.benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    lengths = F.zip_with("passage_end", "passage_start", lambda end, start: (end - start).cast("long"))
    n_hit = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, x: total + x)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_copies(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms under the key in PSEUDONYM_KEY.

    Without one, a random key is drawn for this call: its pseudonyms are linked with each other, but not with those of other calls.
    """
    key = os.environ.get("PSEUDONYM_KEY") or spark.conf.get("spark.marketspark.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymize(table(spark, folder, "documents").select("doc_id", "text"), key)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, marking those of the fold that the model never saw."""
    docs = table(spark, folder, "documents")
    held_out = fold(LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    found = language.label(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", F.size("span_lang").alias("n_spans"))


def dialogue_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from the perspective of each of its participants."""
    return chat.perspectives(table(spark, folder, "conversations"))


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long passages that an earlier document has."""
    found = repeats.drop_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, with its length in characters."""
    return webpages.main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts and form of every document as a fill-in-middle text, with checksums of that text and of the one restored from it."""
    found = fill_in_middle.fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("fim.n_units").alias("n"), "fim.form", "fim.prefix_chars", "fim.middle_chars",
                        F.sha2("fim.output", 256).alias("output_sha256"), F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece count of every document, with checksums of its ids and of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = piece_bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), model, ids="ids", decoded="decoded")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding, a row each, with what they explain and how exact they are."""
    points = table(spark, folder, "embeddings").select("vec_id", whitening.fixed_point("embedding").alias("point"))
    model = whitening.fit(points, "point")
    error = whitening.identity_error(points, model, "point")
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    found = whitening.whiten(points, model, "point").select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
