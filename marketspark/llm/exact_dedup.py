"""Exact duplicates: rows grouped by a 128-bit content hash, bytes compared inside the groups.

Two texts are equal when they are identical after lower-casing A-Z; a null text
equals the empty text. The grouping key is the hash followed by the text, so
texts that only share a hash stay apart. Copies collapse in a partial aggregate
before the shuffle, whatever the size of a group.

Defined results: repeated rows (same id, same text) are copies of each other;
rows that share the kept id all count as kept in :func:`exact_copies`, while
:func:`drop_exact_copies` leaves one row of each group. A null id is kept only in
a group that has no other id. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def content_hash(text: bytes) -> bytes:
    return hashlib.md5(text, usedforsecurity=False).digest()


def exact_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", keep: str = "largest",
                 digest: Callable[[bytes], bytes] = content_hash) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256 of the lower-cased text.

    ``keep`` names the id that stays in a group, ``largest`` or ``smallest``.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    texts = source.mapInArrow(_hashed(digest, with_text=True), f"doc_id {id_type}, hash binary, sha binary, text string")
    chosen = (F.max if keep == "largest" else F.min)("doc_id")
    groups = (texts.groupBy("hash", "text", "sha").agg(F.count("*").alias("group_size"), chosen.alias("keep_id"))
              .where("group_size > 1").drop("text"))
    rows = source.mapInArrow(_hashed(digest, with_text=False), f"doc_id {id_type}, hash binary, sha binary")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (rows.join(groups, ["hash", "sha"], "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256")))


def drop_exact_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", keep: str = "largest") -> DataFrame:
    """The rows of ``docs`` without copies: of equal texts, the row with the largest (smallest) id stays whole."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    folded = _ascii_lower(F.coalesce(F.col(text), F.lit("")))
    choose = F.max_by if keep == "largest" else F.min_by
    order = F.struct(F.col(doc_id), F.xxhash64(row))
    return (docs.select(row.alias("row"), order.alias("order"), folded.alias("folded"))
            .groupBy(F.md5("folded").alias("hash"), "folded").agg(choose("row", "order").alias("row"))
            .select("row.*"))


@F.arrow_udf(StringType())
def _ascii_lower(text: pa.Array) -> pa.Array:
    return pc.ascii_lower(text)


def _hashed(digest: Callable[[bytes], bytes], with_text: bool):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lowered = pc.ascii_lower(pc.fill_null(batch.column(1), ""))
            raw = lowered.cast(pa.binary()).to_pylist()
            columns = {"doc_id": batch.column(0), "hash": pa.array(map(digest, raw), pa.binary()),
                       "sha": pa.array((hashlib.sha256(x).digest() for x in raw), pa.binary())}
            yield pa.RecordBatch.from_pydict(columns | ({"text": lowered} if with_text else {}))

    return hashed
