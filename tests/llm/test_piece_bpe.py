"""The table-based piece encoder against the sentencepiece library."""
from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from marketspark.llm import piece_bpe, queries

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def coders():
    model = open(FILE, "rb").read()
    return sentencepiece.SentencePieceProcessor(model_proto=model), piece_bpe.Coder(model)


def same(coders, text: str) -> None:
    library, coder = coders
    expected = library.encode(text)
    assert np.frombuffer(coder.encode(text), "<i4").tolist() == expected
    assert coder.decode(expected) == library.decode(expected)


@settings(max_examples=400, deadline=None)
@given(text=st.text(st.sampled_from("aabest ▁▁\n\t  éß12².,=中梦😀́") | st.characters(exclude_categories=["Cs"]), max_size=60))
def test_ids_and_text_equal_the_library(coders, text):
    same(coders, text)


def test_long_words_and_runs(coders):
    rng = random.Random(3)
    for text in ("a" * 5000, "ab" * 4000, " " * 5000, "=" * 999, "中文" * 2000, "".join(rng.choices("etaoinshr", k=9000))):
        same(coders, text)


def test_any_ids_decode_as_in_the_library(coders):
    library, coder = coders
    rng = random.Random(4)
    for _ in range(5000):
        ids = [rng.choice([rng.randrange(262), rng.randrange(len(library))]) for _ in range(rng.randrange(9))]
        assert coder.decode(ids) == library.decode(ids)


def test_tables_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "Hello world", None), (3, "Hello world", None)], "doc_id long, text string, ids string")
    coded = piece_bpe.decode(piece_bpe.encode(docs, FILE), FILE)
    assert coded.columns == ["doc_id", "text", "ids", "piece_ids", "decoded"]
    assert [(r.doc_id, len(r.piece_ids), r.decoded) for r in coded.orderBy("doc_id").collect()] == [(1, 0, ""), (2, 0, ""), (3, 2, "Hello world"), (3, 2, "Hello world")]
    assert piece_bpe.encode(docs.limit(0), FILE).count() == 0
    both = piece_bpe.encode(docs, FILE, decoded="ids")
    assert both.columns == ["doc_id", "text", "ids", "piece_ids"] and both.where("ids <=> coalesce(text, '')").count() == 4


def test_query_covers_every_document(spark, coders, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found = queries.piece_round_trip(spark, odd_dir).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(found) == len(texts)
    for r in found:
        ids = coders[0].encode(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(",".join(map(str, ids))), digest(coders[0].decode(ids)))
