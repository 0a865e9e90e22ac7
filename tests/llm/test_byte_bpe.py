"""The streaming tokenizer against the tokenizers library."""
from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketspark.llm import byte_bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def coders():
    spec = open(FILE, encoding="utf-8").read()
    return Tokenizer.from_file(FILE), byte_bpe.Encoder(spec), byte_bpe.Decoder(spec)


def same(coders, text: str) -> None:
    library, encoder, decoder = coders
    expected = library.encode(text, add_special_tokens=False).ids
    packed = encoder.encode(text)
    assert np.frombuffer(packed, "<u4").tolist() == expected
    assert "".join(decoder.stream(packed, step=3)) == library.decode(expected, skip_special_tokens=False) == text


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("aabest 're'll\n\t  \u0085éß1٣中😀.,!<|") | st.characters(exclude_categories=["Cs"]), max_size=80))
def test_ids_and_text_equal_the_library(coders, text):
    same(coders, text)


def test_long_pieces_and_special_tokens(coders, monkeypatch):
    rng = random.Random(5)
    letters = "".join(rng.choices("etaoinshr", k=9000))
    for text in (letters, "a" * 3000, "ab" * 2500, " " * 4000 + "x", "=" * 3001, "the" * 1500 + "é" * 999, "x<|endoftext|> y<|endoftext|>", "<|endoftext"):
        same(coders, text)
    monkeypatch.setattr(byte_bpe, "CHUNK_CHARS", 7)
    for _ in range(300):
        same(coders, "".join(rng.choices(["don't", "we'll", " ", "  \n", "a", "'", "'r", "e", "123", "...", "é", "longerword"], k=12)))


def test_tables_keep_their_columns(spark, coders):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "Hello world", None), (3, "Hello world", None)], "doc_id long, text string, token_ids string")
    coded = byte_bpe.decode(byte_bpe.encode(docs, FILE, ids="ids"), FILE, ids="ids")
    assert coded.columns == ["doc_id", "text", "token_ids", "ids", "decoded"]
    assert [(r.doc_id, len(r.ids) // 4, r.decoded) for r in coded.orderBy("doc_id").collect()] == [(1, 0, ""), (2, 0, ""), (3, 2, "Hello world"), (3, 2, "Hello world")]
    assert byte_bpe.encode(docs.limit(0), FILE).count() == 0
