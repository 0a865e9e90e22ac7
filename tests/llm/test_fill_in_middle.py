"""Fill-in-middle texts against a version that slices code points one rule at a time."""
from __future__ import annotations

import hashlib

from marketspark.llm import fill_in_middle as fim
from marketspark.llm import queries


def expected(doc_id: int, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", len(text), None, None, text
    cuts = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    pre, mid, suf = text[:cuts[0]], text[cuts[0]:cuts[1]], text[cuts[1]:]
    spm = h[3] % 100 < 20
    return "spm" if spm else "psm", len(text), len(pre), len(mid), f"<S>{suf}<P>{pre}<M>{mid}" if spm else f"<P>{pre}<S>{suf}<M>{mid}"


def test_forms_cuts_and_restored_texts(spark):
    texts = [None, "", "a", "é😀́\r\n中 \x00.", "has <S> inside", "<P", "ends with <", "$1 \\E [x]*", "long " * 20_000]
    rows = [(i, texts[i % len(texts)], "kept") for i in range(400)] + [(7, texts[7], "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fim.fill_in_middle(docs).withColumn("restored", fim.restored()).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"kept"}
    for r in found:
        assert tuple(r.fim) == expected(r.doc_id, r.text or "")
        assert r.restored == (r.text or "")
    assert {r.fim.form for r in found} == {"plain", "psm", "spm"}


def test_units_may_be_words(spark):
    docs = spark.createDataFrame([(i, "one two  three\nfour") for i in range(60)], "doc_id long, text string")
    found = fim.fill_in_middle(docs, unit=r"\S+\s*", changed_percent=100).withColumn("restored", fim.restored()).collect()
    assert {r.fim.n_units for r in found} == {4} and {r.fim.prefix_chars for r in found} == {0, 4, 9, 15, 19}
    assert {r.restored for r in found} == {"one two  three\nfour"}


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "text")], "doc_id long, text string")
    assert fim.fill_in_middle(docs).select(fim.restored()).first()[0] == "text"
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_query_covers_every_document(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found = queries.fill_in_middle_texts(spark, odd_dir).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(found) == len(texts)
    for r in found:
        form, n, prefix, middle, output = expected(r.doc_id, texts[r.doc_id])
        assert (r.form, r.n, r.prefix_chars, r.middle_chars) == (form, n, prefix, middle)
        assert (r.output_sha256, r.restored_sha256) == (digest(output), digest(texts[r.doc_id]))
