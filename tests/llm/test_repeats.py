"""Removal of repeated passages against brute force on small made-up texts."""
from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from marketspark.llm import repeats


def brute_force(texts: dict[int, bytes], n: int) -> dict[int, tuple[bytes, int]]:
    first: dict[bytes, int] = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - n + 1):
            first.setdefault(texts[i][k:k + n], i)
    out = {}
    for i, text in texts.items():
        gone = set()
        for k in range(len(text) - n + 1):
            if first[text[k:k + n]] < i:
                gone |= set(range(k, k + n))
        out[i] = bytes(b for k, b in enumerate(text) if k not in gone), sum(k - 1 not in gone for k in gone)
    return out


def test_shared_prefixes_equal_a_sorted_list():
    rng = random.Random(2)
    for length in (1, 3, 7, 12):
        text = "".join(rng.choices(["ab", "abcabcab", "c", "bca"], k=150)).encode() + b"\xff"
        order, shares = repeats.shared_prefixes(np.frombuffer(text, np.uint8), length)
        twice = text * 2
        prefix = [twice[i:i + length] for i in order]
        assert sorted(order) == list(range(len(text))) and prefix == sorted(prefix)
        assert shares.tolist() == [k > 0 and prefix[k] == prefix[k - 1] for k in range(len(text))]


@pytest.mark.parametrize("shard_bytes, many_texts", [(1 << 22, 1 << 14), (500, 1 << 14), (500, 8), (500, 0)])
def test_documents_lose_exactly_what_earlier_ones_have(spark, monkeypatch, shard_bytes, many_texts):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(repeats, "MANY_TEXTS", many_texts)
    rng = random.Random(4)
    words = ["the ", "of ", "né", "and ", "Straße ", "x", "tion ", "ing ", "0", "\n"]
    shared = ["".join(rng.choices(words, k=k)) for k in (14, 20, 30, 90)] + ["ab" * 60, "z" * 130]
    texts: list[str | None] = [None, "", "short", "z" * 49, "z" * 50, "z" * 51]
    for _ in range(120):
        own = ["".join(rng.choices(words, k=rng.randrange(40))) for _ in range(3)]
        texts.append(rng.choice(texts[6:]) if len(texts) > 20 and rng.random() < 0.15 else own[0] + rng.choice(shared) + own[1] + rng.choice(shared)[5:] + own[2])
    ids = rng.sample(range(1000), len(texts))
    rows = [(i, t, 7) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version int").repartition(3)
    found = {r.doc_id: (bytes(r.kept), len(r.starts)) for r in repeats.drop_repeats(docs).collect()}
    assert found == brute_force({i: (t or "").encode() for i, t in zip(ids, texts)}, 50)


def test_no_task_gets_all_texts_around_a_common_anchor(monkeypatch):
    monkeypatch.setattr(repeats, "MANY_TEXTS", 20)
    rng, buckets, passage = random.Random(6), 4, "a passage that stands in every document of this little corpus"
    own = lambda: "".join(rng.choices("abcdefgh ", k=100))
    docs = pa.table({"doc_id": range(300), "version": pa.array([0] * 300, pa.int32()), "text": [own() + passage + own() for _ in range(300)]})

    def shuffled(batches):
        rows = pa.Table.from_batches(batches)
        return [rows.filter(pc.equal(rows["bucket"], k)).to_batches() for k in range(buckets)]

    sent = shuffled(repeats._anchors(50, buckets)(iter(docs.to_batches(30))))
    sent = shuffled([x for part in sent for x in repeats._compare(buckets)(iter(part))])
    marks = {r["doc_id"]: r["marks"] for part in sent for x in repeats._collect("marks")(iter(part)) for r in x.to_pylist()}
    marked = docs.append_column("marks", pa.array([marks.get(i, []) for i in range(300)], pa.list_(pa.int32())))
    for part in shuffled(repeats._surroundings(50, buckets)(iter(marked.to_batches(30)))):
        for column in ("packed", "strings"):
            # The first field of both is the checksum of the anchor or string.
            keys = repeats._gather(part, "u8", column=column)
            assert not keys or not len(keys[0]) or np.unique(keys[0], return_counts=True)[1].max() <= 20


def test_repeated_rows_and_missing_ids(spark):
    text = "".join(map(str, range(60)))
    docs = spark.createDataFrame([(2, text), (2, text), (2, text + "!"), (None, text), (3, text)], "doc_id long, text string")
    found = sorted(((r.doc_id or 0), len(r.kept)) for r in repeats.drop_repeats(docs).collect())
    assert found == [(0, 110), (2, 110), (2, 110), (2, 111), (3, 0)]
    assert repeats.drop_repeats(docs.limit(0)).count() == 0
