"""Exact copies, near copies and benchmark passages against brute force on small made-up texts."""
from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash

from marketspark.llm import decontaminate, exact_dedup, simhash
from marketspark.llm.components import components

DOCS = "doc_id long, text string, lang string, hash string, row string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up(n: int, seed: int = 1) -> list[str | None]:
    """Random texts with copies, edits, shared passages and odd rows, invented for the tests."""
    rng = random.Random(seed)
    words = [a + b for a in ("ka", "lo", "Mi", "né", "7", "tu") for b in ("", "r", "sta", "ßo", "nd")]
    texts: list[str | None] = [None, "", "  \n ", "one", "One", "ÉA", "éa", "a b c", "...", "x" * 5000]
    shared = " ".join(rng.choices(words, k=15))
    while len(texts) < n:
        kind = rng.random()
        base = rng.choice(texts[10:]) if len(texts) > 14 else None
        if base and kind < 0.2:
            texts.append(base.upper() if rng.random() < 0.3 else base)
        elif base and kind < 0.5:
            own = base.split(" ")
            own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(" ".join(own))
        else:
            own = rng.choices(words, k=rng.randrange(1, 300))
            own[len(own) // 2:len(own) // 2] = [shared] if kind > 0.8 else []
            texts.append(rng.choice([" ", "\n", ", "]).join(own))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "x", "y") for i, t in enumerate(made_up(150))]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.mark.parametrize("digest", [exact_dedup.content_hash, lambda text: bytes([len(text) % 3])])
def test_exact_copies_equal_brute_force_even_when_hashes_collide(docs, digest):
    groups: dict[str, list[int]] = {}
    for row in docs.collect():
        groups.setdefault((row.text or "").translate(LOWER), []).append(row.doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    assert set(map(tuple, exact_dedup.exact_copies(docs, digest=digest).collect())) == expected
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_exact_copies_of_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "a", None, None, None)] * 2 + [(None, "a", None, None, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_copies(docs).collect())
    assert found == {(None, None, 1, True): 1, (None, 1, 3, False): 1, (1, 1, 3, True): 2}
    assert exact_dedup.drop_exact_copies(docs).count() == 2
    assert exact_dedup.exact_copies(docs.limit(0)).count() == exact_dedup.drop_exact_copies(docs.limit(0)).count() == 0


def simhash_by_definition(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_brute_force(docs):
    prints = {r.doc_id: simhash_by_definition(r.text) for r in docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_copies(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}
    assert len(set(group.values())) < len(group) - 10
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_vantage_point_search_finds_every_pair():
    import numpy as np
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2500, 3)).astype(np.uint64)
    points = np.unique(centres[rng.integers(0, 40, 2500)] ^ np.bitwise_xor.reduce(flips, axis=1))
    every = np.arange(len(points))
    found = {(i, j) for a, b in simhash.tree_pairs(points, every, every, 4) for i, j in zip(a.tolist(), b.tolist())}
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= 4
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near))))


@pytest.mark.parametrize("n_points,n_masks", [(0, 5), (1 << 25, 15), (1 << 33, 35)])
def test_near_fingerprints_share_a_shard_at_every_size(n_points, n_masks):
    rng, masks = random.Random(9), simhash.shard_masks(n_points)
    assert len(masks) == n_masks
    for _ in range(3000):
        flips = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not flips & mask for mask in masks)


@pytest.mark.parametrize("shard_points", [4096, 0.001])
def test_links_connect_all_near_fingerprints(spark, shard_points):
    """Very small shards need several fields at once."""
    rng = random.Random(10)
    centres = [rng.getrandbits(64) for _ in range(40)]
    points = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(20)})
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in points], "fingerprint long")
    assert len(simhash.shard_masks(len(points), 4, shard_points)) == (5 if shard_points > 1 else 15)
    root = {p: p for p in points}
    for r in components(simhash.links(table, 4, shard_points)).collect():
        root[r.node % 2**64] = r.root % 2**64
    groups, left = set(), set(points)
    while left:
        group, edge = set(), {left.pop()}
        while edge:
            group |= edge
            edge = {p for p in left if any((p ^ q).bit_count() <= 4 for q in edge)}
            left -= edge
        groups.add(frozenset(group))
    assert {frozenset(p for p in points if root[p] == r) for r in set(root.values())} == groups


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)] + [(i, 7) for i in range(10, 40)] + [(5, 5)]
    found = {r.node: r.root for r in components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(10, 40)}


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_passages_equal_brute_force(spark, docs, block_bytes):
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = {"a": texts[20][:300], "b": texts[60], "c": "né kar", "d": None, "e": "!!", "f": "Lo", "g": texts[100], "é": texts[60]}
    table = spark.createDataFrame([*items.items(), ("f", "Lo")], "item_id string, text string")
    expected = {}
    for i, text in texts.items():
        words, hit, seen = WORD.findall((text or "").translate(LOWER)), set(), set()
        for item, own in items.items():
            own = WORD.findall((own or "").translate(LOWER))
            n = min(len(own), 10)
            windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
            for k in range(len(words)):
                if tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    seen.add(item)
        expected[i] = len(words), hit, sorted(seen)
    rows = decontaminate.benchmark_passages(docs, table, item_block_bytes=block_bytes).collect()
    found = {r.doc_id: (r.n_words, {w for a, b in zip(r.passage_start, r.passage_end) for w in range(a, b)}, r.item_ids) for r in rows}
    assert found == expected
    clean = decontaminate.drop_contaminated(docs, table, item_block_bytes=block_bytes)
    assert clean.schema == docs.schema
    assert {r.doc_id for r in clean.collect()} == {i for i, (_, hit, _) in expected.items() if not hit}


def test_empty_benchmark_and_empty_documents(spark, docs):
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontaminate.drop_contaminated(docs, none).count() == docs.count()
    some = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert decontaminate.benchmark_passages(docs.limit(0), some).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_matches_tell_item_place_and_length(spark, block_bytes):
    a, b = [f"a{k}" for k in range(16)], [f"b{k}" for k in range(14)]
    items = [("a", " ".join(a)), ("a", " ".join(a)), ("b", " ".join(b)), ("c", "tiny item"), ("d", "x"), ("e", "y"), ("f", None)]
    texts = [" ".join(["own", *a[2:15], *b[:12], "end"]), "A tiny item, x y", " ".join(a[:9]), None, " ".join(b + b)]
    found = decontaminate.verbatim_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                           spark.createDataFrame(items, "item_id string, text string"), item_block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect())) == [(0, 1, "a", 2, 13), (0, 14, "b", 0, 12), (1, 1, "c", 0, 2), (1, 3, "d", 0, 1), (1, 4, "e", 0, 1),
                                                   (4, 0, "b", 0, 14), (4, 14, "b", 0, 14)]
