"""Near duplicates by SimHash fingerprints, found with vantage-point trees.

Fingerprints within ``max_bits`` differing bits are linked, and documents are grouped
by the connected components of the links. The distinct fingerprints are spread by
their Hamming distance on disjoint bit fields: of ``max_bits + k`` fields, two fingerprints
within ``max_bits`` bits have distance 0 on ``k`` at least. Each shard is the ball of radius 0
around the values of ``k`` fields, for every choice of ``k``, so no pair is lost between shards.
``k`` grows with the number of fingerprints, which keeps shards as small. Inside a shard a
vantage-point tree splits the fingerprints by their distance to a vantage point. A
query goes down each branch that the triangle inequality cannot exclude, so those
near a boundary visit both sides, and the pairs found are exact. A shard reports one
spanning tree for each linked group, never all of its pairs.

Defined results: a text with fewer words than a shingle is one shingle; null, empty
and blank texts have fingerprint zero and are linked like any other; repeated rows
get one result each; a null id never names a component that has another id.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.components import components
from marketspark.llm.textblocks import ASCII_LOWER, text_blocks

SHINGLE_WORDS = 4
MAX_BITS = 4
LEAF = 256
#: Fingerprints that a shard holds on average, at most.
SHARD_POINTS = 4096

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def fingerprints(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the 64-bit SimHash fingerprint (as a signed long) of each whole text."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(data, bounds, shingle_words) for _, data, bounds in text_blocks(batch.column(1))]
            found = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fingerprint"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def near_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest doc_id reachable over links) of every document."""
    rows = fingerprints(docs, doc_id=doc_id, text=text, shingle_words=shingle_words).checkpoint()
    points = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")).checkpoint()
    roots = components(links(points, max_bits)).withColumnRenamed("node", "fingerprint")
    points = points.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = points.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = points.join(least, "root").select("fingerprint", "component_id").checkpoint()
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its component; rows that share an id stay or go together."""
    found = near_copies(docs, doc_id=doc_id, text=text, shingle_words=shingle_words, max_bits=max_bits)
    dropped = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[doc_id].eqNullSafe(dropped["_dropped"]), "left_anti")


def shard_masks(n_points: int, max_bits: int = MAX_BITS, shard_points: float = SHARD_POINTS) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` bits agree on all bits of one mask.

    They have enough bits to spread ``n_points`` over shards of ``shard_points`` on average.
    """
    same = next((k for k in range(1, 64 - max_bits) if n_points <= shard_points * 2 ** (k * (64 // (max_bits + k)))), 64 - max_bits)
    edges = np.linspace(0, 64, max_bits + same + 1).round().astype(int).tolist()
    fields = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(some) for some in itertools.combinations(fields, same)]


def links(points: DataFrame, max_bits: int = MAX_BITS, shard_points: float = SHARD_POINTS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` differing bits, directly or over others."""
    masks = np.array(shard_masks(points.count(), max_bits, shard_points), np.uint64).view(np.int64).tolist()
    keys = [F.struct(F.lit(k).alias("field"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value")) for k, mask in enumerate(masks)]
    shards = points.select("fingerprint", F.explode(F.array(*keys)).alias("shard")).select("shard.field", "shard.value", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _groups(batches):
            a, b = spanning_links(shard, max_bits) if len(shard) > 1 else (shard[:0], shard[:0])
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (shards.repartition("field", "value").sortWithinPartitions("field", "value")
            .mapInArrow(run, "a long, b long"))


def simhash(data: np.ndarray, bounds: np.ndarray, shingle_words: int) -> np.ndarray:
    """Unsigned fingerprints of a block of texts."""
    data = ASCII_LOWER[data]
    blank = _SPACE[data]
    first = np.empty(len(data), bool)  # first byte of a word
    if len(data):
        first[0], first[1:] = True, blank[:-1]
        first[bounds[:-1][bounds[:-1] < len(data)]] = True
        first &= ~blank
    # Words of the block side by side, one space before each.
    at = np.cumsum(~blank) + np.cumsum(first) - 1
    joined = np.full(int(at[-1]) + 2 if len(data) else 1, 32, np.uint8)
    joined[at[~blank]] = data[~blank]
    starts = at[first]
    ends = np.append(starts[1:] - 1, len(joined) - 1)
    words = np.searchsorted(np.flatnonzero(first), bounds)
    n_words = np.diff(words)
    count = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    row_start = np.cumsum(count) - count
    place = np.repeat(words[:-1] - row_start, count) + np.arange(count.sum())
    last = np.minimum(place + shingle_words, np.repeat(words[1:], count)) - 1
    raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[s:e], 42) for s, e in zip(starts[place].tolist(), ends[last].tolist())), np.uint64, len(place))
    return _majority(hashes, row_start, count)


def _majority(hashes: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Per row, the bits that are set in over half of its hashes."""
    out = np.zeros(len(count), np.uint64)
    if not len(hashes):
        return out
    # Eight bits are counted at once in the bytes of a word, over parts of at most 255 hashes.
    parts = (count + 254) // 255
    part_start = np.repeat(start, parts) + 255 * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    full = count > 0
    first_part = (np.cumsum(parts) - parts)[full]
    ones = np.uint64(0x0101010101010101)
    for bit in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & ones, part_start).view(np.uint8).reshape(-1, 8)
        totals = np.add.reduceat(sums.astype(np.int64), first_part, axis=0)
        for byte in range(8):
            out[full] |= (2 * totals[:, byte] > count[full]).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def tree_pairs(points: np.ndarray, tree: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes (of ``tree``, of ``queries``) of all points within ``radius`` bits, in bounded batches."""
    if not len(tree) or not len(queries):
        return
    if len(tree) > LEAF:
        vantage = points[tree[len(tree) // 2]]
        near, asked = np.bitwise_count(points[tree] ^ vantage), np.bitwise_count(points[queries] ^ vantage)
        middle = int(np.median(near))
        inner = near <= middle
        if 0 < inner.sum() < len(tree):
            yield from tree_pairs(points, tree[inner], queries[asked <= middle + radius], radius)
            yield from tree_pairs(points, tree[~inner], queries[asked > middle - radius], radius)
            return
    step = max(1, (1 << 20) // len(tree))
    for k in range(0, len(queries), step):
        some = queries[k:k + step]
        q, t = np.nonzero(np.bitwise_count(points[some][:, None] ^ points[tree][None, :]) <= radius)
        yield tree[t], some[q]


def spanning_links(points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked point of a shard with the first point of its group."""
    group = np.arange(len(points))
    for a, b in tree_pairs(points, group.copy(), group.copy(), radius):
        while len(apart := np.flatnonzero(group[a] != group[b])):
            a, b = a[apart], b[apart]
            x, y = group[a[0]], group[b[0]]
            group[group == max(x, y)] = min(x, y)
    linked = np.flatnonzero(group != np.arange(len(points)))
    return points[linked], points[group[linked]]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The fingerprints of each shard, from sorted (field, value, fingerprint) batches."""
    key, held = None, []
    for batch in batches:
        field, value = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
        points = batch.column(2).to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.append(True, (field[1:] != field[:-1]) | (value[1:] != value[:-1]))) if len(points) else []
        for s, e in zip(starts, [*starts[1:], len(points)]):
            if (now := (field[s], value[s])) != key and held:
                yield np.concatenate(held)
                held = []
            key = now
            held.append(points[s:e])
    if held:
        yield np.concatenate(held)
