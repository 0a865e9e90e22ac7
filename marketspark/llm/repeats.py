"""Long passages repeated across documents, removed wherever an earlier document has them.

A byte goes if it lies in a string of ``min_length`` bytes that also starts in a document with a
smaller id. Strings are judged on the input, and matches never cross documents.

Every such string holds one anchor: the short gram whose hash is the least in it. Equal strings
have equal anchors, so the anchors, a small part of all positions, bring candidates
together:

1. Each document sends its anchors with a checksum of their surroundings to the anchor's bucket.
   Where a smaller document has the same anchor in the same surroundings, all of those go.
2. Where only part of the surroundings can be shared, the first holders of each version send
   the text around the anchor. A Burrows-Wheeler transform of those texts is expanded
   breadth first by backward extension; each level settles the common prefixes of one more
   byte, and expansion stops at ``min_length``. Neighbours that no level told apart
   share a string of that length.
3. Where very many texts surround one anchor, each block of documents compares the strings around
   it first, and sends only the smallest holder of each string, by its checksum. So the strings of
   one anchor are spread over all tasks, and a string in every document is sent once a block.

Defined results: null texts count as empty; a document without an id is never changed and
changes no other; rows that share an id are one document and do not shorten each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.textblocks import concat_lists, ranges, runs, substring_hashes, text_blocks

MIN_LENGTH = 50
GRAM = 20
#: Bytes of surroundings that one transform covers, unless a single anchor has more.
SHARD_BYTES = 1 << 17
#: With more texts than this around one anchor, their strings are spread over the tasks.
MANY_TEXTS = 1 << 14

_PIECE = 1 << 24
#: Stands before the mark of an anchor with many texts; no anchor has this place.
_MANY = -1 << 31

def drop_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """doc_id, n_bytes, the removed spans (starts, ends, in bytes) and the bytes that stay (kept) of every document."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("version", F.pmod(F.xxhash64("text"), F.lit(1 << 31)).cast("int"))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = (rows.where("doc_id is not null").mapInArrow(_anchors(min_length, buckets), "bucket int, packed binary")
             .repartition(buckets, "bucket").mapInArrow(_compare(buckets), "bucket int, packed binary")
             .repartition(buckets, "bucket").mapInArrow(_collect("marks"), "doc_id long, version int, marks array<int>"))
    # Both uses of ``marked`` take the same columns, so that Spark shuffles the texts once for both.
    marked = rows.join(marks, ["doc_id", "version"], "left")
    partial = (marked.select("doc_id", "version", "text", "marks").mapInArrow(_surroundings(min_length, buckets), "bucket int, packed binary, strings binary, spans binary")
               .repartition(buckets, "bucket").mapInArrow(_expand(min_length, buckets), "bucket int, packed binary")
               .repartition(buckets, "bucket").mapInArrow(_collect("starts", "ends"), "doc_id long, version int, starts array<int>, ends array<int>"))
    return (marked.join(partial, ["doc_id", "version"], "left").select("doc_id", "text", "marks", "starts", "ends")
            .mapInArrow(_cut(min_length), "doc_id long, n_bytes long, starts array<int>, ends array<int>, kept binary"))


def shared_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text`` in order, and for each whether it shares ``length`` bytes with the one before.

    Common prefixes are found by breadth-first backward extension over the transform of the text.
    """
    n = len(text)
    order = _suffix_order(text, length + 1)
    before = text[order - 1]  # the transform
    by_byte = np.argsort(before, kind="stable")
    extend = np.empty(n, np.int64)  # where the suffix one byte longer stands
    extend[by_byte] = np.arange(n)
    sorted_bytes = before[by_byte]
    same = sorted_bytes[1:] == sorted_bytes[:-1]
    following, previous = np.full(n, n), np.full(n, -1)
    following[by_byte[:-1][same]] = by_byte[1:][same]
    previous[by_byte[1:][same]] = by_byte[:-1][same]

    settled = np.zeros(n + 1, bool)
    settled[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        count = high - low
        at = ranges(low, count)
        first = previous[at] < np.repeat(low, count)
        last = following[at] >= np.repeat(high, count)
        # Equally long extensions stand side by side, so their ends pair up in order of place.
        left, right = np.sort(extend[at[first]]), np.sort(extend[at[last]]) + 1
        new = ~settled[right]
        low, high = left[new], right[new]
        settled[high] = True
        if not len(low):
            break
    return order, ~settled[:n]


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes ordered by at least their first ``depth`` bytes; the text is read as a circle."""
    n = len(text)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | np.roll(text, -k).astype(np.uint64)
    known = 8
    while True:
        order = np.argsort(key)
        ordered = key[order]
        step = np.empty(n, bool)
        step[0], step[1:] = False, ordered[1:] != ordered[:-1]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(step)
        if known >= depth:
            return order
        key = rank << np.uint64(32) | np.roll(rank, -known)
        known *= 2


def _least(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least of the next ``width`` hashes from each place on."""
    size = 1
    while 2 * size <= width:
        hashes = np.minimum(hashes[:-size], hashes[size:])
        size *= 2
    rest = width - size
    return np.minimum(hashes[:-rest], hashes[rest:]) if rest else hashes


def _anchor_places(data: np.ndarray, bounds: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors of all strings of ``min_length`` bytes inside one row, and their gram hashes."""
    if len(data) < min_length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    place = np.arange(len(data) - GRAM + 1)
    grams = substring_hashes(data, place, place + GRAM)
    inside = np.zeros(len(data) - min_length + 2, np.int64)
    full = np.flatnonzero(np.diff(bounds) >= min_length)
    np.add.at(inside, bounds[full], 1)
    np.add.at(inside, bounds[full + 1] - min_length + 1, -1)
    inside = np.cumsum(inside)[:-1] > 0
    anchor, width, mask = np.zeros(len(grams), bool), min_length - GRAM + 1, np.uint64(_PIECE - 1)
    for start in range(0, len(inside), _PIECE - width):
        some = grams[start:start + _PIECE]
        # The place in the low bits settles ties: the first of equal grams is the anchor.
        least = _least(some & ~mask | np.arange(len(some), dtype=np.uint64), width)
        anchor[start + (least[inside[start:start + len(least)]] & mask).astype(np.int64)] = True
    anchor = np.flatnonzero(anchor)
    return anchor, grams[anchor]


def _pack(**fields: np.ndarray) -> bytes:
    return len(next(iter(fields.values()))).to_bytes(8, "little") + b"".join(x.tobytes() for x in fields.values())


def _unpack(packed: bytes, *kinds: str) -> list[np.ndarray]:
    n, at, out = int.from_bytes(packed[:8], "little"), 8, []
    for kind in kinds:
        out.append(np.frombuffer(packed, kind, n, at))
        at += out[-1].nbytes
    return out


def _gather(batches: Iterable[pa.RecordBatch], *kinds: str, column: str = "packed") -> list[np.ndarray]:
    parts = [_unpack(x.as_py(), *kinds) for batch in batches for x in batch.column(column) if x.is_valid]
    return [np.concatenate(x) for x in zip(*parts)]


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the rows' lists, and all values."""
    return column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)


def _anchors(min_length: int, buckets: int):
    reach = min_length - GRAM

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy()
            parts = []
            for first, data, bounds in text_blocks(batch.column("text")):
                place, gram = _anchor_places(data, bounds, min_length)
                row = np.searchsorted(bounds, place, "right") - 1
                left, right = np.maximum(place - reach, bounds[row]), np.minimum(place + min_length, bounds[row + 1])
                around = substring_hashes(data, left, right) + (place - left).astype(np.uint64)
                parts.append((gram, around >> np.uint64(16), ids[first + row], versions[first + row], (place - bounds[row]).astype(np.int32)))
            if parts:
                gram, around, doc, version, place = map(np.concatenate, zip(*parts))
                bucket = (gram % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                low = gram // np.uint64(buckets)
                packed = [_pack(a=low[own].astype("u4"), b=(low[own] >> np.uint64(32)).astype("u2"), c=around[own].astype("u4"),
                                d=(around[own] >> np.uint64(32)).astype("u2"), e=doc[own], f=version[own], g=place[own])
                          for own in (order[s:e] for s, e in zip(edges, edges[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.array(packed, pa.binary())], ["bucket", "packed"])

    return anchors


def _by_document(buckets: int, doc: np.ndarray, version: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """Values on their way back to their documents, in one packet for each bucket of documents."""
    bucket = doc % buckets
    order = np.lexsort((version, doc, bucket))
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    packed = [_pack(doc=doc[own], version=version[own], **{str(k): x[own].astype("i4") for k, x in enumerate(values)})
              for own in (order[s:e] for s, e in zip(edges, edges[1:]))]
    return pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.array(packed, pa.binary())], ["bucket", "packed"])


def _collect(*names: str):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each document with all values sent to it."""
        found = _gather(batches, "i8", "i4", *["i4"] * len(names))
        if not found or not len(found[0]):
            return
        order = np.lexsort((found[1], found[0]))
        doc, version, *values = (x[order] for x in found)
        new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (version[1:] != version[:-1])))
        count = [np.diff(np.append(new, len(doc)))]
        yield pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(version[new]), *(concat_lists([x], count, pa.int32()) for x in values)],
                                         ["doc_id", "version", *names])

    return collect


def _compare(buckets: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Marked anchors: the place if a smaller document has the same surroundings, ~place to look closely, after _MANY if many have to."""
        found = _gather(batches, "u4", "u2", "u4", "u2", "i8", "i4", "i4")
        if found:
            doc, version, place, covered, many = _marked(*found, MANY_TEXTS)
            copies = 1 + many
            mark = np.repeat(np.where(covered, place, ~place), copies)
            mark[(np.cumsum(copies) - copies)[many]] = _MANY
            yield _by_document(buckets, np.repeat(doc, copies), np.repeat(version, copies), mark)

    return compare


def _marked(low, high, around, more, doc, version, place, many_texts) -> tuple[np.ndarray, ...]:
    gram = low.astype(np.uint64) | high.astype(np.uint64) << np.uint64(32)
    around = around.astype(np.uint64) | more.astype(np.uint64) << np.uint64(32)
    order = np.argsort(gram, kind="stable")
    gram = gram[order]
    alone = np.append(True, gram[1:] != gram[:-1])[:len(gram)]
    alone &= np.append(alone[1:], True)[:len(gram)]
    order = order[~alone]
    if not len(order):
        return doc[:0], version[:0], place[:0], alone[:0], alone[:0]
    order = order[np.lexsort((doc[order], around[order], low[order], high[order]))]
    gram = low[order].astype(np.uint64) | high[order].astype(np.uint64) << np.uint64(32)
    around, doc, version, place = around[order], doc[order], version[order], place[order]
    new_gram = np.append(True, gram[1:] != gram[:-1])
    new_text = new_gram | np.append(True, around[1:] != around[:-1])
    holder = doc[np.flatnonzero(new_text)[np.cumsum(new_text) - 1]]
    covered = holder < doc
    texts = np.add.reduceat(new_text.astype(np.int64), np.flatnonzero(new_gram))
    open_ = ~covered & (texts[np.cumsum(new_gram) - 1] > 1)
    many = open_ & (np.add.reduceat(open_.astype(np.int64), np.flatnonzero(new_gram))[np.cumsum(new_gram) - 1] > many_texts)

    use = covered | open_
    return doc[use], version[use], place[use], covered[use], many[use]


def _surroundings(min_length: int, buckets: int):
    reach = min_length - GRAM

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column("doc_id").fill_null(0).to_numpy(), batch.column("version").to_numpy()
            edge, marks = _lists(batch.column("marks"))
            for first, data, bounds in text_blocks(batch.column("text")):
                rows = np.repeat(np.arange(len(bounds) - 1), np.diff(edge[first:first + len(bounds)]))
                place = marks[edge[first]:edge[first + len(bounds) - 1]]
                many = np.append(False, place[:-1] == _MANY)[:len(place)]
                look = (place < 0) & (place != _MANY)
                rows, place, many = rows[look], ~place[look], many[look]
                if not len(place):
                    continue
                place = place + bounds[rows]
                left, right = np.maximum(place - reach, bounds[rows]), np.minimum(place + min_length, bounds[rows + 1])
                if many.any():
                    at = np.unique(ranges(left[many], np.maximum(right[many] - left[many] - min_length + 1, 0)))
                    row = np.searchsorted(bounds, at, "right") - 1
                    string = substring_hashes(data, at, at + min_length)
                    yield _spread(buckets, min_length, string, ids[first + row], versions[first + row], at - bounds[row])
                    rows, place, left, right = rows[~many], place[~many], left[~many], right[~many]
                gram = substring_hashes(data, place, place + GRAM)
                bucket = (gram % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                edges, out = np.searchsorted(bucket[order], np.arange(buckets + 1)), []
                for s, e in zip(edges, edges[1:]):
                    own = order[s:e]
                    size = right[own] - left[own]
                    out.append(_pack(a=gram[own], b=ids[first + rows[own]], c=versions[first + rows[own]], d=(left[own] - bounds[rows[own]]).astype("i4"),
                                     e=size.astype("i4")) + data[ranges(left[own], size)].tobytes())
                none = pa.nulls(buckets, pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.array(out, pa.binary()), none, none], ["bucket", "packed", "strings", "spans"])

    return surroundings


def _later(string: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same string."""
    order = np.lexsort((doc, string))
    new = np.append(True, string[order][1:] != string[order][:-1])[:len(order)]
    later = np.empty(len(order), bool)
    later[order] = doc[order][np.flatnonzero(new)[np.cumsum(new) - 1]] < doc[order]
    return later


def _spread(buckets: int, min_length: int, string, doc, version, place) -> pa.RecordBatch:
    """The smallest holders of each string, on their way to the string's bucket, and the spans of the others."""
    later = _later(string, doc)
    bucket = np.where(later, doc % buckets, (string % np.uint64(buckets)).astype(np.int64))
    strings, spans = [], []
    for k in range(buckets):
        ask, known = np.flatnonzero(~later & (bucket == k)), np.flatnonzero(later & (bucket == k))
        strings.append(_pack(a=string[ask], b=doc[ask], c=version[ask], d=place[ask].astype("i4")))
        # Strings come in order of place, so those side by side join to one span.
        new = np.append(True, (np.diff(known) > 1) | (np.diff(place[known]) != 1) | (np.diff(doc[known]) != 0) | (np.diff(version[known]) != 0))[:len(known)]
        start, end = known[new], known[np.append(new[1:], True)[:len(known)]]
        spans.append(_pack(a=doc[start], b=version[start], c=place[start].astype("i4"), d=(place[end] + min_length).astype("i4")))
    return pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.nulls(buckets, pa.binary()), pa.array(strings, pa.binary()), pa.array(spans, pa.binary())],
                                      ["bucket", "packed", "strings", "spans"])


def _expand(min_length: int, buckets: int):
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spans of the texts around open anchors that a smaller document shares."""
        fields, texts, asked = [], [], []
        for batch in batches:
            if strings := _gather([batch], "u8", "i8", "i4", "i4", column="strings"):
                asked.append(strings)
                yield _by_document(buckets, *_gather([batch], "i8", "i4", "i4", "i4", column="spans"))
            for packed in (x.as_py() for x in batch.column("packed") if x.is_valid):
                fields.append(_unpack(packed, "u8", "i8", "i4", "i4", "i4"))
                texts.append(np.frombuffer(packed, np.uint8, offset=8 + 28 * len(fields[-1][0])))
        if asked:
            string, doc, version, place = map(np.concatenate, zip(*asked))
            later = _later(string, doc)
            yield _by_document(buckets, doc[later], version[later], place[later], place[later] + min_length)
        if not fields:
            return
        gram, doc, version, left, size = (np.concatenate(x) for x in zip(*fields))
        text = np.concatenate(texts)
        if not len(gram):
            return
        begin = np.cumsum(size, dtype=np.int64) - size
        order = np.argsort(gram, kind="stable")
        total, new = np.cumsum(size[order], dtype=np.int64), np.flatnonzero(np.diff(gram[order])) + 1
        start, found = 0, []
        while start < len(order):
            # Whole anchors, up to the size of a shard.
            room = np.searchsorted(total, (total[start - 1] if start else 0) + SHARD_BYTES, "right")
            cut = new[(new > start) & (new <= room)]
            after = new[new > room]
            end = len(order) if room >= len(order) else int(cut[-1] if len(cut) else after[0] if len(after) else len(order))
            own = order[start:end]
            start = end
            found.append(_shared_spans(text, begin[own], size[own].astype(np.int64), doc[own], version[own], left[own], min_length))
        yield _by_document(buckets, *map(np.concatenate, zip(*found)))

    return expand


def _shared_spans(text, begin, size, doc, version, left, min_length) -> tuple[np.ndarray, ...]:
    # The texts side by side; 255 never occurs in UTF-8 and ends each of them.
    joined = np.full(int(size.sum()) + len(size), 255, np.uint8)
    at = np.cumsum(size + 1) - size - 1
    joined[ranges(at, size)] = text[ranges(begin, size)]
    order, shares = shared_prefixes(joined, min_length)
    owner = np.searchsorted(at, order, "right") - 1
    group = np.flatnonzero(~shares)
    least = np.minimum.reduceat(doc[owner], group)[np.cumsum(~shares) - 1]
    inside = order - at[owner]
    hit = np.flatnonzero((inside + min_length <= size[owner]) & (least < doc[owner]))
    place = np.sort(order[hit])
    owner = np.searchsorted(at, place, "right") - 1
    new = np.append(True, (owner[1:] != owner[:-1]) | (np.diff(place) > min_length))[:len(place)]
    last = np.append(new[1:], True)[:len(place)]
    first, end = place[new] - at[owner[new]], place[last] - at[owner[last]] + min_length
    owner = owner[new]
    return doc[owner], version[owner], first + left[owner], end + left[owner]


def _cut(min_length: int):
    reach = min_length - GRAM

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            lists = [_lists(batch.column(x)) for x in ("marks", "starts", "ends")]
            sizes, kept, spans, counts = [], [], [], []
            for row, text in enumerate(texts):
                data = np.frombuffer(text.as_py(), np.uint8)
                place, low, high = (values[at[row]:at[row + 1]] for at, values in lists)
                place = place[place >= 0]
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, np.concatenate([np.maximum(place - reach, 0), low]), 1)
                np.add.at(change, np.concatenate([np.minimum(place + min_length, len(data)), high]), -1)
                gone = np.cumsum(change)[:-1] > 0
                sizes.append(len(data))
                kept.append(data[~gone].tobytes() if gone.any() else text.as_py())
                spans.append(runs(gone, np.array([0, len(data)])))
                counts.append(len(spans[-1][0]))
            starts, ends = ([np.concatenate(x)] for x in zip(*spans)) if spans else ([], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), concat_lists(starts, [np.array(counts, np.int64)], pa.int32()),
                 concat_lists(ends, [np.array(counts, np.int64)], pa.int32()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "starts", "ends", "kept"])

    return cut
