"""Benchmark decontamination with suffix arrays over the training texts.

Every shard of training documents (a few megabytes of text) is turned into words,
and its suffixes are sorted by their next words. Each benchmark suffix is then
located in the sorted shard by binary search, which gives every place where
the shard repeats it verbatim. Only suffixes whose neighbouring words also stand
side by side in some benchmark item are sorted; no other can match.

Words are runs of a-z, 0-9 and non-ASCII characters after lower-casing A-Z. A
window is ``window`` consecutive words of an item; an item with fewer words is one
window. The benchmark is read in blocks of bounded size, each broadcast on its own,
so the training texts are never shuffled.

Defined results: null and empty texts have no words and match nothing; repeated
items count once; repeated documents get one row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.textblocks import ASCII_LOWER, concat_lists, ranges, runs, substring_hashes, text_blocks

WINDOW = 10
ITEM_BLOCK_BYTES = 32 << 20

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[48:58] = _WORD_BYTE[97:123] = _WORD_BYTE[128:] = True
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PAIR_BITS = 24
_FOUND = "n_words long, passage_start array<int>, passage_end array<int>, item_ids array<string>"


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                       item_block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """Per document the passages it shares with the benchmark.

    Returns doc_id, n_words, the first word and the end of each maximal matched
    passage (passage_start, passage_end, counted in words) and the distinct item_ids.
    A passage can join matches of several items; ``verbatim_matches`` tells them apart.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = found.schema["doc_id"].dataType.simpleString()
    indexes = _indexes(benchmark, item_id, item_text, window, item_block_bytes)
    for number, index in enumerate(indexes, 1):
        last = number == len(indexes)
        found = found.mapInArrow(_search(index, last), f"doc_id {id_type}, {'' if last else 'text string, '}{_FOUND}")
    return found


def verbatim_matches(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                     item_block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """Every longest match between a document and an item, one row each.

    Returns doc_id, doc_start, item_id, item_start and n_words: both places and the length in
    words. No match could be longer at either end.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, doc_start int, item_id string, item_start int, n_words int"
    return reduce(DataFrame.unionAll, [texts.mapInArrow(_match(index), schema) for index in _indexes(benchmark, item_id, item_text, window, item_block_bytes)])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", window: int = WINDOW, item_block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` that repeat no window of the benchmark, with their columns as they are."""
    at = docs.columns.index(text)
    return reduce(lambda kept, index: kept.mapInArrow(_clean(index, at), docs.schema),
                  _indexes(benchmark, item_id, item_text, window, item_block_bytes), docs)


class ItemWindows:
    """The distinct windows of some benchmark items, by length, over the items' vocabulary."""

    def __init__(self, ids: list[str], texts: pa.Array, window: int):
        self.items = np.array(sorted(set(ids)), object)
        number = {x: i for i, x in enumerate(self.items)}
        words, sizes = [np.empty(0, np.uint64)], []
        for _, data, bounds in text_blocks(texts):
            hashes, first = word_hashes(data, bounds)
            words.append(hashes)
            sizes.extend(np.diff(first))
        words = np.concatenate(words)
        self.vocabulary = np.unique(words)
        numbers = (np.searchsorted(self.vocabulary, words) + 1).astype(np.int64)
        self.numbers, self.window = numbers.astype(np.uint32), window
        self.text_start, self.text_item = np.cumsum([0, *sizes]), np.array([number[x] for x in ids], np.int64)
        self.pairs = np.zeros(1 << _PAIR_BITS, bool)
        found: dict[int, dict[bytes, set[int]]] = {}
        start = 0
        for item, size in zip(ids, sizes, strict=True):
            own = numbers[start:start + size]
            start += size
            if size:
                self.pairs[_pair(own)] = True
                length = min(size, window)
                for key in _keys(own, np.arange(size - length + 1), length).tolist():
                    found.setdefault(int(length), {}).setdefault(key, set()).add(number[item])
        self.windows = {}
        for length, by_key in found.items():
            keys = np.array(list(by_key), f"S{4 * length}")
            owners = [sorted(x) for x in by_key.values()]
            self.windows[length] = keys, np.cumsum([0, *map(len, owners)]), np.concatenate(owners).astype(np.int64)

    def matches(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hit words (a flag each), and the (row, item) numbers of the items that occur, sorted."""
        covered = np.zeros(len(hashes) + 1, np.int64)
        rows, items = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        if len(hashes) and len(self.vocabulary):
            for length, starts, suffixes in self._suffixes(hashes, first):
                keys, owner_at, owners = self.windows[length]
                order = np.argsort(suffixes, kind="stable")
                suffixes = suffixes[order]
                low, high = np.searchsorted(suffixes, keys, "left"), np.searchsorted(suffixes, keys, "right")
                window = np.repeat(np.arange(len(keys)), high - low)
                places = starts[order[ranges(low, high - low)]]
                np.add.at(covered, places, 1)
                np.add.at(covered, places + length, -1)
                row = np.searchsorted(first, places, "right") - 1
                seen = np.unique(row * len(keys) + window)
                row, window = seen // len(keys), seen % len(keys)
                count = owner_at[window + 1] - owner_at[window]
                rows.append(np.repeat(row, count))
                items.append(owners[ranges(owner_at[window], count)])
        both = np.unique(np.concatenate(rows) * max(len(self.items), 1) + np.concatenate(items))
        return np.cumsum(covered)[:-1] > 0, both // max(len(self.items), 1), both % max(len(self.items), 1)

    def _suffixes(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each window length, the places that may match and their next words."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        numbers = np.where(self.vocabulary[at] == hashes, at + 1, 0)
        end = np.repeat(first[1:], np.diff(first))
        gaps = np.concatenate([[0], np.cumsum(~self.pairs[_pair(numbers)])])
        for length in self.windows:
            starts = np.flatnonzero((numbers > 0) & (np.arange(len(numbers)) + length <= end))
            starts = starts[gaps[starts + length - 1] == gaps[starts]]
            yield length, starts, _keys(numbers, starts, length)

    def places(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """All windows of the items in order, by length, and where they start."""
        sizes, out = np.diff(self.text_start), {}
        for length in self.windows:
            own = np.minimum(sizes, self.window) == length
            starts = ranges(self.text_start[:-1][own], sizes[own] - length + 1)
            keys = _keys(self.numbers, starts, length)
            order = np.argsort(keys, kind="stable")
            out[length] = keys[order], starts[order]
        return out

    def longest(self, hashes: np.ndarray, first: np.ndarray, places: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """(row, place in the row, item, place in the item, words) of every longest match."""
        found = [np.empty((0, 5), np.int64)]
        for length, starts, suffixes in self._suffixes(hashes, first) if len(hashes) and len(self.vocabulary) else ():
            keys, own = places[length]
            low, high = np.searchsorted(keys, suffixes, "left"), np.searchsorted(keys, suffixes, "right")
            place, own = np.repeat(starts, high - low), own[ranges(low, high - low)]
            # Windows that follow each other in both texts belong to one match.
            order = np.lexsort((place, place - own))
            place, own = place[order], own[order]
            row, text = np.searchsorted(first, place, "right") - 1, np.searchsorted(self.text_start, own, "right") - 1
            new = np.append(True, (np.diff(place) != 1) | (np.diff(own) != 1) | (np.diff(row) != 0) | (np.diff(text) != 0))[:len(place)]
            words = place[np.append(new[1:], True)[:len(place)]] - place[new] + length
            row, text, place, own = row[new], text[new], place[new], own[new]
            found.append(np.stack([row, place - first[row], self.text_item[text], own - self.text_start[text], words], 1))
        return np.unique(np.concatenate(found), axis=0)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of a block's words, and the number of the first word of each row."""
    data = ASCII_LOWER[data]
    starts, ends = runs(_WORD_BYTE[data], bounds)
    return substring_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def _pair(numbers: np.ndarray) -> np.ndarray:
    """A hashed table slot for each word and its right neighbour; the last word has none."""
    pair = numbers[:-1].astype(np.uint64) << np.uint64(32) | numbers[1:].astype(np.uint64)
    return (pair * _MIX >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)


def _keys(numbers: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The next ``length`` word numbers from each start, as byte strings that sort like the words."""
    wide = numbers[starts[:, None] + np.arange(length)].astype(">u4")
    return np.ascontiguousarray(wide).view(f"S{4 * length}").ravel()


def _indexes(benchmark: DataFrame, item_id: str, item_text: str, window: int, block_bytes: int) -> list:
    """Broadcast window indexes, each built from at most about ``block_bytes`` of item text."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    context = benchmark.sparkSession.sparkContext
    out = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).toArrow()
        texts = block.column("text").combine_chunks()
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
        out.append(context.broadcast(ItemWindows([x or "" for x in block.column("id").to_pylist()], texts, window)))
    return out


def _search(index, last: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = index.value
        for batch in batches:
            known = batch.num_columns > 2
            n_words, starts, ends, spans, names, n_names = [], [], [], [], [], []
            for row, data, bounds in text_blocks(batch.column(1)):
                hashes, first = word_hashes(data, bounds)
                hit, item_row, item = windows.matches(hashes, first)
                own = [set() for _ in range(len(bounds) - 1)]
                for r, name in zip(item_row.tolist(), windows.items[item], strict=True):
                    own[r].add(name)
                if known:
                    for r in range(len(own)):
                        own[r].update(batch.column("item_ids")[row + r].as_py())
                        for a, b in zip(batch.column("passage_start")[row + r].as_py(), batch.column("passage_end")[row + r].as_py(), strict=True):
                            hit[first[r] + a:first[r] + b] = True
                a, b = runs(hit, first)
                at = np.searchsorted(first, a, "right") - 1
                n_words.append(np.diff(first))
                starts.append(a - first[at])
                ends.append(b - first[at])
                spans.append(np.bincount(at, minlength=len(own)))
                names.extend(x for o in own for x in sorted(o))
                n_names.extend(map(len, own))
            ints = [np.concatenate([np.empty(0, np.int64), *x]) for x in (n_words, starts, ends)]
            names_at = pa.array(np.concatenate([[0], np.cumsum(n_names)]).astype(np.int32), pa.int32())
            out = {"n_words": pa.array(ints[0], pa.int64()), "passage_start": concat_lists([ints[1]], spans, pa.int32()),
                   "passage_end": concat_lists([ints[2]], spans, pa.int32()),
                   "item_ids": pa.ListArray.from_arrays(names_at, pa.array(names, pa.string()))}
            texts = {} if last else {"text": batch.column(1)}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)} | texts | out)

    return search


def _match(index):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = index.value
        places = windows.places()
        for batch in batches:
            for start, data, bounds in text_blocks(batch.column(1)):
                row, place, item, own, words = windows.longest(*word_hashes(data, bounds), places).T
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).take(pa.array(start + row)), "doc_start": pa.array(place, pa.int32()),
                                                  "item_id": pa.array(windows.items[item], pa.string()), "item_start": pa.array(own, pa.int32()),
                                                  "n_words": pa.array(words, pa.int32())})

    return match


def _clean(index, at: int):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = index.value
        for batch in batches:
            kept = np.ones(batch.num_rows, bool)
            for row, data, bounds in text_blocks(batch.column(at)):
                hashes, first = word_hashes(data, bounds)
                hit, _, _ = windows.matches(hashes, first)
                kept[row + np.searchsorted(first, np.flatnonzero(hit), "right") - 1] = False
            yield batch.filter(pa.array(kept))

    return clean
