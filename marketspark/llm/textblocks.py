"""Arrow text columns as flat byte arrays, for vectorised work on whole texts.

A block joins the UTF-8 bytes of consecutive rows. Blocks hold half a megabyte
(or one longer text), so that temporary arrays stay small whatever the size of
an Arrow batch. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, bounds); bytes[bounds[i]:bounds[i + 1]] is the text of row first + i."""
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run never crosses a row bound."""
    if not len(mask):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    before = np.empty(len(mask), bool)
    before[0], before[1:] = False, mask[:-1]
    after = np.empty(len(mask), bool)
    after[-1], after[:-1] = False, mask[1:]
    before[bounds[:-1][bounds[:-1] < len(mask)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    return np.flatnonzero(mask & ~before), np.flatnonzero(mask & ~after) + 1


def concat_lists(parts: list[np.ndarray], counts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column from the flat values and the list lengths of consecutive blocks."""
    lengths = np.concatenate(counts) if counts else np.empty(0, np.int64)
    values = np.concatenate(parts) if parts else np.empty(0)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[i], start[i] + 1, ... (count[i] numbers) for each i, joined."""
    before = np.cumsum(count) - count
    return np.repeat(start - before, count) + np.arange(count.sum())


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_known_powers: dict[int, np.ndarray] = {}


def substring_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[starts[i]:ends[i]]; they depend on the bytes only, not on the place."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _BASE
    return hashes ^ hashes >> np.uint64(29)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    known = _known_powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        known = _known_powers[int(base)] = np.multiply.accumulate(known)
    return known[:n]
