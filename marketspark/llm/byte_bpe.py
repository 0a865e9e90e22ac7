"""Byte-level BPE as a streaming transducer with bounded lookahead.

A merge list fixes how far text to the right can still change a token: a merge that
differs because of unseen bytes moves the difference left by its left part, and only
a later merge whose right part begins with that token can move it on. The longest
such chain over the merge list is its sufficient lookahead. Tokens that end that many
bytes before the end of the text seen so far are final and are emitted at once.

Encoding gives the ids of the ``tokenizers`` library for the same tokenizer file with
``add_special_tokens=False``; decoding gives its text with ``skip_special_tokens=False``.
Token ids are stored packed, as little-endian unsigned 32-bit integers.

Defined results: a null text is encoded as the empty text; an empty text has no
tokens; all other columns pass through unchanged.
"""

from __future__ import annotations

import codecs
import json
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

# The split pattern of byte-level BPE vocabularies of this family.
PIECE = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Characters after a piece that can still change it: the rest of an apostrophe ending.
PIECE_LOOKAHEAD = 2
CHUNK_CHARS = 1 << 18
CACHED = 1 << 17


def encode(docs: DataFrame, tokenizer: str, *, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the packed token ids of each whole text in column ``ids``.

    With ``decoded``, a column of that name gets the text that the ids decode to, in the same pass.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(spec.value), Decoder(spec.value)
        for part in _parts(batches):
            packed = [encoder.encode(x.as_py() or "") for x in part.column(at)]
            coded = _with_column(part, ids, pa.array(packed, pa.binary()))
            yield _with_column(coded, decoded, pa.array(map(decoder.decode, packed), pa.string())) if decoded else coded

    schema = _with_field(docs.schema, StructField(ids, BinaryType()))
    return docs.mapInArrow(run, _with_field(schema, StructField(decoded, StringType())) if decoded else schema)


def decode(docs: DataFrame, tokenizer: str, *, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of the packed token ids in column ``text``."""
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    at = docs.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(spec.value)
        for part in _parts(batches):
            yield _with_column(part, text, pa.array([decoder.decode(x.as_py() or b"") for x in part.column(at)], pa.string()))

    return docs.mapInArrow(run, _with_field(docs.schema, StructField(text, StringType())))


class Merges:
    """The vocabulary and merge list of a tokenizer file, over raw bytes."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        raw = lambda token: bytes(byte_of[c] for c in token)
        self.ids = {raw(token): i for token, i in spec["model"]["vocab"].items()}
        pairs = [x if isinstance(x, list) else x.split(" ") for x in spec["model"]["merges"]]
        self.merges = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}

    def lookahead(self) -> int:
        """Bytes to the right of a token that can still change it."""
        left_of: dict[bytes, bytes] = {}
        reach: dict[bytes, int] = {}
        for left, right in self.merges:
            further, part = 0, right
            while part is not None:
                further = max(further, reach.get(part, 0))
                part = left_of.get(part)
            reach[left] = max(reach.get(left, 0), len(left) + further)
            left_of.setdefault(left + right, left)
        return max(reach.values(), default=0)


class Encoder(dict):
    """Texts to packed ids. As a mapping it holds the packed ids of recent pieces."""

    def __init__(self, spec: str):
        super().__init__()
        self.model = Merges(spec)
        self.ahead = self.model.lookahead()
        ids = self.model.ids
        self.step = max(map(len, ids), default=1)
        self.length = {i: len(token) for token, i in ids.items()}
        self.size = max(ids.values(), default=0) + 1
        self.byte_ids = [ids.get(bytes([b]), 0) for b in range(256)]
        self.ranks = {ids[a] * self.size + ids[b]: rank for (a, b), rank in self.model.merges.items()}
        self.merged = [ids[a + b] for a, b in self.model.merges]
        self.piece = regex.compile(PIECE)
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.model.special, key=len, reverse=True))) or r"(?!)")

    def encode(self, text: str) -> bytes:
        return b"".join(self.stream(text))

    def stream(self, text: str) -> Iterator[bytes]:
        """Packed ids of the text, in parts that are final when they are emitted."""
        start = 0
        for found in self.special.finditer(text):
            yield from self._plain(text, start, found.start())
            yield self.model.special[found.group()].to_bytes(4, "little")
            start = found.end()
        yield from self._plain(text, start, len(text))

    def _plain(self, text: str, start: int, end: int) -> Iterator[bytes]:
        size = CHUNK_CHARS
        while end - start > size:
            chunk = text[start:start + size]
            pieces = self.piece.findall(chunk)
            stable = size
            while pieces and stable > size - PIECE_LOOKAHEAD:
                stable -= len(pieces.pop())
            if not pieces:  # one piece fills the chunk: look at more text
                size *= 2
                continue
            yield b"".join(map(self.__getitem__, pieces))
            start += stable
            size = CHUNK_CHARS
        yield b"".join(map(self.__getitem__, self.piece.findall(text[start:end])))

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        ids = list(self.tokens(raw)) if len(raw) > self.ahead else self._merge(raw)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= CACHED:
            self.clear()
        if len(raw) <= self.ahead:
            self[piece] = packed
        return packed

    def tokens(self, raw: bytes) -> Iterator[int]:
        """Tokens of one piece; a long piece is read in windows whose last ``ahead`` bytes stay open."""
        start, window = 0, 2 * (self.ahead + self.step)
        while len(raw) - start > window:
            final = start + window - self.ahead
            for token in self._merge(raw[start:start + window]):
                if start + self.length[token] > final:
                    break
                yield token
                start += self.length[token]
        yield from self._merge(raw[start:])

    def _merge(self, raw: bytes) -> list[int]:
        """Merge the pair of the lowest rank, leftmost first, until none is left."""
        rank, never, size, merged = self.ranks.get, len(self.merged), self.size, self.merged
        ids = [self.byte_ids[b] for b in raw]
        ranks = [rank(a * size + b, never) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            ids[i] = merged[best]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(ids[i - 1] * size + ids[i], never)
            if i < len(ranks):
                ranks[i] = rank(ids[i] * size + ids[i + 1], never)
        return ids


class Decoder:
    """Packed ids to text, with the bytes of an unfinished character as the only state."""

    def __init__(self, spec: str):
        model = Merges(spec)
        by_id = {i: t for t, i in model.ids.items()} | {i: t.encode() for t, i in model.special.items()}
        self.bytes_of = [by_id.get(i, b"") for i in range(max(by_id, default=-1) + 1)]

    def decode(self, packed: bytes) -> str:
        return "".join(self.stream(packed))

    def stream(self, packed: bytes, step: int = CHUNK_CHARS) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        ids = np.frombuffer(packed, "<u4")
        for start in range(0, len(ids), step):
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, ids[start:start + step].tolist())))
        yield state.decode(b"", final=True)


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches of fewer rows, so that few texts and their ids are held at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _with_field(schema: StructType, field: StructField) -> StructType:
    return StructType([*(f for f in schema.fields if f.name != field.name), field])


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch with the column appended; a column of that name is replaced."""
    kept = [i for i, x in enumerate(batch.schema.names) if x != name]
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), values], [*(batch.schema.names[i] for i in kept), name])
