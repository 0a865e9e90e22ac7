"""SentencePiece BPE by a table of last tokens.

Merging always takes the adjacent pair whose union has the best score, the leftmost of
equals. A sequence of tokens is therefore the encoding of its text exactly if every two
neighbours are the encoding of theirs. So each prefix of a text has one last token: of all
pieces that end there, found by an automaton, the one that is compatible with the last
token of the prefix before it. One pass fills the table, and reading it backwards gives
the tokens. Its time grows with the text alone, however long a word is.

Encoding gives the ids of the ``sentencepiece`` library for the same model file, without
begin and end ids; decoding gives its text. Characters without a piece become byte pieces
where the model has them.

Defined results: a null text is encoded as the empty text; an empty text has no tokens;
a null list of ids decodes to the empty text; other columns pass through unchanged.
"""

from __future__ import annotations

import codecs
import functools
import re
from collections.abc import Iterator
from itertools import groupby, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
#: Known words in each of two generations, and known pairs of tokens.
CACHED = 3 << 16
PAIRS = 1 << 19
#: Longer words hardly ever return.
LONGEST_CACHED = 16
#: Letters; superscript digits are none, since they share pieces with punctuation.
LETTER = r"[^\W\d_¹²³]"
#: Ways to cut texts into words, the finest first. One may be used if it leaves every piece whole, for then no merge crosses a cut.
WORDS = (rf"{SPACE}*{LETTER}+|{SPACE}*(?:(?!{SPACE}|{LETTER}).)+|{SPACE}+", rf"{SPACE}*[^{SPACE}]+|{SPACE}+", r".+")


def encode(docs: DataFrame, model: str, *, text: str = "text", ids: str = "piece_ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the piece ids of each whole text in column ``ids``.

    With ``decoded``, a column of that name gets the text that the ids decode to, in the same pass.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    @F.arrow_udf("struct<ids:array<int>, text:string>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = coder_of(spec.value)
        for batch in batches:
            packed = [coder.encode(x.as_py() or "") for x in batch]
            texts = pa.array([coder.decode(np.frombuffer(x, "<i4").tolist()) if decoded else None for x in packed], pa.string())
            bounds = np.cumsum([0, *map(len, packed)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4"), pa.int32()))
            yield pa.StructArray.from_arrays([lists, texts], ["ids", "text"])

    coded = docs.withColumn(ids, run(F.col(text)))
    return coded.withColumns({ids: F.col(f"`{ids}`.ids")} | ({decoded: F.col(f"`{ids}`.text")} if decoded else {}))


def decode(docs: DataFrame, model: str, *, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of the piece ids in column ``text``."""
    spec = docs.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = coder_of(spec.value)
        for batch in batches:
            yield pa.array([coder.decode(x.values.to_pylist() if x.is_valid else []) for x in batch], pa.string())

    return docs.withColumn(text, run(F.col(ids)))


@functools.lru_cache(maxsize=2)
def coder_of(model: bytes) -> Coder:
    """The coder of a model file's content; a worker process keeps it, with its known words, between tasks."""
    return Coder(model)


class Coder(dict):
    """Texts to packed ids and back. As a mapping it holds the packed ids of recent words."""

    def __init__(self, model: bytes):
        super().__init__()
        self.older: dict[str, bytes] = {}
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        if spec.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE:
            raise ValueError("not a BPE model")
        if any(x.type in (kind.USER_DEFINED, kind.UNUSED) for x in spec.pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        self.normalize = sentencepiece.SentencePieceProcessor(model_proto=model).normalize
        normal = [(i, x) for i, x in enumerate(spec.pieces) if x.type == kind.NORMAL]
        self.score = {x.piece: x.score for _, x in normal}
        self.byte_ids = {int(x.piece[1:-1], 16): i for i, x in enumerate(spec.pieces) if x.type == kind.BYTE}
        self.unknown = next(i for i, x in enumerate(spec.pieces) if x.type == kind.UNKNOWN)
        ids = {x.piece: _pack(i) for i, x in normal}
        #: Tokens by number: every piece, and the characters that occur inside pieces only; 0 stands for none of them.
        self.tokens = ["", *sorted({c for piece in self.score for c in piece} | self.score.keys())]
        self.packed = [ids.get(token) or self.fallback(token) for token in self.tokens]
        self.length = [max(len(token), 1) for token in self.tokens]
        self.automaton = ahocorasick.Automaton()
        for number, token in enumerate(self.tokens[1:], 1):
            self.automaton.add_word(token, (number, len(token)))
        self.automaton.make_automaton()
        self.compatible: dict[int, bool] = {}
        self.words = next(x for x in (re.compile(words, re.DOTALL) for words in WORDS) if all(x.fullmatch(piece) and x.match(piece).end() == len(piece) for piece in self.score))
        self.surface = [x.piece.replace(SPACE, " ").encode() for x in spec.pieces]
        self.surface[self.unknown] = spec.trainer_spec.unk_surface.encode()
        for byte, i in self.byte_ids.items():
            self.surface[i] = bytes([byte])
        self.control = {i for i, x in enumerate(spec.pieces) if x.type == kind.CONTROL}
        self.starts_word = {i for i, x in normal if x.piece.startswith(SPACE)}
        self.strips = spec.normalizer_spec.add_dummy_prefix or spec.normalizer_spec.remove_extra_whitespaces

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian 32-bit integers."""
        return b"".join(map(self.__getitem__, self.words.findall(self.normalize(text))))

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word) or self.encode_word(word)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED:  # words that are still in use come back from the older generation
                self.older = dict(self)
                self.clear()
            self[word] = packed
        return packed

    def encode_word(self, word: str) -> bytes:
        last = [0] * (len(word) + 1)
        known, numbers = self.compatible.get, len(self.tokens)
        for end, (token, length) in self.automaton.iter(word):
            end += 1
            if not last[end]:
                pair = last[end - length] * numbers + token
                fits = known(pair)
                if fits or fits is None and self.fits(pair):
                    last[end] = token
        found, end = [], len(word)
        while end:
            token = last[end]
            found.append(self.packed[token] if token else self.fallback(word[end - 1]))
            end -= self.length[token]
        return b"".join(reversed(found))

    def fits(self, pair: int) -> bool:
        """Whether two tokens stay apart when their texts stand side by side; at the start of a text the left one is empty."""
        left, right = (self.tokens[i] for i in divmod(pair, len(self.tokens)))
        if len(self.compatible) >= PAIRS:
            self.compatible.clear()
        fits = self.compatible[pair] = self.merged(left + right) == [x for x in (left, right) if x]
        return fits

    def merged(self, text: str) -> list[str]:
        """Merge the best pair until none is left; for the few characters of two tokens."""
        parts, never = list(text), float("-inf")
        while len(parts) > 1:
            scores = [self.score.get(a + b, never) for a, b in pairwise(parts)]
            best = max(scores)
            if best == never:
                break
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fallback(self, text: str) -> bytes:
        """Ids of a text without a piece: its bytes, or the unknown id."""
        return b"".join(_pack(self.byte_ids.get(b, self.unknown)) for b in text.encode()) if self.byte_ids else _pack(self.unknown)

    def decode(self, ids: list[int]) -> str:
        first, parts = ids[:1], [ids]
        if not self.control.isdisjoint(ids):  # control ids have no text, but end a run of bytes
            first = [i for i in ids if i not in self.control][:1]
            parts = [list(part) for control, part in groupby(ids, self.control.__contains__) if not control]
        text = "".join(b"".join(map(self.surface.__getitem__, part)).decode(errors="one-mark-a-byte") for part in parts)
        return text[self.strips and not self.starts_word.isdisjoint(first):]


def _pack(i: int) -> bytes:
    return i.to_bytes(4, "little")


def _one_mark(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one-mark-a-byte", _one_mark)
