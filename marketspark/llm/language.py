"""Language identification of mixed-language text.

Script ranges narrow the languages a word can be in. Each word is then scored under each
candidate by the character trigrams of that language, and a Viterbi pass with a penalty for
every switch labels spans of one language. The language with the most letters names the
text; its share of the letters is the score.

Trigram counts come from at most about ``max_rows`` labelled rows, picked by a hash of their
text; labelling reads every whole text.

Defined results: a text that is null or has no letter is ``und`` with score 0 and has no
spans; ties go to the language that sorts first; without labelled rows all text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.textblocks import ASCII_LOWER, concat_lists, runs, text_blocks

BINS_BITS = 16
MAX_ROWS = 20_000
SWITCH_PENALTY = 20.0
#: Score that a language loses on a word in a script that it hardly uses.
OTHER_SCRIPT = 50.0
SCRIPT_SHARE = 0.01
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
# Scripts by the first UTF-8 byte of a character: 0 Latin, 1 Greek, 2 Cyrillic and Armenian, 3 Hebrew,
# 4 Arabic and its neighbours, 5 Indic, Thai and others, 6 kana and symbols, 7 Han, 8 Hangul, 9 beyond.
_SCRIPT = np.zeros(256, np.int64)
for _number, (_low, _high) in enumerate([(0xCD, 0xCF), (0xD0, 0xD5), (0xD6, 0xD7), (0xD8, 0xDF), (0xE0, 0xE2),
                                         (0xE3, 0xE3), (0xE4, 0xE9), (0xEA, 0xEF), (0xF0, 0xFF)], 1):
    _SCRIPT[_low:_high + 1] = _number
_HAS_LETTER = regex.compile(r"\p{L}")


@dataclass
class Model:
    languages: list[str]
    log_share: np.ndarray  # (trigram bin, language)
    allowed: np.ndarray  # (script, language)


def fit(docs: DataFrame, *, text: str = "text", lang: str = "lang", max_rows: int = MAX_ROWS) -> Model:
    """Learn from the rows of ``docs`` whose language is known."""
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    part = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, max_rows / max(known.count(), 1)))
    counts = known.where(part).mapInArrow(_count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros(((1 << BINS_BITS) + 10, len(languages)))
    table[counts["bin"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    grams, scripts = table[:1 << BINS_BITS] + 0.5, table[1 << BINS_BITS:]
    allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    allowed[~allowed.any(axis=1)] = True
    return Model(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), allowed)


def label(docs: DataFrame, model: Model, *, doc_id: str = "doc_id", text: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """doc_id, lang, score, and the text's spans: span_lang with the words span_start to span_end (exclusive)."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    names = np.array([*model.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, share, starts, ends, langs, sizes = [], [], [], [], [], []
            for first, data, bounds in text_blocks(batch.column(1)):
                word, letters, at = _words(data, bounds, model)
                for row in np.flatnonzero((np.diff(bounds) > 0) & ~_has_ascii_letter(data, bounds)):
                    if not _HAS_LETTER.search(batch.column(1)[first + int(row)].as_py()):
                        letters[at[row]:at[row + 1]] = 0
                path = _paths(word, at, penalty)
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(at))
                total = np.zeros((len(bounds) - 1, len(names)))
                np.add.at(total, (row, path), letters)
                winner, all_letters = total.argmax(axis=1), total.sum(axis=1)
                best.append(np.where(all_letters > 0, winner, len(names) - 1))
                share.append(total.max(axis=1) / np.maximum(all_letters, 1))
                new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
                end = np.append(new[1:], len(path))[:len(new)]
                heard = letters[new] > 0
                new, end = new[heard], end[heard]
                starts.append(new - at[row[new]])
                ends.append(end - at[row[new]])
                langs.append(path[new])
                sizes.append(np.bincount(row[new], minlength=len(bounds) - 1))
            flat = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[flat(best, np.int64)], pa.string()), pa.array(flat(share, float)), concat_lists(starts, sizes, pa.int32()),
                 concat_lists(ends, sizes, pa.int32()), concat_lists([names[flat(langs, np.int64)]], sizes, pa.string())],
                ["doc_id", "lang", "score", "span_start", "span_end", "span_lang"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, lang string, score double, "
                                  "span_start array<int>, span_end array<int>, span_lang array<string>")


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bins around each letter byte, the letter bytes, and the starts and ends of the words."""
    data = ASCII_LOWER[data]
    letter = _LETTER[data]
    starts, ends = runs(letter, bounds)
    wide = np.full(len(data) + 2, 32, np.uint32)
    wide[1:-1] = np.where(letter, data, 32)
    gram = wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]
    gram = gram[letter] * np.uint32(2654435761) >> np.uint32(32 - BINS_BITS)
    return gram.astype(np.int64), data[letter], starts, ends


def _words(data: np.ndarray, bounds: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word its score in each language and its letters, and the first word of each row."""
    gram, letters, starts, ends = _trigrams(data, bounds)
    at = np.searchsorted(starts, bounds)
    size = ends - starts
    if not len(size) or not model.languages:
        return np.zeros((len(size), max(len(model.languages), 1)), np.float32), size * bool(model.languages), at
    first = np.cumsum(size) - size
    score = np.add.reduceat(model.log_share[gram], first, axis=0)
    score[~model.allowed[np.maximum.reduceat(_SCRIPT[letters], first)]] -= OTHER_SCRIPT
    return score, size, at


def _paths(score: np.ndarray, at: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path of its row, where each switch costs ``penalty``."""
    full = np.flatnonzero(np.diff(at))
    if not len(full):
        return np.empty(0, np.int64)
    main = np.add.reduceat(score, at[full], axis=0, dtype=np.float64).argmax(axis=1)
    path = np.repeat(main, np.diff(at)[full])
    # Where no stretch of words gains half a penalty in another language, staying in the main one is best.
    gain = score - score[np.arange(len(score)), path][:, None]
    row = np.repeat(np.arange(len(full)), np.diff(at)[full])
    fall = 1.0 + 2 * np.abs(gain).sum()
    switches = np.zeros(len(full), bool)
    for k in range(score.shape[1]):
        total = np.cumsum(gain[:, k], dtype=np.float64) - fall * row
        before = np.minimum.accumulate(total - gain[:, k])
        switches |= np.maximum.reduceat(total - before, at[full]) > penalty / 2
    for r in np.flatnonzero(switches):
        own = slice(at[full[r]], at[full[r] + 1])
        path[own] = _viterbi(score[own].tolist(), penalty)
    return path


def _viterbi(score: list[list[float]], penalty: float) -> list[int]:
    best, came = score[0], []
    for now in score[1:]:
        top = max(best)
        source, jump = best.index(top), top - penalty
        came.append([k if x >= jump else source for k, x in enumerate(best)])
        best = [s + (x if x >= jump else jump) for s, x in zip(now, best)]
    path = [best.index(max(best))]
    for step in reversed(came):
        path.append(step[path[-1]])
    return path[::-1]


def _has_ascii_letter(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    small = np.concatenate([[0], np.cumsum((data | 32) - 97 < 26)])
    return small[bounds[1:]] > small[bounds[:-1]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigrams and letters of each script by language, over one partition."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch.column(0).unique().to_pylist():
            total = counts.setdefault(lang, np.zeros((1 << BINS_BITS) + 10, np.int64))
            for _, data, bounds in text_blocks(batch.column(1).filter(pa.array([x == lang for x in batch.column(0).to_pylist()]))):
                gram, letters, _, _ = _trigrams(data, bounds)
                total[:1 << BINS_BITS] += np.bincount(gram, minlength=1 << BINS_BITS)
                total[1 << BINS_BITS:] += np.bincount(_SCRIPT[letters[(letters < 128) | (letters >= 192)]], minlength=10)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen])], ["lang", "bin", "n"])
