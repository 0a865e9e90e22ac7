"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text's features are the character n-grams that occur in it once, at least twice and at
least four times: a stem that any text may hold by chance can still mark one that repeats it.
Each feature is scaled by the log ratio of its smoothed counts in toxic and other texts, and a
logistic regression with an L2 penalty is fitted on every scaled feature whose shares in the two
classes differ by ``min_gap`` standard errors or more.

The model learns from at most about ``max_rows`` labelled rows, picked by a hash of their
id, so that fitting costs the same for any corpus; scoring reads every whole text.

Defined results: null and empty texts have no features and get the score of the
intercept; without labelled rows of both classes every score is the share of toxic
rows, as it is about where no feature differs enough; repeated labels of an id count once, toxic if any of them says so.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.textblocks import ASCII_LOWER, text_blocks

ORDERS = (4, 6)
#: An n-gram gives one feature for each number of occurrences that a text reaches.
OCCURRENCES = (1, 2, 4)
BINS_BITS = 20
BINS = len(OCCURRENCES) << BINS_BITS
MAX_ROWS = 10_000
MIN_GAP = 4.0
PENALTY = 1.0


@dataclass
class Model:
    """Weights of the hashed features that count; every other feature weighs nothing."""

    bins: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, column: pa.Array) -> np.ndarray:
        known = np.zeros(BINS, np.float32)
        known[self.bins] = self.weights
        wanted = _grams_of(self.bins)
        out = np.full(len(column), self.intercept)
        for first, data, bounds in text_blocks(column):
            row, feature = _present(data, bounds, wanted)
            out[first:first + len(bounds) - 1] += np.bincount(row, known[feature], len(bounds) - 1)
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
        max_rows: int = MAX_ROWS, min_gap: float = MIN_GAP, penalty: float = PENALTY) -> Model:
    """Fit on the documents that ``labels`` (doc_id, label 0 or 1) marks."""
    marks = labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("label"))
    n = marks.count()
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, max_rows / max(n, 1)))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(marks.where(part)), "id")
    rows = rows.select("label", "text").checkpoint()

    classes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, other = classes.get(1, 0), classes.get(0, 0)
    if not toxic or not other:
        share = min(max(toxic / max(toxic + other, 1), 1e-9), 1 - 1e-9)
        return Model(np.empty(0, np.int64), np.empty(0, np.float32), float(np.log(share / (1 - share))))

    counts = rows.mapInArrow(_count, "bin int, toxic long, other long").groupBy("bin").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    p, q = (F.col("toxic") + 0.5) / (toxic + 1), (F.col("other") + 0.5) / (other + 1)
    shared = (F.col("toxic") + F.col("other") + 1) / (toxic + other + 2)
    variance = shared * (1 - shared) * (1 / toxic + 1 / other)
    telling = counts.where(F.abs(p - q) >= min_gap * F.sqrt(variance)).select("bin", F.log(p / q).alias("ratio")).toPandas().sort_values("bin")
    bins, ratio = telling["bin"].to_numpy(np.int64), telling["ratio"].to_numpy("float64")

    sample = rows.mapInArrow(_select(bins), "label int, features array<int>").toArrow()
    features = sample.column("features").combine_chunks()
    row = np.repeat(np.arange(len(sample)), np.asarray(features.value_lengths().fill_null(0)))
    weights, intercept = _logistic(row, np.asarray(features.flatten()), ratio, sample.column("label").to_numpy(), penalty)
    return Model(bins, (weights * ratio).astype(np.float32), intercept)


def score(docs: DataFrame, model: Model, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and the toxicity score, from 0 to 1, of each whole text."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], ["doc_id", "score"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: Model, *, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with their columns as they are."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(at)) < threshold))

    return docs.mapInArrow(run, docs.schema)


def _grams_of(bins: np.ndarray) -> np.ndarray:
    """Which hashed n-grams the features in ``bins`` count."""
    wanted = np.zeros(1 << BINS_BITS, bool)
    wanted[bins & (1 << BINS_BITS) - 1] = True
    return wanted


def _present(data: np.ndarray, bounds: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of the features that each text has; only those of ``wanted`` n-grams if given."""
    data = ASCII_LOWER[data].astype(np.uint64)
    found = [np.empty(0, np.int64)]
    for order in ORDERS:
        size = len(data) - order + 1
        if size <= 0:
            continue
        gram = data[:size].copy()
        for k in range(1, order):
            gram <<= np.uint64(8)
            gram |= data[k:size + k]
        gram += np.uint64(order << 56)
        gram *= np.uint64(0x9E3779B97F4A7C15)
        gram >>= np.uint64(64 - BINS_BITS)
        gram = gram.astype(np.int64)
        place = np.arange(size) if wanted is None else np.flatnonzero(wanted[gram])
        row = np.searchsorted(bounds, place, "right") - 1
        inside = place + order <= bounds[row + 1]
        found.append(row[inside] << BINS_BITS | gram[place[inside]])
    both, times = np.unique(np.concatenate(found), return_counts=True)
    reached = [both[times >= least] for least in OCCURRENCES]
    feature = [k << BINS_BITS | grams & (1 << BINS_BITS) - 1 for k, grams in enumerate(reached)]
    return np.concatenate(reached) >> BINS_BITS, np.concatenate(feature)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other texts that have each feature, over one partition."""
    counts = np.zeros((2, BINS), np.int32)
    for batch in batches:
        label = batch.column(0).to_numpy()
        for first, data, bounds in text_blocks(batch.column(1)):
            row, feature = _present(data, bounds)
            np.add.at(counts, (label[first + row], feature), 1)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[1, seen], pa.int64()), pa.array(counts[0, seen], pa.int64())], ["bin", "toxic", "other"])


def _select(bins: np.ndarray):
    """The places in ``bins`` of the features that each text has."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(BINS, -1, np.int32)
        place[bins] = np.arange(len(bins))
        wanted = _grams_of(bins)
        for batch in batches:
            features = []
            for _, data, bounds in text_blocks(batch.column(1)):
                row, feature = _present(data, bounds, wanted)
                own = place[feature]
                row, own = row[own >= 0], own[own >= 0]
                order = np.argsort(row, kind="stable")
                features += np.split(own[order], np.searchsorted(row[order], np.arange(1, len(bounds) - 1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.list_(pa.int32()))], ["label", "features"])

    return select


def _logistic(row: np.ndarray, feature: np.ndarray, ratio: np.ndarray, y: np.ndarray, penalty: float,
              max_steps: int = 1000, memory: int = 10) -> tuple[np.ndarray, float]:
    """Weights and intercept of the lowest penalised logistic loss, by limited-memory quasi-Newton steps.

    Text row[i] has feature[i], with the value ``ratio`` of that feature; the intercept goes free of penalty.
    """
    def look(w: np.ndarray) -> tuple[float, np.ndarray]:
        z = np.bincount(row, (w[:-1] * ratio)[feature], len(y)) + w[-1]
        slope = 1 / (1 + np.exp(-np.clip(z, -500, 500))) - y
        loss = np.sum(np.logaddexp(0, z) - y * z) + penalty / 2 * (w[:-1] @ w[:-1])
        return loss, np.append(np.bincount(feature, slope[row], len(ratio)) * ratio + penalty * w[:-1], slope.sum())

    w = np.zeros(len(ratio) + 1)
    loss, gradient = look(w)
    past: list[tuple[np.ndarray, np.ndarray, float]] = []
    for _ in range(max_steps):
        move, shares = -gradient, []
        for step, turn, along in reversed(past):
            shares.append(step @ move / along)
            move = move - shares[-1] * turn
        move = move * (past[-1][2] / (past[-1][1] @ past[-1][1]) if past else 1 / max(np.abs(gradient).max(), 1))
        for (step, turn, along), share in zip(past, reversed(shares)):
            move = move + (share - turn @ move / along) * step
        new_loss, new_gradient = look(w + move)
        while new_loss > loss + 1e-4 * (move @ gradient) and np.abs(move).max() > 1e-12:
            move = move / 2
            new_loss, new_gradient = look(w + move)
        if not new_loss < loss:
            break
        turn, gain = new_gradient - gradient, loss - new_loss
        if move @ turn > 1e-12:
            past = [*past[-(memory - 1):], (move, turn, move @ turn)]
        w, loss, gradient = w + move, new_loss, new_gradient
        if gain < 1e-9 * (1 + loss):
            break
    return w[:-1], float(w[-1])
