"""Whitening of embeddings: uncorrelated components of variance one.

Vectors are arrays of integers (see :func:`fixed_point`), so counts, sums and squared
distances are exact and the same in any order. Tasks add up the scatter of their rows
around the mean, one matrix each; only these sums, whose size depends on the length of the
vectors and not on their number, reach Spark's driver. There a pivoted Cholesky
factorisation leaves a triangular factor as wide as the rank, and one-sided Jacobi
rotations make its columns orthogonal: their squared norms are the eigenvalues, and the
columns at length one are the components.

Defined results: rows whose vector is null, empty or holds null or non-finite entries go;
repeated rows and ties count like others; directions in which all vectors agree give no
component, so equal vectors, or no vectors at all, give rows without components. Vectors
of different lengths are an error. Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
#: A rotation is skipped when two columns are this close to orthogonal.
ORTHOGONAL = 1e-14
#: Pivots below this share of the largest variance, times the dimensions, count as zero.
RANK = 1e-13


def fixed_point(vector: str, scale: int = 1024, shift: int = 100_000) -> Column:
    """Entries as integers: steps of 1/``scale``, moved by ``shift``; null unless every entry is a finite number."""
    entries = F.transform(F.col(vector), lambda c: c.cast("double"))
    usable = (F.size(entries) > 0) & F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c * scale) + shift))


@dataclass
class Whitening:
    """Row count, sums per dimension, eigenvalues in falling order and, as rows, their components."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    #: Sum of all eigenvalues, also of those left out.
    variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.eigenvalues / self.variance

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean; the multiples of 1/n are exact before the division."""
        return (rows * self.n - self.sums) / self.n

    def project(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components.T / np.sqrt(self.eigenvalues)


def fit(points: DataFrame, vector: str, components: int = 8) -> Whitening:
    """The leading ``components`` of all vectors; fewer if they span fewer dimensions."""
    totals = _summed(points, vector, lambda x: np.vstack([np.full(x.shape[1], len(x)), x.sum(0)]), "bigint")
    if not totals.size:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    counts, sums = totals.reshape(2, -1)
    if counts.min() != counts.max():
        raise ValueError("vectors differ in length")
    model = Whitening(int(counts[0]), sums, np.zeros(0), np.zeros((0, 0)), 0.0)

    def scatter(rows: np.ndarray) -> np.ndarray:
        centred = model.centred(rows)
        return centred.T @ centred

    d = len(sums)
    covariance = _summed(points, vector, scatter, "double").reshape(d, d) / model.n
    values, vectors = eigen(covariance)
    return Whitening(model.n, sums, values[:components], vectors[:components], float(np.trace(covariance)))


def whiten(points: DataFrame, model: Whitening, vector: str) -> DataFrame:
    """``points`` with ``whitened``, one number per component, and ``deviation``.

    ``deviation`` is the sum over dimensions of (n x - S)^2 for n rows with sums S, so the squared
    distance from the mean times n^2; it is exact, and null where it exceeds 64 bits.
    """
    @F.arrow_udf("struct<whitened:array<double>, deviation:bigint>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = _matrix(batch)
            offsets = rows * model.n - model.sums
            fits = (offsets.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-12)
            deviation = pa.array((offsets * offsets).sum(1), pa.int64(), mask=~fits)
            flat = model.project(rows)
            bounds = np.arange(len(rows) + 1, dtype=np.int32) * flat.shape[1]
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, flat.ravel()), deviation], ["whitened", "deviation"])

    usable = points.where(F.col(vector).isNotNull())
    return usable.withColumn("_white", project(F.col(vector))).withColumns(
        {"whitened": F.col("_white.whitened"), "deviation": F.col("_white.deviation")}).drop("_white")


def identity_error(points: DataFrame, model: Whitening, vector: str) -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity, measured on the rows."""
    k = len(model.eigenvalues)
    if not k:
        return 0.0
    mean = _summed(points, vector, lambda x: model.project(x).sum(0), "double") / model.n

    def scatter(rows: np.ndarray) -> np.ndarray:
        centred = model.project(rows) - mean
        return centred.T @ centred

    return float(np.abs(_summed(points, vector, scatter, "double").reshape(k, k) / model.n - np.eye(k)).max())


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues in falling order and unit eigenvectors, as rows, of a symmetric positive semidefinite matrix."""
    factor = pivoted_cholesky(matrix)
    rotated = orthogonal_columns(factor)
    values = (rotated ** 2).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order], (rotated[:, order] / np.sqrt(values[order])).T


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L L' = ``matrix``, taking the largest remaining variance next; its columns are as many as the rank.

    Sorted by pivots its rows form a lower triangle; they stay in the order of the matrix here.
    """
    d = len(matrix)
    factor, left = np.zeros((d, d)), np.diag(matrix).astype(float).copy()
    smallest = RANK * d * left.max(initial=0.0)
    for k in range(d):
        pivot = int(np.argmax(left))
        if left[pivot] <= smallest:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[left == 0] = 0
        factor[:, k] = column
        left = np.maximum(left - column ** 2, 0)
        left[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal (one-sided Jacobi)."""
    columns = factor.T.copy()
    rotated = True
    while rotated:
        rotated = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= ORTHOGONAL * np.sqrt(len(a) * aa * bb):
                    continue
                rotated = True
                slope = (bb - aa) / (2 * ab)
                tangent = np.copysign(1.0, slope) / (abs(slope) + np.hypot(1.0, slope))
                cosine = 1 / np.hypot(1.0, tangent)
                columns[i], columns[j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
    return columns.T


def _summed(points: DataFrame, vector: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``part`` of each block of rows, added up over all rows; empty without rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = _matrix(batch.column(0).slice(start, BLOCK_ROWS))
                total[rows.shape[1]] = total.get(rows.shape[1], 0) + part(rows)
        for sums in total.values():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "part"])

    parts = points.where(F.col(vector).isNotNull()).select(vector).mapInArrow(run, f"place bigint, part {kind}")
    found = parts.groupBy("place").agg(F.sum("part").alias("part")).orderBy("place").toPandas()
    return found["part"].to_numpy()


def _matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows of one matrix."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if len(flat) % max(len(vectors), 1) or len(set(vectors.value_lengths().to_pylist())) > 1:
        raise ValueError("vectors differ in length")
    return flat.reshape(len(vectors), -1)
