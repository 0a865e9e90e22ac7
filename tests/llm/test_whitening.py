"""Whitening against a dense eigendecomposition and exact integer sums."""
from __future__ import annotations

import math

import numpy as np
import pytest

from marketspark.llm import queries, whitening


def points_of(spark, rows):
    points = spark.createDataFrame([(i, None if r is None else [None if x is None else float(x) for x in r]) for i, r in enumerate(rows)],
                                   "vec_id long, embedding array<double>")
    return points.select("vec_id", whitening.fixed_point("embedding").alias("point"))


def test_eigenvectors_of_full_and_low_rank():
    rng = np.random.default_rng(1)
    for d, rank in [(1, 1), (2, 2), (7, 7), (20, 5), (40, 40)]:
        base = rng.normal(size=(d, rank)) * 10.0 ** rng.uniform(-1, 2, rank)
        matrix = base @ base.T
        values, vectors = whitening.eigen(matrix)
        assert len(values) == rank and np.all(np.diff(values) <= 0)
        np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9, atol=1e-13 * values[0])
        np.testing.assert_allclose(vectors @ vectors.T, np.eye(rank), atol=1e-9)
        np.testing.assert_allclose(matrix @ vectors.T, vectors.T * values, atol=1e-9 * values[0])
    assert len(whitening.eigen(np.zeros((3, 3)))[0]) == 0
    assert len(whitening.eigen(np.eye(4))[0]) == 4


def test_query_against_exact_arithmetic(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    kept = {r.vec_id: [math.floor(1024 * float(c)) + 100_000 for c in r.embedding] for r in table
            if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)}
    n, sums = len(kept), [sum(column) for column in zip(*kept.values())]
    rows = np.array(list(kept.values()), float)
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    found = queries.whitened_embeddings(spark, odd_dir).collect()
    assert len(found) == 8 * n and {r.component for r in found} == set(range(1, 9)) and {r.n for r in found} == {n}
    assert 0 <= found[0].identity_error < 1e-9
    white = np.zeros((n, 8))
    place = {vec_id: i for i, vec_id in enumerate(kept)}
    for r in found:
        assert r.deviation == sum((n * x - s) ** 2 for x, s in zip(kept[r.vec_id], sums))
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        white[place[r.vec_id], r.component - 1] = r.whitened
    expected = (rows - rows.mean(0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    np.testing.assert_allclose(white, expected * np.sign((white * expected).sum(0)), atol=1e-7)


def test_unusable_rows_repeats_and_low_rank(spark):
    rows = [[1, 2, 3], [1, 2, 3], [2, 4, 3], None, [], [1, None, 3], [1, math.nan, 3], [1, math.inf, 3], [5, 1, 3]]
    points = points_of(spark, rows)
    model = whitening.fit(points, "point")
    assert model.n == 4 and len(model.eigenvalues) == 2 and model.explained.sum() == pytest.approx(1)
    found = whitening.whiten(points, model, "point").orderBy("vec_id").collect()
    assert [r.vec_id for r in found] == [0, 1, 2, 8] and found[0].whitened == found[1].whitened and len(found[0].whitened) == 2


def test_no_spread_no_rows_and_no_equal_length(spark):
    for rows in ([[1, 2]] * 3, [[1, 2]], [None], []):
        points = points_of(spark, rows)
        model = whitening.fit(points, "point")
        assert len(model.eigenvalues) == 0 and whitening.identity_error(points, model, "point") == 0
        assert all(r.whitened == [] and r.deviation == 0 for r in whitening.whiten(points, model, "point").collect())
    with pytest.raises(Exception, match="differ in length"):
        whitening.fit(points_of(spark, [[1, 2], [1, 2, 3]]), "point")


def test_deviation_beyond_64_bits_is_null(spark):
    points = points_of(spark, [[0.0], [1e7]])
    model = whitening.fit(points, "point")
    assert [r.deviation for r in whitening.whiten(points, model, "point").collect()] == [None, None]
