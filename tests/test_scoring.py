"""Stored models on new bars, and the model of all tickers together."""
from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from marketspark.operators import  validation
from marketspark.plans import models, panel


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return panel.feature_matrix(spark, small_dir).checkpoint()


def test_complete_rows_have_every_feature(spark, features):
    rows = {(r.ticker, r.date): r for r in features.collect()}
    complete = {k for k, r in rows.items() if all(r[c] is not None for c in validation.FEATURES)}
    train, recent = validation.training_set(features).collect(), validation.unlabelled_rows(features).collect()
    assert {(r.ticker, r.date) for r in train} == {k for k in complete if rows[k].fwd_5d_return is not None}
    assert {(r.ticker, r.date) for r in recent} == {k for k in complete if rows[k].fwd_5d_return is None}
    assert all(r.features == [float(rows[r.ticker, r.date][c]) for c in validation.FEATURES] for r in train[:500])


def test_models_are_shared_by_equal_training_rows(spark, features):
    train = validation.training_set(features)
    assert models.shared_store(spark, train) == models.shared_store(spark, train.orderBy("label"))
    assert models.shared_store(spark, train) != models.shared_store(spark, train.where("date > '2020-01-01'"))


def pool(spark, change_from: dt.date | None = None):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(60):
        date = dt.date(2020, 1, 1) + dt.timedelta(i)
        for ticker in "ABC" if i < 30 else "ABCD":
            x = rng.normal(size=3)
            label = float(x[0] > 0) + 0.1 * float(rng.normal())
            if change_from and date >= change_from:
                x, label = -3 * x, 9.0
            rows.append((ticker, date, x.tolist(), label))
    return spark.createDataFrame(rows, "ticker string, date date, features array<double>, label double")
