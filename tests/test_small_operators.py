"""Exponential averages, training rows, null counts and summaries on small tables with known results."""
from __future__ import annotations

import datetime as dt

import pytest

from marketspark.operators import describe, econometrics, indicators, validation


def days(n: int) -> list[dt.date]:
    return [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(n)]


def average(values: list[float], span: int) -> list[float]:
    out = values[:1]
    for x in values[1:]:
        out.append(out[-1] + 2 / (span + 1) * (x - out[-1]))
    return out


@pytest.fixture(scope="module")
def bars(spark):
    closes = {"A": [10.0, 11.0, 13.0, 12.0], "B": [5.0], "C": [1.0, 9.0, 2.0, 8.0, 3.0]}
    rows = [(t, d, c) for t, values in closes.items() for d, c in zip(days(9), values)]
    return spark.createDataFrame(rows[::-1], "ticker string, date date, close double")


def test_ema_weighs_newer_closes_more(bars):
    found = [r.ema for r in indicators.ema(bars, span=3).where("ticker = 'A'").orderBy("date").collect()]
    assert found == pytest.approx([10, 10.5, 11.75, 11.875])
    assert indicators.ema(bars).count() == bars.count() and indicators.ema(bars.limit(0)).count() == 0


def test_macd_is_the_gap_of_two_averages(bars):
    for ticker in ("A", "B", "C"):
        rows = indicators.with_macd(bars, 2, 4, 3).where(f"ticker = '{ticker}'").orderBy("date").collect()
        closes = [r.close for r in rows]
        line = [a - b for a, b in zip(average(closes, 2), average(closes, 4))]
        assert [r.macd for r in rows] == pytest.approx(line) and [r.macd_signal for r in rows] == pytest.approx(average(line, 3))
        assert all(r.macd_hist == r.macd - r.macd_signal for r in rows)


def test_training_rows_are_complete_and_ordered(spark):
    rows = [("A", d, *rest) for d, rest in zip(days(4), [(1, 2.0, 0.1), (None, 2.0, 0.1), (3, 4.0, None), (5, 6.0, -0.2)])]
    features = spark.createDataFrame(rows, "ticker string, date date, x int, y double, later double")
    found = validation.training_set(features, ["y", "x"], "later").orderBy("date").collect()
    assert [(r.date.day, r.features, r.label) for r in found] == [(1, [2.0, 1.0], 0.1), (4, [6.0, 5.0], -0.2)]
    assert [r.date.day for r in validation.unlabelled_rows(features, ["y", "x"], "later").collect()] == [3]


def test_null_profile_counts_every_column(spark):
    table = spark.createDataFrame([("A", None, 1.0, None), ("A", None, None, None), ("B", None, 2.0, 3.0), ("B", None, 2.0, 3.0)],
                                  "ticker string, date date, x double, y double")
    found = {r.column: (r.nulls, r.null_rate, r.macro_mean_rate) for r in describe.null_profile(table, macro_cols=("x", "y")).collect()}
    assert found == {"x": (1, 0.25, 0.375), "y": (2, 0.5, 0.375)}


def test_verdicts_follow_both_tests(spark):
    cases = {"stationary": (0.049, 0.05), "non-stationary": (0.05, 0.049), "difference-stationary": (0.01, 0.01)}
    tests = spark.createDataFrame([(name, 0.0, a, 0.0, k) for name, (a, k) in cases.items()], "name string, adf_stat double, adf_p double, kpss_stat double, kpss_p double")
    assert all(r.verdict == r.name for r in econometrics.stationarity_verdict(tests).collect())
