"""Rules of jobs and operators that a comparison with SQL on one input does not show."""
from __future__ import annotations

import datetime as dt

import numpy as np

from marketspark.functions import forecasting as fits
from marketspark.operators import cleaning, evaluation
from marketspark.plans import jobs, panel, timeseries
from marketspark.sources import tables
from marketspark.streaming import bars


def test_later_revisions_never_change_stored_bars(spark, small_dir, scratch_dir, monkeypatch):
    first = {(r.ticker, r.date): r for r in jobs.incremental_bar_ingest(spark, small_dir, scratch_dir + "/store").collect()}
    landed = tables.price_bars(spark, small_dir)
    revised = landed.withColumns({"close": landed["close"] * 2, "received_at": landed["received_at"] + dt.timedelta(days=900)})
    monkeypatch.setattr(tables, "price_bars", lambda *_: revised)
    again = jobs.incremental_bar_ingest(spark, small_dir, scratch_dir + "/store").collect()
    assert {(r.ticker, r.date): r for r in again} == first and len(again) == len(first)


def test_head_to_head_with_any_models(spark):
    def winner(*rows):
        return {r.winner for r in evaluation.model_head_to_head(spark.createDataFrame(rows, "model string, sharpe double")).collect()}
    assert winner(("tuned", 1.0)) == {"tuned"}
    assert winner(("tuned", 1.0), ("baseline", 1.0)) == {"baseline"}
    assert winner(("tuned", 1.0), ("baseline", 0.5), ("other", 2.0)) == {"other"}


def test_stream_without_alerts(spark, small_dir, scratch_dir):
    tables.price_bars(spark, small_dir).limit(5).write.parquet(scratch_dir + "/in")
    bars.run_bar_stream(spark, scratch_dir + "/in", scratch_dir, alerts=True)
    assert bars.current_alerts(spark, scratch_dir + "/bar_log", scratch_dir + "/alerts").count() == 0


def test_listed_returns_equal_the_whole_panel(spark, small_dir):
    whole, listed = panel.returns(spark, small_dir), panel.listed_returns(spark, small_dir, "basket")
    names = listed.select("ticker").distinct()
    columns = ["ticker", "date", "close", "log_return"]
    assert listed.select(columns).exceptAll(whole.select(columns)).count() == 0
    assert whole.join(names, "ticker", "left_semi").count() == listed.count()


def test_smoothing_equals_a_fit_at_every_place():
    rng = np.random.default_rng(3)
    for n, span, beyond in [(2, 7, 1), (7, 7, 1), (30, 7, 0), (30, 13, 2), (9, 30, 1), (40, 8, 0)]:
        y, w = rng.normal(size=n), rng.random(n) * (rng.random(n) < 0.8)
        found = fits.smooth(y, w, span, beyond)
        assert len(found) == n + 2 * beyond
        for at, value in zip(range(-beyond, n + beyond), found):
            distance = np.abs(np.arange(n) - at)
            reach = np.sort(distance)[min(span, n) - 1] + max(span - n, 0) / 2
            weight = w * np.clip(1 - (distance / reach) ** 3, 0, None) ** 3
            if np.count_nonzero(weight) > 1:
                slope, level = np.polyfit(np.arange(n) - at, y, 1, w=np.sqrt(weight))
                np.testing.assert_allclose(value, level, atol=1e-8)


def test_decomposition_laws():
    rng = np.random.default_rng(4)
    for n, period in [(24, 12), (25, 12), (61, 12), (600, 252)]:
        y = 20 + np.cumsum(rng.normal(size=n)) + 3 * np.sin(2 * np.pi * np.arange(n) / period)
        parts, scaled, moved = fits.stl(y, period), fits.stl(4 * y, period), fits.stl(y + 30, period)
        np.testing.assert_allclose(parts["trend"] + parts["seasonal"] + parts["resid"], y, rtol=1e-12)
        for name, part in parts.items():
            np.testing.assert_allclose(scaled[name], 4 * part, atol=1e-8)
            np.testing.assert_allclose(moved[name], part + (30 if name == "trend" else 0), atol=1e-8)


def test_daily_trends_replace_monthly_ones(spark, small_dir, scratch_dir):
    found = timeseries.daily_decomposition_job(spark, small_dir, scratch_dir)
    landed = panel.macro_long(spark, small_dir).where("indicator = 'VIX' and value is not null")
    assert {r.indicator for r in found.select("indicator").distinct().collect()} == {"VIX"}
    assert found.select("date", "original").exceptAll(landed.select("date", "value")).count() == 0 and found.count() == landed.count()
    trends = spark.read.parquet(f"{scratch_dir}/trends").where("trend is not null")
    assert trends.where("indicator = 'VIX'").count() == found.count() and trends.where("indicator = 'CPI'").count() > 24
    assert spark.read.parquet(f"{scratch_dir}/too_short").count() == 0


def test_landed_bars_have_no_nan(spark):
    nan = float("nan")
    when = dt.datetime(2024, 1, 2, 5)
    raw = spark.createDataFrame([("ABC", when, "UTC", 1.0, 1.0, nan, 2.0, 5, nan, nan, 1, when, "f")],
                                "ticker string, ts timestamp, tz string, open double, high double, low double, close double, volume long, "
                                "dividend double, split_ratio double, delivery_id long, received_at timestamp, source_file string")
    row = cleaning.tag_rejections(raw, min_rows=1).first()
    assert row.reason is None and (row.low, row.dividend, row.split_ratio) == (None, None, None)
