"""Rules about time: what was known when, what a restatement changes, and when a prediction earns."""
from __future__ import annotations

import datetime as dt
import math

from marketspark.operators import cleaning, evaluation, restatement, vintages
from marketspark.plans import jobs
from marketspark.sources import tables


def day(month: int, of: int = 1) -> dt.date:
    return dt.date(2020, month, of)


def observations(spark, *rows):
    return spark.createDataFrame([("S", *r) for r in rows], "series_id string, obs_date date, value string, realtime_start date")


def known(spark, *rows) -> dict[dt.date, float | None]:
    series = spark.createDataFrame([("S", "CPI")], "series_id string, name string")
    bars = spark.createDataFrame([("A", day(m)) for m in range(1, 13)], "ticker string, date date")
    found = vintages.point_in_time_join(bars, vintages.known_values(observations(spark, *rows), series)).collect()
    assert len(found) == 12
    return {r.date.month: r.CPI_known for r in found}


def test_bars_see_only_what_was_published_by_their_date(spark):
    rows = [(day(1), "1", day(2, 10)), (day(1), "1", day(2, 10)), (day(2), " 2 ", day(3, 10)), (day(1), "1.5", day(4, 10))]
    assert known(spark, *rows) == {1: None, 2: None, 3: 1, **dict.fromkeys(range(4, 13), 2)}
    later = [*rows, (day(2), "9", day(8, 1)), (day(3), "7", day(8, 2))]
    assert known(spark, *later) == {1: None, 2: None, 3: 1, **dict.fromkeys(range(4, 8), 2), 8: 9, **dict.fromkeys(range(9, 13), 7)}


def test_a_withdrawn_figure_uncovers_the_one_before(spark):
    rows = [(day(1), "1", day(1, 20)), (day(2), "2", day(2, 20)), (day(2), ".", day(5, 1)), (day(2), "3", day(9, 1)), (day(1), "NaN", day(11, 1))]
    assert known(spark, *rows) == {1: None, 2: 1, 3: 2, 4: 2, **dict.fromkeys(range(5, 9), 1), **dict.fromkeys(range(9, 13), 3)}


def test_revisions_count_unreadable_vintages(spark):
    rows = [(day(1), "5", day(2)), (day(1), " 7", day(3)), (day(1), "7", day(4)), (day(2), "1", day(3)), (day(2), ".", day(4)), (day(3), "1e999", day(5))]
    found = {r.obs_date.month: (r.vintages, r.first_published.month, r.last_published.month, r.current_value, r.revision)
             for r in vintages.revision_audit(observations(spark, *rows)).collect()}
    assert found == {1: (3, 2, 4, 7, 0), 2: (2, 3, 4, None, None), 3: (1, 5, 5, None, None)}


def test_restated_store_equals_clean_bars_and_settles(spark, small_dir, scratch_dir, monkeypatch):
    def stored():
        return restatement.stored_bars(spark, scratch_dir)

    changes = jobs.bar_restatement_job(spark, small_dir, scratch_dir)
    clean = cleaning.clean_bars(tables.price_bars(spark, small_dir))
    assert changes.where("first_change is not null").count() > 0
    assert stored().exceptAll(clean).count() == clean.exceptAll(stored()).count() == 0
    again = jobs.bar_restatement_job(spark, small_dir, scratch_dir)
    assert again.where("first_change is not null or added + revised + removed > 0").count() == 0
    assert spark.read.parquet(f"{scratch_dir}/bars/version=2").count() == 0

    gone = clean.agg({"ticker": "max"}).first()[0]
    left = tables.price_bars(spark, small_dir)
    left = left.where(cleaning.normalize_ticker(left["ticker"]) != gone)
    monkeypatch.setattr(tables, "price_bars", lambda *_: left)
    removed = jobs.bar_restatement_job(spark, small_dir, scratch_dir).where("removed > 0").collect()
    assert [(r.ticker, r.added + r.revised + r.unchanged) for r in removed] == [(gone, 0)]
    assert stored().where(f"ticker = '{gone}'").count() == 0 and stored().count() == clean.where(clean["ticker"] != gone).count()


def predictions(spark, values):
    rows = [("m", "A", day(1, 1) + dt.timedelta(i), 0, float(a), float(p), 1, dt.datetime(2021, 1, 1)) for i, (a, p) in enumerate(values)]
    return spark.createDataFrame(rows, "model string, ticker string, date date, fold int, actual double, predicted double, run_id long, written_at timestamp")


def test_predictions_earn_later_rows_only(spark):
    def result(values):
        return evaluation.signal_backtest_costs(evaluation.current_predictions(predictions(spark, values)), cost=0.5).first()

    values = [(1, 2), (3, -1), (4, 0), (5, 9)]  # positions 0, 1, -1, 0: net 0, 2.5, -5, -0.5
    found = result(values)
    assert (found.turnover, found.n_preds, found.max_dd) == (4, 4, -5.5)
    assert result([*values[:3], (5, -9)]) == found
    assert result([*values[:2], (math.nan, 1), (1, math.nan), *values[2:]]) == found


def test_missing_predictions_are_left_out_of_every_metric(spark):
    values = [(0.01 * (i % 7 - 3), 0.01 * (i % 5 - 2)) for i in range(40)]
    whole = evaluation.current_predictions(predictions(spark, values))
    holes = evaluation.current_predictions(predictions(spark, [*values, (0.5, math.nan), (math.nan, 0.5)]))
    for metric in (evaluation.sharpe, evaluation.hit_rate, evaluation.information_coefficient, evaluation.max_drawdown):
        assert metric(whole).first() == metric(holes).first()
    assert evaluation.model_comparison(holes).first().ic == evaluation.model_comparison(whole).first().ic
