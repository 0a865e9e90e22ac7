"""Spark-level checks: brute-force comparisons, laws of the fitted outputs, invariants."""
from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from marketspark.operators import anomaly, cleaning, econometrics, validation
from marketspark.plans import jobs, models, panel, queries, streams, timeseries
from marketspark.sources import tables


def test_clean_bars_ignore_row_order_and_partitioning(spark, small_dir):
    raw = tables.price_bars(spark, small_dir)
    a = cleaning.clean_bars(raw).toPandas().sort_values(["ticker", "date"]).reset_index(drop=True)
    shuffled = raw.repartition(7, "delivery_id").orderBy(F.rand(3))
    b = cleaning.clean_bars(shuffled).toPandas().sort_values(["ticker", "date"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_expanding_folds_follow_the_split_rule(spark, small_dir):
    folds = models.expanding_folds(spark, small_dir).toPandas()
    for (ticker, fold), g in folds.groupby(["ticker", "fold"]):
        test = g[g["role"] == "test"]
        train = g[g["role"] == "train"]
        assert train["date"].max() < test["date"].min()
    sizes = folds[folds["role"] == "test"].groupby(["ticker", "fold"]).size()
    assert sizes.groupby(level=0).nunique().max() == 1


def test_linear_walk_forward_matches_numpy(spark, small_dir):
    scaled = validation.scale_folds(models.folded(spark, small_dir))
    preds = validation.walk_forward_predict(scaled).toPandas()
    rows = scaled.toPandas()
    ticker = sorted(rows["ticker"].unique())[0]
    g = rows[(rows["ticker"] == ticker) & (rows["fold"] == 2)].sort_values("date")
    tr_, te = g[g["role"] == "train"], g[g["role"] == "test"]
    A = np.column_stack([np.ones(len(tr_)), np.vstack(tr_["scaled"])])
    beta = np.linalg.lstsq(A, tr_["label"].to_numpy(), rcond=None)[0]
    want = np.column_stack([np.ones(len(te)), np.vstack(te["scaled"])]) @ beta
    got = preds[(preds["ticker"] == ticker) & (preds["fold"] == 2)].sort_values("date")
    assert np.allclose(got["predicted"].to_numpy(), want)
    assert np.allclose(got["actual"].to_numpy(), te["label"].to_numpy())


def test_walk_forward_equals_its_steps(spark, small_dir):
    keys = ["ticker", "fold", "date"]
    found = models.walk_forward_predict(spark, small_dir)
    steps = validation.walk_forward_predict(validation.scale_folds(models.folded(spark, small_dir)))
    got, want = (x.toPandas().sort_values(keys, ignore_index=True) for x in (found, steps))
    assert got[keys + ["actual"]].equals(want[keys + ["actual"]]) and len(got)
    assert np.allclose(got["predicted"], want["predicted"])


def test_folds_scaled_from_one_copy_equal_their_steps(spark, small_dir):
    keys = ["ticker", "fold", "date"]
    train = models.training_set(spark, small_dir)
    found, want = (x.select(*keys, "role", "label", "scaled").toPandas().sort_values(keys, ignore_index=True)
                   for x in (validation.scaled_folds(train), validation.scale_folds(validation.assign_folds(train))))
    assert found[[*keys, "role", "label"]].equals(want[[*keys, "role", "label"]]) and len(found)
    assert np.allclose(np.vstack(found["scaled"]), np.vstack(want["scaled"]))


def test_grouped_features_equal_the_windows(spark, odd_dir):
    clean, macro = panel.clean_bars(spark, odd_dir), panel.macro_long(spark, odd_dir)
    full = panel.build_feature_matrix(clean, macro)
    assert "_s63" not in full._jdf.queryExecution().optimizedPlan().toString()
    windows = panel.window_matrix(clean, macro)
    got, want = (x.select(windows.columns).toPandas().sort_values(["ticker", "date"], ignore_index=True) for x in (full, windows))
    assert np.allclose(got.iloc[:, 2:].astype("float64"), want.iloc[:, 2:].astype("float64"), rtol=1e-9, equal_nan=True)


def test_fold_scaling_uses_training_statistics(spark, small_dir):
    s = models.fold_scaling(spark, small_dir).toPandas()
    train = s[s["role"] == "train"]
    for _, g in train.groupby(["ticker", "fold"]):
        m = np.vstack(g["scaled"])
        assert np.allclose(m.mean(axis=0), 0, atol=1e-8)


def test_contamination_threshold_is_the_exact_quantile(spark, small_dir):
    scores = queries.isolation_scores(spark, small_dir)
    flags = anomaly.contamination_flags(scores).toPandas()
    assert ((flags["score"] >= -1) & (flags["score"] < 0)).all()
    for _, g in flags.groupby("ticker"):
        assert np.isclose(g["threshold"].iloc[0], np.quantile(g["score"], 0.02))
        assert (g["is_anomaly"] == (g["score"] < g["threshold"])).all()


def test_granger_detects_a_planted_pair(spark):
    rng = np.random.default_rng(9)
    x = rng.standard_normal(400)
    y = np.r_[0.0, 0.9 * x[:-1]] + 0.3 * rng.standard_normal(400)
    dates = pd.date_range("2020-01-01", periods=400).date
    pdf = pd.DataFrame({"ticker": "AAA", "indicator": "IND", "date": dates, "log_return": y,
                        "value": x})
    out = econometrics.granger_causality(spark.createDataFrame(pdf)).toPandas()
    assert out["significant"].all() and len(out) == 5


def test_stationarity_compare_counts_verdicts(spark, small_dir):
    out = timeseries.stationarity_compare(spark, small_dir).toPandas()
    counts = out.groupby(["series", "verdict"]).size()
    for _, row in out.iterrows():
        assert row["verdict_count"] == counts[(row["series"], row["verdict"])]


def test_stream_restart_applies_nothing_twice(spark, small_dir, scratch_dir):
    out = streams.bar_stream_ingest(spark, small_dir, out_dir=scratch_dir)
    assert out.count() == out.select("ticker", "date").distinct().count()
    again = streams.bar_stream_ingest(spark, small_dir, out_dir=scratch_dir)
    assert again.count() == out.count()


def test_prediction_store_rewrites_only_its_partitions(spark, small_dir, scratch_dir):
    jobs.prediction_store_merge(spark, small_dir, out_dir=scratch_dir)
    path = f"{scratch_dir}/predictions"
    before = jobs.read_predictions(spark, path).count()
    one = jobs.read_predictions(spark, path).where(F.col("model") == "tuned").limit(1) \
        .select("ticker").collect()[0][0]
    part = jobs.read_predictions(spark, path, "tuned", one).withColumn("predicted", F.lit(0.0))
    # materialise the rewrite before it replaces the partition it reads from
    jobs.write_predictions(spark.createDataFrame(part.toPandas(), part.schema), path)
    after = jobs.read_predictions(spark, path)
    assert after.count() == before
    assert after.where((F.col("model") == "tuned") & (F.col("ticker") == one)) \
        .agg(F.max(F.abs("predicted"))).collect()[0][0] == 0.0
    assert after.where(F.col("model") == "baseline").agg(F.max(F.abs("predicted"))).collect()[0][0] > 0


def test_technical_features_equal_the_single_feature_queries(spark, small_dir):
    full = queries.technical_features(spark, small_dir).toPandas().set_index(["ticker", "date"])
    parts = [queries.log_return, queries.momentum, queries.rsi, queries.atr, queries.bollinger,
             queries.rolling_zscore, queries.rolling_volatility, queries.volume_features,
             queries.forward_return, queries.macd]
    for q in parts:
        one = q(spark, small_dir).toPandas().set_index(["ticker", "date"])
        cols = [c for c in one.columns if c in full.columns and c != "close"]
        joined = full[cols].join(one[cols], rsuffix="_one", how="outer")
        for c in cols:
            a, b = joined[c].astype(float), joined[f"{c}_one"].astype(float)
            assert ((a - b).abs() <= 1e-9 * (1 + b.abs())).where(b.notna(), a.isna()).all(), c


def test_bar_landing_accounts_for_every_landed_row(spark, odd_dir, scratch_dir):
    clean = jobs.bar_landing_job(spark, odd_dir, out_dir=scratch_dir)
    audit = spark.read.parquet(f"{scratch_dir}/audit").collect()[0]
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    landed = tables.price_bars(spark, odd_dir).count()
    assert audit["rows_landed"] == landed
    assert audit["rows_kept"] + quarantine.count() == landed
    assert clean.count() == audit["rows_kept"]
    assert quarantine.where("reason is null").count() == 0


def test_unit_root_tests_need_no_window_to_leave_out_short_series(spark):
    rows = [(name, day, float(np.sin(day * day))) for name, n in (("long", 60), ("short", 49)) for day in range(n)]
    series = spark.createDataFrame(rows, "name string, day int, v double").withColumn("date", F.date_add(F.lit("2024-01-01"), F.col("day")))
    found = econometrics.unit_root_tests(series, ["name"], "v")
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.name, r.n) for r in found.select("name", "n").collect()] == [("long", 60)]


def test_digest_computes_features_of_listed_tickers_only(spark, small_dir, monkeypatch):
    seen, matrix = [], panel.window_matrix
    monkeypatch.setattr(panel, "window_matrix", lambda clean, macro: seen.append(clean) or matrix(clean, macro))
    known = sorted(r.ticker for r in panel.clean_bars(spark, small_dir).select("ticker").distinct().collect())
    lists = tables.watchlists(spark, small_dir).where("kind = 'report'").limit(1).withColumn("ticker", F.lit(f" {known[0].lower()} "))
    monkeypatch.setattr(tables, "watchlists", lambda *_: lists)
    jobs.insight_digest_job(spark, small_dir)
    assert [r.ticker for r in seen[0].select("ticker").distinct().collect()] == known[:1] != known


def test_macro_values_do_not_pass_through_the_technical_pass(spark, small_dir):
    full = panel.build_feature_matrix(panel.clean_bars(spark, small_dir), panel.macro_long(spark, small_dir))
    plan = full._jdf.queryExecution().optimizedPlan().toString().splitlines()
    passes = [line for line in plan if "FlatMapGroupsInArrow" in line]
    assert len(passes) == 1 and "_lag1" not in passes[0]
    assert full.columns == panel.FEATURE_MATRIX_COLUMNS


def test_training_rows_take_only_model_columns_from_the_technical_pass(spark, small_dir):
    plan = models.training_set(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    passes = [line for line in plan if "FlatMapGroupsInArrow" in line]
    assert len(passes) == 1 and "rsi_14" in passes[0] and "open#" not in passes[0]
