"""Named queries over a folder of landed tables.

Every function takes ``(spark, folder)`` and returns a lazy DataFrame whose
work grows with the tables in ``folder``. Parameters that a user would
change (dates, tickers, windows) are keyword arguments with the documented
defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators import anomaly, cleaning, describe, evaluation, indicators, macro, sectors, vintages
from marketspark.plans import panel
from marketspark.sources import store, tables

BENCHMARK = "QZXV"


# --- cleaning and quality -----------------------------------------------------

def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One valid, gap-filled daily bar per ticker and trading day."""
    return panel.clean_bars(spark, folder)


def valid_close(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.valid_close(panel.newest_bars(spark, folder)).select("ticker", "date", "close")


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    valid = cleaning.valid_close(panel.newest_bars(spark, folder))
    return cleaning.forward_fill(valid.select("ticker", "date", "open", "high", "low", "volume"))


def drop_thin_series(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.series_sizes(cleaning.valid_close(panel.newest_bars(spark, folder)))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_audit(panel.newest_bars(spark, folder))


def scan_panel(spark: SparkSession, folder: str) -> DataFrame:
    return panel.clean_bars(spark, folder) \
        .select("ticker", "date", "open", "high", "low", "close", "volume").orderBy("ticker", "date")


def data_quality_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Coverage of the raw bars per ticker; the coverage table and the dataset summary are written."""
    base = store.job_dir(spark, "data_quality", out_dir)
    store.write_stage(cleaning.coverage_report(panel.newest_bars(spark, folder)), f"{base}/coverage")
    store.write_stage(dataset_summary(spark, folder), f"{base}/summary")
    return spark.read.parquet(f"{base}/coverage")


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dataset_summary(panel.clean_bars(spark, folder))


def slice_panel(spark: SparkSession, folder: str, ticker: str = BENCHMARK,
                start: str = "2022-01-01", end: str = "2022-12-31") -> DataFrame:
    return cleaning.slice_panel(panel.clean_bars(spark, folder), ticker, start, end) \
        .select("ticker", "date", "open", "high", "low", "close", "volume")


def ticker_universe(spark: SparkSession, folder: str) -> DataFrame:
    return describe.ticker_universe(panel.clean_bars(spark, folder), tables.watchlists(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return describe.null_profile(panel.feature_matrix(spark, folder))


# --- technical features -------------------------------------------------------

def log_return(spark: SparkSession, folder: str) -> DataFrame:
    return panel.returns(spark, folder).select("ticker", "date", "close", "log_return")


def momentum(spark: SparkSession, folder: str) -> DataFrame:
    return panel.clean_bars(spark, folder).select("ticker", "date", *indicators.momentum_cols())


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    return panel.clean_bars(spark, folder).select("ticker", "date", indicators.rsi_col().alias("rsi_14"))


def ema(spark: SparkSession, folder: str, span: int = 12) -> DataFrame:
    return indicators.ema(panel.clean_bars(spark, folder), span)


def macd(spark: SparkSession, folder: str) -> DataFrame:
    bars = panel.clean_bars(spark, folder).select("ticker", "date", "close")
    return indicators.with_macd(bars).select("ticker", "date", "macd", "macd_signal", "macd_hist")


def bollinger(spark: SparkSession, folder: str) -> DataFrame:
    return panel.clean_bars(spark, folder).select("ticker", "date", *indicators.bollinger_cols())


def atr(spark: SparkSession, folder: str) -> DataFrame:
    return panel.clean_bars(spark, folder).select("ticker", "date", indicators.atr_col().alias("atr_14"))


def rolling_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return panel.clean_bars(spark, folder).select(
        "ticker", "date", indicators.zscore_col("close", 63).alias("zscore_63"))


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return panel.returns(spark, folder).select("ticker", "date", *indicators.rolling_volatility_cols())


def volume_features(spark: SparkSession, folder: str) -> DataFrame:
    return panel.clean_bars(spark, folder).select("ticker", "date", *indicators.volume_cols())


def forward_return(spark: SparkSession, folder: str) -> DataFrame:
    return panel.clean_bars(spark, folder).select(
        "ticker", "date", indicators.forward_return_col().alias("fwd_5d_return"))


def rolling_stats(spark: SparkSession, folder: str, window: int = 21) -> DataFrame:
    return indicators.rolling_stats(panel.clean_bars(spark, folder), window)


def volatility_clustering(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.volatility_clustering(panel.returns(spark, folder))


def technical_features(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.technical_table(panel.clean_bars(spark, folder))


# --- macro --------------------------------------------------------------------

def macro_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Current vintage of every series, named by indicator, from 2018 on."""
    return panel.macro_long(spark, folder)


def business_day_fill(spark: SparkSession, folder: str) -> DataFrame:
    return macro.business_day_fill(panel.macro_long(spark, folder))


def macro_asof_join(spark: SparkSession, folder: str, lag: int = 1) -> DataFrame:
    bars = panel.clean_bars(spark, folder).select("ticker", "date")
    return macro.macro_asof_join(bars, panel.macro_long(spark, folder), lag)


def macro_changes(spark: SparkSession, folder: str) -> DataFrame:
    return macro_asof_join(spark, folder).select("ticker", "date", *macro.macro_changes_cols())


def vix_regime_flag(spark: SparkSession, folder: str) -> DataFrame:
    return macro_asof_join(spark, folder).select(
        "ticker", "date", macro.vix_regime_col().alias("vix_high_regime"))


def resample_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return macro.resample_monthly(panel.macro_long(spark, folder))


def macro_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return macro.macro_snapshot(panel.macro_long(spark, folder))


# --- descriptive statistics ---------------------------------------------------

def return_moments(spark: SparkSession, folder: str) -> DataFrame:
    return describe.return_moments(panel.returns(spark, folder))


def return_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return describe.return_histogram(panel.returns(spark, folder))


def returns_matrix(spark: SparkSession, folder: str) -> DataFrame:
    listed = panel.listed_returns(spark, folder, "basket")
    return describe.returns_matrix(tables.watchlists(spark, folder), listed, listed)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return describe.correlation_matrix(returns_matrix(spark, folder))


def period_summary(spark: SparkSession, folder: str, start: str = "2023-01-01",
                   end: str = "2023-12-31") -> DataFrame:
    return describe.period_summary(panel.window_matrix(panel.clean_bars(spark, folder), panel.macro_long(spark, folder)), start, end)


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return describe.approx_return_quantiles(panel.returns(spark, folder))


def align_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return describe.align_pairs(tables.watchlists(spark, folder), panel.listed_returns(spark, folder, "causality"),
                                panel.macro_long(spark, folder))


# --- anomalies and signals ----------------------------------------------------

def zscore_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly.zscore_anomalies(panel.returns(spark, folder))


def top_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly.top_anomalies(zscore_anomalies(spark, folder))


def anomaly_rate(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly.anomaly_rate(zscore_anomalies(spark, folder))


def recent_anomalies(spark: SparkSession, folder: str, as_of: str = "2024-12-31") -> DataFrame:
    return anomaly.recent_anomalies(zscore_anomalies(spark, folder), as_of)


def isolation_scores(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly.isolation_scores(indicators.technical_features(panel.clean_bars(spark, folder)))


def contamination_flags(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly.contamination_flags(isolation_scores(spark, folder))


# --- evaluation of stored predictions -----------------------------------------

def prediction_store_current(spark: SparkSession, folder: str) -> DataFrame:
    return panel.current_predictions(spark, folder)


def sharpe(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.sharpe(panel.current_predictions(spark, folder))


def signal_backtest_costs(spark: SparkSession, folder: str, cost: float = evaluation.TRADE_COST) -> DataFrame:
    """What is left of each model's sign strategy after a day's delay and trading costs."""
    return evaluation.signal_backtest_costs(panel.current_predictions(spark, folder), cost)


def sector_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily equal-weight sector returns and their rolling correlation with the benchmark."""
    return sectors.sector_rollup(panel.clean_bars(spark, folder), tables.listings(spark, folder))


def macro_revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How often each published figure was revised, and by how much last."""
    return vintages.revision_audit(tables.macro_observations(spark, folder))


def information_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.information_coefficient(panel.current_predictions(spark, folder))


def hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.hit_rate(panel.current_predictions(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.max_drawdown(panel.current_predictions(spark, folder))


def fold_ic(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.fold_ic(panel.current_predictions(spark, folder))


def forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.forecast_errors(panel.current_predictions(spark, folder))


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return panel.comparison(spark, folder)


def equity_curve(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.equity_curve(panel.current_predictions(spark, folder))


def range_metrics(spark: SparkSession, folder: str, start: str = "2023-01-01",
                  end: str = "2024-12-31") -> DataFrame:
    return evaluation.range_metrics(panel.current_predictions(spark, folder), start, end)


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.best_model(panel.comparison(spark, folder))


def model_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.model_head_to_head(panel.comparison(spark, folder))


def signal_screen(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.signal_screen(panel.comparison(spark, folder))


def performance_grades(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.performance_grades(panel.comparison(spark, folder))


# Reference SQL (DuckDB) of the lagged macro columns on every clean bar, the VIX
# regime flag and the macro changes, over the landed tables.
MACRO_ASOF_JOIN_SQL = f"""
WITH clean AS ({cleaning.CLEAN_BARS_SQL}), cal AS ({macro.LAGGED_CALENDAR_SQL})
SELECT c.ticker, c.date, cal.CPI_lag1, cal.FedFunds_lag1, cal.Unemployment_lag1,
       cal.Yield10yr_lag1, cal.M2_lag1, cal.VIX_lag1
FROM clean c LEFT JOIN cal ON c.date = cal.date
"""

VIX_REGIME_FLAG_SQL = f"""
SELECT ticker, date, CAST(CASE WHEN VIX_lag1 > 25 THEN 1 ELSE 0 END AS INTEGER) AS vix_high_regime
FROM ({MACRO_ASOF_JOIN_SQL})
"""

MACRO_CHANGES_SQL = f"""
WITH a AS (SELECT *, lag(CPI_lag1) OVER w AS prev_cpi, lag(Yield10yr_lag1, 21) OVER w AS prev_yield
           FROM ({MACRO_ASOF_JOIN_SQL}) WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT ticker, date, CASE WHEN prev_cpi <> 0 THEN CPI_lag1 / prev_cpi - 1 END AS CPI_mom_change,
       Yield10yr_lag1 - prev_yield AS yield_21d_change
FROM a
"""

ALIGN_PAIRS_SQL = f"""
WITH pairs AS (SELECT DISTINCT upper(trim(ticker)) AS ticker, indicator FROM watchlists
               WHERE kind = 'causality'),
asset AS (SELECT ticker, date, log_return FROM ({indicators.LOG_RETURN_SQL})
          WHERE log_return IS NOT NULL),
ind AS (SELECT indicator, date, value FROM ({macro.MACRO_LANDING_SQL}) WHERE value IS NOT NULL),
j AS (SELECT p.ticker, p.indicator, a.date, a.log_return, i.value,
             count(*) OVER (PARTITION BY p.ticker, p.indicator) AS n
      FROM pairs p JOIN asset a ON a.ticker = p.ticker
      JOIN ind i ON i.indicator = p.indicator AND i.date = a.date)
SELECT ticker, indicator, date, log_return, value FROM j WHERE n >= 100
"""

CURRENT_SIGNALS_SQL = f"""
WITH clean AS ({cleaning.CLEAN_BARS_SQL}), rsi AS ({indicators.RSI_SQL}),
vol AS ({indicators.ROLLING_VOLATILITY_SQL}), vix AS ({VIX_REGIME_FLAG_SQL}),
f AS (SELECT c.ticker, c.date, c.close, r.rsi_14, v.vol_21d, x.vix_high_regime
      FROM clean c JOIN rsi r USING (ticker, date) JOIN vol v USING (ticker, date)
      JOIN vix x USING (ticker, date)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn
                        FROM f) WHERE rn = 1),
cur AS ({evaluation.CURRENT_PREDICTIONS_SQL}),
p AS (SELECT ticker, arg_max(predicted, date) AS pred, max(date) AS pred_date FROM cur
      WHERE model = 'tuned' GROUP BY ticker)
SELECT l.ticker, l.date, l.close, l.rsi_14, l.vol_21d * 100 AS vol_pct,
       l.vix_high_regime = 1 AS vix_regime,
       CASE WHEN l.rsi_14 > 70 THEN 'overbought' WHEN l.rsi_14 < 30 THEN 'oversold'
            ELSE 'neutral' END AS rsi_zone,
       CASE WHEN p.pred > 0.002 THEN 'LONG' WHEN p.pred < -0.002 THEN 'SHORT' ELSE 'FLAT' END AS signal,
       p.pred_date
FROM last l LEFT JOIN p USING (ticker)
"""

PERIOD_SUMMARY_SQL = f"""
WITH clean AS ({cleaning.CLEAN_BARS_SQL}), rsi AS ({indicators.RSI_SQL}),
lagged AS ({MACRO_ASOF_JOIN_SQL}),
s AS (SELECT c.ticker, c.date, c.close, r.rsi_14, a.VIX_lag1
      FROM clean c JOIN rsi r USING (ticker, date) JOIN lagged a USING (ticker, date)
      WHERE c.date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'),
r AS (SELECT *, ln(close / lag(close) OVER (PARTITION BY ticker ORDER BY date)) AS lr FROM s)
SELECT ticker, arg_max(close, date) AS last_close,
       (arg_max(close, date) / arg_min(close, date) - 1) * 100 AS change_pct,
       stddev_samp(lr) * sqrt(252.0) * 100 AS ann_vol_pct,
       arg_max(rsi_14, date) AS last_rsi, arg_max(VIX_lag1, date) AS last_vix
FROM r GROUP BY ticker
"""

TICKER_UNIVERSE_SQL = f"""
WITH have AS (SELECT DISTINCT ticker FROM ({cleaning.CLEAN_BARS_SQL})),
req AS (SELECT DISTINCT upper(trim(ticker)) AS ticker FROM watchlists WHERE kind = 'report')
SELECT coalesce(h.ticker, r.ticker) AS ticker, h.ticker IS NOT NULL AS has_bars,
       r.ticker IS NOT NULL AS requested
FROM have h FULL OUTER JOIN req r ON h.ticker = r.ticker
ORDER BY ticker
"""
