"""Named queries of the time-series layer: unit roots, causality and VARs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators import describe
from marketspark.operators import econometrics as ec
from marketspark.plans import panel
from marketspark.sources import store, tables


def _return_series(spark: SparkSession, folder: str) -> DataFrame:
    return (panel.returns(spark, folder).where(F.col("log_return").isNotNull())
            .select(F.col("ticker").alias("name"), "date", "log_return"))


def unit_root_tests(spark: SparkSession, folder: str) -> DataFrame:
    return ec.unit_root_tests(_return_series(spark, folder), ["name"], "log_return")


def adf_test(spark: SparkSession, folder: str) -> DataFrame:
    """ADF statistic, p-value and AIC lag per ticker return series."""
    return unit_root_tests(spark, folder).select(
        "name", "adf_stat", "adf_p", "used_lag", (F.col("adf_p") < 0.05).alias("adf_stationary"))


def kpss_test(spark: SparkSession, folder: str) -> DataFrame:
    """KPSS level-stationarity statistic and interpolated p-value per ticker."""
    return unit_root_tests(spark, folder).select(
        "name", "kpss_stat", "kpss_p", "lags", (F.col("kpss_p") >= 0.05).alias("kpss_stationary"))


def stationarity_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Both tests and the combined verdict per ticker return series."""
    return ec.stationarity_verdict(unit_root_tests(spark, folder))


def stationarity_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on close and on log returns side by side, with counts per verdict."""
    return ec.stationarity_compare(panel.returns(spark, folder))


def _aligned(spark: SparkSession, folder: str, keep_short: bool = False) -> DataFrame:
    return describe.align_pairs(tables.watchlists(spark, folder), panel.listed_returns(spark, folder, "causality"),
                                panel.macro_long(spark, folder), keep_short=keep_short)


def granger_causality(spark: SparkSession, folder: str) -> DataFrame:
    """Granger F-tests at lags 1..5 for every causality pair with 100 common dates."""
    return ec.granger_causality(_aligned(spark, folder))


def causality_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Screen every causality pair; per-lag tests and the screen are written."""
    base = store.job_dir(spark, "causality", out_dir)
    aligned = store.cut_lineage(_aligned(spark, folder, keep_short=True))
    pairs = (tables.watchlists(spark, folder).where(F.col("kind") == "causality")
             .select(F.upper(F.trim("ticker")).alias("ticker"), "indicator").distinct())
    counts = aligned.groupBy("ticker", "indicator").agg(F.count(F.lit(1)).alias("n_common"))
    pairs = pairs.join(counts, ["ticker", "indicator"], "left") \
        .select("ticker", "indicator", F.coalesce("n_common", F.lit(0)).alias("n_common"))
    tests = ec.granger_causality(aligned.where(F.col("n_common") >= 100))
    store.write_stage(tests, f"{base}/granger_tests")
    screen = ec.causality_screen(pairs, spark.read.parquet(f"{base}/granger_tests"))
    store.write_stage(screen, f"{base}/causality_screen")
    return spark.read.parquet(f"{base}/causality_screen").select(
        "ticker", "indicator", "n_common", "status", "significant_lags", "causes", "min_p")


def _matrix(spark: SparkSession, folder: str) -> DataFrame:
    listed = panel.listed_returns(spark, folder, "basket")
    return describe.returns_matrix(tables.watchlists(spark, folder), listed, listed)


def var_lag_order(spark: SparkSession, folder: str) -> DataFrame:
    """AIC-best VAR lag per basket."""
    return ec.var_lag_order(_matrix(spark, folder))


def var_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """VAR per basket: coefficients written with impulse responses and variance shares."""
    base = store.job_dir(spark, "var", out_dir)
    matrix = store.cut_lineage(_matrix(spark, folder))
    store.write_stage(ec.var_coefficients(matrix), f"{base}/coefficients")
    store.write_stage(ec.var_impulse_response(matrix), f"{base}/impulse_response")
    store.write_stage(ec.var_fevd(matrix), f"{base}/fevd")
    return spark.read.parquet(f"{base}/coefficients").select(
        "list_id", "equation", "regressor", "coef", "std_err", "aic", "bic", "hqic")


def var_impulse_response(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-shock responses over steps 0..20 per basket."""
    return ec.var_impulse_response(_matrix(spark, folder))


def var_fevd(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast-error variance shares per basket, horizons 1..k."""
    return ec.var_fevd(_matrix(spark, folder))


# --- volatility and ARIMA -------------------------------------------------------

def garch_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """GARCH(1,1) per ticker: per-date volatility table, summary and failed fits written."""
    from marketspark.operators import forecasting as fo
    from marketspark.operators import indicators
    base = store.job_dir(spark, "garch", out_dir)
    returns = store.cut_lineage(panel.returns(spark, folder).select("ticker", "date", "log_return"))
    store.write_stage(fo.garch_fits(returns), f"{base}/fits")
    fits = spark.read.parquet(f"{base}/fits")
    store.write_stage(fo.garch_volatility(fits, indicators.volatility_clustering(returns)), f"{base}/volatility")
    store.write_stage(fo.garch_summary(fits), f"{base}/summary")
    store.write_stage(fits.where(F.col("status") != "ok").select("ticker").distinct(),
                      f"{base}/failed")
    return spark.read.parquet(f"{base}/volatility").select(
        "ticker", "date", "cond_vol", "realized_vol")


def garch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """GARCH(1,1) parameters, criteria, persistence and mean conditional volatility."""
    from marketspark.operators import forecasting as fo
    return fo.garch_summary(fo.garch_fits(panel.returns(spark, folder)))


def arima_order(spark: SparkSession, folder: str) -> DataFrame:
    """AIC-best ARIMA(p,1,q) order per ticker return series."""
    from marketspark.operators import forecasting as fo
    return fo.arima_order(panel.returns(spark, folder))


def arima_backtest_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Walk-forward ARIMA per ticker over sliding folds; predictions, scores and failures written."""
    from marketspark.operators import forecasting as fo
    base = store.job_dir(spark, "arima_backtest", out_dir)
    series = store.cut_lineage(panel.returns(spark, folder)
                               .where(F.col("log_return").isNotNull())
                               .select("ticker", "date", "log_return"))
    orders = fo.arima_order(series)
    store.write_stage(orders, f"{base}/orders")
    bt = fo.arima_backtest(series, spark.read.parquet(f"{base}/orders"))
    store.write_stage(bt, f"{base}/backtest_raw")
    raw = spark.read.parquet(f"{base}/backtest_raw")
    store.write_stage(fo.forecast_scores(raw), f"{base}/scores")
    store.write_stage(raw.where(F.col("status") != "ok").select("ticker", "fold"),
                      f"{base}/failed_folds")
    return raw.where(F.col("status") == "ok").select(
        "ticker", "fold", "date", "actual", "predicted",
        (F.col("actual") - F.col("predicted")).alias("error"))


# --- decomposition and macro forecasts ---------------------------------------------

def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    from marketspark.operators import macro
    return macro.resample_monthly(panel.macro_long(spark, folder))


def stl_decompose(spark: SparkSession, folder: str) -> DataFrame:
    """Robust STL of every indicator's monthly series."""
    from marketspark.operators import forecasting as fo
    return fo.stl_decompose(_monthly(spark, folder))


def stl_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Length, trend range and seasonal and residual spread per decomposition."""
    from marketspark.operators import forecasting as fo
    return fo.stl_summary(stl_decompose(spark, folder))


def trend_table(spark: SparkSession, folder: str) -> DataFrame:
    """All STL trends aligned on the union of dates, long form."""
    from marketspark.operators import forecasting as fo
    return fo.trend_table(stl_decompose(spark, folder))


def decomposition_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Decompose every indicator; components, summaries and aligned trends written."""
    from marketspark.operators import forecasting as fo
    base = store.job_dir(spark, "decomposition", out_dir)
    monthly = store.cut_lineage(_monthly(spark, folder))
    store.write_stage(fo.stl_decompose(monthly), f"{base}/components")
    comps = spark.read.parquet(f"{base}/components")
    store.write_stage(fo.stl_summary(comps), f"{base}/summary")
    store.write_stage(fo.trend_table(comps), f"{base}/trends")
    return fo.decomposition_status(monthly, spark.read.parquet(f"{base}/summary"))


def daily_decomposition_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Decompose every daily indicator by trading days of the year.

    Values count, not days: gaps are not filled. Written are the components, the indicators left out
    as too short, and all trends aligned on date, daily ones in place of their monthly versions.
    """
    from marketspark.operators import forecasting as fo
    base = store.job_dir(spark, "daily_decomposition", out_dir)
    daily = tables.macro_series(spark, folder).where(F.col("frequency") == "D").select(F.col("name").alias("indicator"))
    values = panel.macro_long(spark, folder).where(F.col("value").isNotNull())
    values = store.cut_lineage(values.join(daily, "indicator", "left_semi").select("indicator", F.col("date").alias("ds"), F.col("value").alias("y")))
    shortest = 2 * fo.DAILY_PERIOD
    found = fo.stl_decompose(values, period=fo.DAILY_PERIOD, min_months=shortest)
    store.write_stage(found.withColumnRenamed("ds", "date"), f"{base}/components")
    components = spark.read.parquet(f"{base}/components")
    lengths = daily.join(values.groupBy("indicator").agg(F.count(F.lit(1)).alias("values")), "indicator", "left").fillna(0, "values")
    store.write_stage(lengths.where(F.col("values") < shortest), f"{base}/too_short")
    trends = components.select("indicator", F.col("date").alias("ds"), "trend")
    monthly = stl_decompose(spark, folder).join(trends.select("indicator").distinct(), "indicator", "left_anti")
    store.write_stage(fo.trend_table(trends.unionByName(monthly.select("indicator", "ds", "trend"))), f"{base}/trends")
    return components


def _forecast(spark: SparkSession, folder: str) -> DataFrame:
    from marketspark.operators import forecasting as fo
    return fo.macro_forecast(_monthly(spark, folder))


def macro_forecast_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Three-month trend and seasonality forecasts; components and directions written."""
    from marketspark.operators import forecasting as fo
    base = store.job_dir(spark, "macro_forecast", out_dir)
    store.write_stage(_forecast(spark, folder), f"{base}/fits")
    fits = spark.read.parquet(f"{base}/fits")
    store.write_stage(_components(fits), f"{base}/components")
    store.write_stage(fo.forecast_direction(fits), f"{base}/direction")
    return fits.select("indicator", "ds", "yhat", "yhat_lower", "yhat_upper", "is_future")


def _components(fits: DataFrame) -> DataFrame:
    period = F.when(F.col("is_future"), "future").otherwise("history")
    return fits.select("indicator", "ds", "yhat", "trend", "yearly", period.alias("period"))


def forecast_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted value, trend and yearly part per indicator date, history or future."""
    return _components(_forecast(spark, folder))


def forecast_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Last actual, last forecast and direction per indicator."""
    from marketspark.operators import forecasting as fo
    return fo.forecast_direction(_forecast(spark, folder))
