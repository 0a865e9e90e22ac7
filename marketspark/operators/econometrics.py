"""Stationarity, Granger causality and vector autoregressions for many series at once.

Each test runs once per group -- a ticker's series, a (ticker, indicator)
pair, or a basket -- inside ``applyInPandas``. Groups are bounded by the
calendar (a few thousand dates), so a group fits one Python worker; the
scale comes from the number of groups, which Spark spreads over the
cluster. Rows are projected to the needed columns before the Python stage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions import econometrics as ec
from marketspark.functions.columns import spread_groups
from marketspark.sources.store import cut_lineage

MIN_SERIES = 50
GRANGER_LAGS = 5
VAR_MAX_LAGS = 10
IRF_STEPS = 20

UNIT_ROOT_COLUMNS = ("adf_stat double, adf_p double, used_lag int, "
                     "kpss_stat double, kpss_p double, lags int, n bigint")


def unit_root_tests(series: DataFrame, keys: list[str], value: str,
                    min_n: int = MIN_SERIES) -> DataFrame:
    """ADF and KPSS per group of ``keys`` on ``value`` in date order; groups under ``min_n`` values are absent.

    A group counts its own rows, so they cross one exchange and no window holds them.
    """
    rows = series.where(F.col(value).isNotNull()).select(*keys, "date", value)

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_n:
            return pd.DataFrame()
        y = pdf.sort_values("date")[value].to_numpy("float64")
        a_stat, a_p, a_lag = ec.adf_test(y)
        k_stat, k_p, k_lags = ec.kpss_test(y)
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out.update(adf_stat=[a_stat], adf_p=[a_p], used_lag=[a_lag], kpss_stat=[k_stat],
                   kpss_p=[k_p], lags=[k_lags], n=[len(y)])
        return pd.DataFrame(out)

    schema = ", ".join(f"{k} string" for k in keys) + ", " + UNIT_ROOT_COLUMNS
    return spread_groups(rows, *keys).groupBy(*keys).applyInPandas(kernel, schema)


def verdict_col() -> F.Column:
    a, k = F.col("adf_p") < 0.05, F.col("kpss_p") >= 0.05
    return (F.when(a & k, "stationary").when(~a & ~k, "non-stationary")
            .otherwise("difference-stationary"))


def stationarity_verdict(tests: DataFrame, key: str = "name") -> DataFrame:
    return tests.select(
        key, "adf_stat", "adf_p", (F.col("adf_p") < 0.05).alias("adf_stationary"),
        "kpss_stat", "kpss_p", (F.col("kpss_p") >= 0.05).alias("kpss_stationary"),
        verdict_col().alias("verdict"))


def stationarity_compare(bars_with_returns: DataFrame, key: str = "ticker") -> DataFrame:
    """Verdicts on close and on log return per ticker, with counts per (series, verdict)."""
    long = bars_with_returns.select(
        key, "date", F.explode(F.array(
            F.struct(F.lit("close").alias("series"), F.col("close").alias("v")),
            F.struct(F.lit("log_return").alias("series"), F.col("log_return").alias("v")))
        ).alias("s")).select(key, "date", "s.series", "s.v")
    tests = unit_root_tests(long, [key, "series"], "v")
    verdicts = tests.select(key, "series", "adf_p", "kpss_p", verdict_col().alias("verdict"))
    verdicts = cut_lineage(verdicts)  # the tests run once, not again for the counts
    counts = verdicts.groupBy("series", "verdict").agg(F.count(F.lit(1)).alias("verdict_count"))
    return (verdicts.join(F.broadcast(counts), ["series", "verdict"])  # a count per series kind and verdict
            .select(key, "series", "adf_p", "kpss_p", "verdict", "verdict_count"))


def granger_causality(aligned: DataFrame, max_lag: int = GRANGER_LAGS) -> DataFrame:
    """F-tests of lags 1..max_lag of the indicator on the asset's return, per pair."""

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        y = pdf["log_return"].to_numpy("float64")
        x = pdf["value"].to_numpy("float64")
        rows = []
        for lag in range(1, max_lag + 1):
            f, p = ec.granger_f(y, x, lag)
            rows.append((pdf["ticker"].iloc[0], pdf["indicator"].iloc[0], lag, f, p,
                         bool(p < 0.05) if np.isfinite(p) else False))
        return pd.DataFrame(rows, columns=["ticker", "indicator", "lag", "f_stat", "p_value",
                                           "significant"])

    return (aligned.select("ticker", "indicator", "date", "log_return", "value")
            .groupBy("ticker", "indicator").applyInPandas(
                kernel, "ticker string, indicator string, lag int, f_stat double, "
                        "p_value double, significant boolean"))


def causality_screen(pairs_with_counts: DataFrame, tests: DataFrame,
                     min_common: int = 100) -> DataFrame:
    """Every pair: common-date count, tested or skipped, significant lags and verdict."""
    summary = tests.groupBy("ticker", "indicator").agg(
        F.array_sort(F.collect_list(F.when(F.col("significant"), F.col("lag")))).alias("sig"),
        F.min("p_value").alias("min_p"))
    tested = F.col("n_common") >= min_common
    return (pairs_with_counts.join(summary, ["ticker", "indicator"], "left")
            .select("ticker", "indicator", "n_common",
                    F.when(tested, "tested").otherwise("skipped").alias("status"),
                    F.when(tested, F.coalesce("sig", F.array().cast("array<int>")))
                     .otherwise(F.array().cast("array<int>")).alias("significant_lags"),
                    F.when(tested, F.size(F.coalesce("sig", F.array().cast("array<int>"))) > 0).alias("causes"),
                    F.when(tested, F.col("min_p")).alias("min_p")))


# --- baskets ------------------------------------------------------------------

def _basket_matrix(pdf: pd.DataFrame):
    wide = pdf.pivot(index="date", columns="ticker", values="log_return").sort_index()
    wide = wide[sorted(wide.columns)]
    return wide.to_numpy("float64"), list(wide.columns)


MIN_MEMBERS = 2


def _basket_groups(matrix: DataFrame) -> DataFrame:
    return matrix.select("list_id", "date", "ticker", "log_return")


def _too_small(pdf: pd.DataFrame) -> bool:
    return pdf["ticker"].nunique() < MIN_MEMBERS


def var_lag_order(matrix: DataFrame, max_lags: int = VAR_MAX_LAGS) -> DataFrame:
    """AIC-best VAR lag per basket (common sample), and that lag raised to at least 1."""

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        if _too_small(pdf):
            return pd.DataFrame(columns=["list_id", "k", "aic_lag", "lag"])
        Y, names = _basket_matrix(pdf)
        p = ec.var_select_lag(Y, max_lags) if Y.shape[0] > max_lags + 2 else 0
        return pd.DataFrame({"list_id": [int(pdf["list_id"].iloc[0])], "k": [len(names)],
                             "aic_lag": [p], "lag": [max(p, 1)]})

    return _basket_groups(matrix).groupBy("list_id").applyInPandas(
        kernel, "list_id bigint, k int, aic_lag int, lag int")


def _fit_basket(pdf: pd.DataFrame, max_lags: int):
    Y, names = _basket_matrix(pdf)
    p = max(ec.var_select_lag(Y, max_lags), 1) if Y.shape[0] > max_lags + 2 else 1
    return ec.var_fit(Y, p), names


def var_coefficients(matrix: DataFrame, max_lags: int = VAR_MAX_LAGS) -> DataFrame:
    """Coefficient, standard error and information criteria per (basket, equation, regressor)."""

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        if _too_small(pdf):
            return pd.DataFrame(columns=["list_id", "equation", "regressor", "coef", "std_err", "aic", "bic", "hqic"])
        fit, names = _fit_basket(pdf, max_lags)
        regs = ["const"] + [f"L{j}.{t}" for j in range(1, fit["p"] + 1) for t in names]
        lid = int(pdf["list_id"].iloc[0])
        rows = [(lid, eq, reg, float(fit["coef"][r, e]), float(fit["se"][r, e]),
                 fit["aic"], fit["bic"], fit["hqic"])
                for e, eq in enumerate(names) for r, reg in enumerate(regs)]
        return pd.DataFrame(rows, columns=["list_id", "equation", "regressor", "coef", "std_err",
                                           "aic", "bic", "hqic"])

    return _basket_groups(matrix).groupBy("list_id").applyInPandas(
        kernel, "list_id bigint, equation string, regressor string, coef double, "
                "std_err double, aic double, bic double, hqic double")


def var_impulse_response(matrix: DataFrame, steps: int = IRF_STEPS,
                         max_lags: int = VAR_MAX_LAGS) -> DataFrame:
    """Unit-shock impulse responses Phi_h[response, shock], h = 0..steps."""

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        if _too_small(pdf):
            return pd.DataFrame(columns=["list_id", "shock", "response", "step", "value"])
        fit, names = _fit_basket(pdf, max_lags)
        phi = ec.var_ma(fit["A"], fit["k"], steps)
        lid = int(pdf["list_id"].iloc[0])
        rows = [(lid, s, r, h, float(phi[h, i, j]))
                for j, s in enumerate(names) for i, r in enumerate(names)
                for h in range(steps + 1)]
        return pd.DataFrame(rows, columns=["list_id", "shock", "response", "step", "value"])

    return _basket_groups(matrix).groupBy("list_id").applyInPandas(
        kernel, "list_id bigint, shock string, response string, step int, value double")


def var_fevd(matrix: DataFrame, max_lags: int = VAR_MAX_LAGS) -> DataFrame:
    """Forecast-error variance shares for horizons 1..k (Cholesky in ticker order)."""

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        if _too_small(pdf):
            return pd.DataFrame(columns=["list_id", "series", "shock", "horizon", "share"])
        fit, names = _fit_basket(pdf, max_lags)
        k = fit["k"]
        phi = ec.var_ma(fit["A"], k, k)
        shares = ec.var_fevd(phi, fit["sigma_ml"], k)
        lid = int(pdf["list_id"].iloc[0])
        rows = [(lid, si, sj, H + 1, float(shares[H, i, j]))
                for i, si in enumerate(names) for j, sj in enumerate(names) for H in range(k)]
        return pd.DataFrame(rows, columns=["list_id", "series", "shock", "horizon", "share"])

    return _basket_groups(matrix).groupBy("list_id").applyInPandas(
        kernel, "list_id bigint, series string, shock string, horizon int, share double")
