"""Descriptive statistics of returns, baskets and pairs.

Per-ticker statistics are plain grouped aggregates (partial aggregation
before the exchange). Basket statistics work on the long (list, date,
ticker) form; the pairwise correlation is one grouped pass per basket, so
its work is linear in dates and quadratic only in basket size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import spread_groups
from marketspark.operators.cleaning import normalize_ticker


def return_moments(returns: DataFrame, key: str = "ticker") -> DataFrame:
    """Mean, sample std and bias-corrected skew of the non-missing returns."""
    r = returns.where(F.col("log_return").isNotNull())
    n = F.count("log_return")
    pop_skew = F.skewness("log_return")
    corrected = pop_skew * F.sqrt(n * (n - 1)) / (n - 2)
    std = F.stddev_samp("log_return")
    return r.groupBy(key).agg(
        n.alias("n"), F.avg("log_return").alias("mean"), std.alias("std"),
        F.when((n >= 3) & (std != 0), corrected).alias("skew"))


def return_histogram(returns: DataFrame, bins: int = 100, key: str = "ticker") -> DataFrame:
    """Equal-width histogram from each ticker's minimum to its maximum.

    The per-ticker range is joined back from a grouped aggregate, so only one
    small row per ticker crosses the exchange besides the returns.
    """
    r = returns.where(F.col("log_return").isNotNull()).select(key, "log_return")
    rng = r.groupBy(key).agg(F.min("log_return").alias("lo"), F.max("log_return").alias("hi"))
    lo, hi = F.col("lo"), F.col("hi")
    width = (hi - lo) / bins
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("log_return") - lo) / width).cast("int") + 1, F.lit(bins)))
    counts = (r.join(rng, key).select(key, b.alias("bin"), "lo", "hi")
              .groupBy(key, "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("count")))
    return counts.select(key, "bin",
                         (lo + (F.col("bin") - 1) * (hi - lo) / bins).alias("lower"),
                         (lo + F.col("bin") * (hi - lo) / bins).alias("upper"),
                         "count")


def basket_members(watchlists: DataFrame, clean: DataFrame, kind: str = "basket") -> DataFrame:
    """(list_id, ticker) of a watch-list kind, tickers normalised, unknown ones dropped."""
    members = (watchlists.where(F.col("kind") == kind)
               .select("list_id", normalize_ticker(F.col("ticker")).alias("ticker")).distinct())
    return members.join(clean.select("ticker").distinct(), "ticker", "left_semi")


def returns_matrix(watchlists: DataFrame, returns: DataFrame, clean: DataFrame) -> DataFrame:
    """Long basket matrix: dates where every present member has a return."""
    members = basket_members(watchlists, clean)
    size = members.groupBy("list_id").agg(F.count(F.lit(1)).alias("k"))
    r = returns.where(F.col("log_return").isNotNull()).select("ticker", "date", "log_return")
    joined = members.join(r, "ticker")
    per_date = Window.partitionBy("list_id", "date")
    return (joined.join(size, "list_id")
            .withColumn("_c", F.count(F.lit(1)).over(per_date))
            .where(F.col("_c") == F.col("k"))
            .select("list_id", "date", "ticker", "log_return"))


def correlation_matrix(matrix: DataFrame) -> DataFrame:
    """Pearson correlation for every ordered member pair of each basket.

    One grouped NumPy pass per basket over its (date x member) matrix: the
    output has one row per member pair, and no per-date pair rows are ever
    built. NULL where a member is constant or there are fewer than 2 dates.
    """

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        wide = pdf.pivot(index="date", columns="ticker", values="log_return").sort_index()
        names = sorted(wide.columns)
        X = wide[names].to_numpy("float64")
        n = X.shape[0]
        lid = int(pdf["list_id"].iloc[0])
        if n >= 2:
            Xc = X - X.mean(axis=0)
            cov = Xc.T @ Xc / (n - 1)
            sd = np.sqrt(np.diag(cov))
            with np.errstate(divide="ignore", invalid="ignore"):
                corr = cov / np.outer(sd, sd)
            corr[(sd == 0)[:, None] | (sd == 0)[None, :]] = np.nan
        else:
            corr = np.full((len(names), len(names)), np.nan)
        rows = [(lid, a, b, float(corr[i, j])) for i, a in enumerate(names)
                for j, b in enumerate(names)]
        return pd.DataFrame(rows, columns=["list_id", "ticker_a", "ticker_b", "corr"])

    rows = spread_groups(matrix.select("list_id", "date", "ticker", "log_return"), "list_id")
    return rows.groupBy("list_id").applyInPandas(
        kernel, "list_id bigint, ticker_a string, ticker_b string, corr double")


def period_summary(features: DataFrame, start, end, key: str = "ticker") -> DataFrame:
    """Close, change, annualised volatility, last RSI and VIX within a slice."""
    s = features.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    w = Window.partitionBy(key).orderBy("date")
    r = s.select(key, "date", "close", "rsi_14", "VIX_lag1",
                 F.log(F.try_divide(F.col("close"), F.lag("close").over(w))).alias("r"))
    last = F.struct("close", "rsi_14", "VIX_lag1")
    return (r.groupBy(key)
            .agg(F.max_by(last, "date").alias("l"), F.min_by("close", "date").alias("first_close"),
                 F.stddev_samp("r").alias("sd"))
            .select(key, F.col("l.close").alias("last_close"),
                    ((F.col("l.close") / F.col("first_close") - 1) * 100).alias("change_pct"),
                    (F.col("sd") * F.sqrt(F.lit(252.0)) * 100).alias("ann_vol_pct"),
                    F.col("l.rsi_14").alias("last_rsi"), F.col("l.VIX_lag1").alias("last_vix")))


def approx_return_quantiles(returns: DataFrame, probs=(0.01, 0.05, 0.5, 0.95, 0.99),
                            accuracy: int = 10_000, key: str = "ticker") -> DataFrame:
    """Per-ticker and pooled quantiles from mergeable sketches.

    ``percentile_approx`` keeps a bounded sketch per group and merges them,
    so neither a hot ticker nor the pooled row needs all values in one task.
    Relative rank error is at most 1/accuracy.
    """
    r = returns.where(F.col("log_return").isNotNull())
    names = [f"q{int(round(p * 100)):02d}" for p in probs]

    def agg(df, label):
        q = F.percentile_approx("log_return", list(probs), accuracy)
        return df.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
            label, "n", *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])

    per = agg(r.groupBy(key), F.col(key).alias("ticker"))
    pooled = agg(r, F.lit("ALL").alias("ticker"))
    return per.unionByName(pooled)


def align_pairs(watchlists: DataFrame, returns: DataFrame, macro_long: DataFrame,
                min_common: int = 100, keep_short: bool = False) -> DataFrame:
    """Common dates of each causality pair; pairs under ``min_common`` dropped.

    With ``keep_short`` the short pairs stay and ``n_common`` is added.
    """
    pairs = (watchlists.where(F.col("kind") == "causality")
             .select(normalize_ticker(F.col("ticker")).alias("ticker"), "indicator").distinct())
    asset = returns.where(F.col("log_return").isNotNull()).select("ticker", "date", "log_return")
    ind = macro_long.where(F.col("value").isNotNull()).select("indicator", "date", "value")
    joined = pairs.join(asset, "ticker").join(ind, ["indicator", "date"])
    w = Window.partitionBy("ticker", "indicator")
    out = joined.withColumn("n_common", F.count(F.lit(1)).over(w))
    if keep_short:
        return out.select("ticker", "indicator", "date", "log_return", "value", "n_common")
    return (out.where(F.col("n_common") >= min_common)
            .select("ticker", "indicator", "date", "log_return", "value"))


def ticker_universe(clean: DataFrame, watchlists: DataFrame) -> DataFrame:
    have = clean.select("ticker").distinct().withColumn("has_bars", F.lit(True))
    req = (watchlists.where(F.col("kind") == "report")
           .select(normalize_ticker(F.col("ticker")).alias("ticker")).distinct()
           .withColumn("requested", F.lit(True)))
    return (have.join(req, "ticker", "full")
            .select("ticker", F.coalesce("has_bars", F.lit(False)).alias("has_bars"),
                    F.coalesce("requested", F.lit(False)).alias("requested"))
            .orderBy("ticker"))


def null_profile(features: DataFrame, keys=("ticker", "date"),
                 macro_cols=("CPI_lag1", "FedFunds_lag1", "Unemployment_lag1",
                             "Yield10yr_lag1", "M2_lag1", "VIX_lag1")) -> DataFrame:
    """Null count and rate per feature column, in one aggregate pass."""
    cols = [c for c in features.columns if c not in keys]
    row = features.agg(F.count(F.lit(1)).alias("_n"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = row.unpivot("_n", cols, "column", "nulls")
    rate = F.col("nulls") / F.col("_n")
    macro = F.avg(F.when(F.col("column").isin(list(macro_cols)), rate)).over(Window.partitionBy())
    return long.select("column", F.col("nulls").cast("bigint").alias("nulls"),
                       rate.alias("null_rate"), macro.alias("macro_mean_rate"))


def _basket_sql() -> tuple[str, str]:
    from marketspark.operators.indicators import LOG_RETURN_SQL
    matrix = f"""
WITH lr AS ({LOG_RETURN_SQL}),
members AS (SELECT DISTINCT list_id, upper(trim(ticker)) AS ticker FROM watchlists
            WHERE kind = 'basket'),
m AS (SELECT * FROM members WHERE ticker IN (SELECT DISTINCT ticker FROM lr)),
k AS (SELECT list_id, count(*) AS k FROM m GROUP BY list_id),
j AS (SELECT m.list_id, r.date, r.ticker, r.log_return FROM m JOIN lr r ON r.ticker = m.ticker
      WHERE r.log_return IS NOT NULL),
c AS (SELECT j.*, count(*) OVER (PARTITION BY list_id, date) AS c FROM j)
SELECT c.list_id, c.date, c.ticker, c.log_return FROM c JOIN k USING (list_id) WHERE c.c = k.k
"""
    corr = f"""
WITH rm AS ({matrix})
SELECT a.list_id, a.ticker AS ticker_a, b.ticker AS ticker_b,
       CASE WHEN count(*) >= 2 AND var_samp(a.log_return) > 0 AND var_samp(b.log_return) > 0
            THEN covar_samp(a.log_return, b.log_return)
                 / sqrt(var_samp(a.log_return) * var_samp(b.log_return)) END AS corr
FROM rm a JOIN rm b ON a.list_id = b.list_id AND a.date = b.date
GROUP BY a.list_id, a.ticker, b.ticker
"""
    return matrix, corr


# Reference SQL (DuckDB) of the basket return matrix and its correlations over the landed tables.
RETURNS_MATRIX_SQL, CORRELATION_MATRIX_SQL = _basket_sql()


def _return_stats_sql() -> tuple[str, str]:
    from marketspark.operators.indicators import LOG_RETURN_SQL
    r = f"SELECT ticker, log_return FROM ({LOG_RETURN_SQL}) WHERE log_return IS NOT NULL"
    moments = f"""WITH r AS ({r})
SELECT ticker, count(*) AS n, avg(log_return) AS mean, stddev_samp(log_return) AS std,
       CASE WHEN count(*) >= 3 AND stddev_samp(log_return) <> 0 THEN skewness(log_return) END AS skew
FROM r GROUP BY ticker"""
    histogram = f"""WITH r AS ({r}),
mm AS (SELECT ticker, min(log_return) AS lo, max(log_return) AS hi FROM r GROUP BY ticker),
b AS (SELECT r.ticker, lo, hi,
             CASE WHEN hi = lo THEN 1
                  ELSE least(CAST(floor((log_return - lo) / ((hi - lo) / 100)) AS INTEGER) + 1, 100)
             END AS bin
      FROM r JOIN mm USING (ticker))
SELECT ticker, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * (hi - lo) / 100 AS lower,
       lo + bin * (hi - lo) / 100 AS upper, count(*) AS count
FROM b GROUP BY ticker, bin, lo, hi"""
    return moments, histogram


# Reference SQL (DuckDB) of the per-ticker return moments and 100-bin histograms.
RETURN_MOMENTS_SQL, RETURN_HISTOGRAM_SQL = _return_stats_sql()
