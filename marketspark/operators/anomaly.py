"""Anomaly detection: rolling z-scores and per-ticker isolation forests.

The z-score method is a window over each ticker's non-missing returns. The
forest is fitted per ticker inside one grouped pandas task (a ticker's rows
are bounded by its trading days), seeded from a stable hash of (seed,
ticker) so results do not depend on partitioning or task order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import full_rolling, safe_div, series_window, spread_groups
from marketspark.functions.kernels import isolation_forest_scores, stable_seed

FOREST_FEATURES = ["log_return", "vol_21d", "vol_ratio", "rsi_14"]


def zscore_anomalies(returns: DataFrame, window: int = 21, threshold: float = 3.0,
                     key: str = "ticker") -> DataFrame:
    r = returns.where(F.col("log_return").isNotNull()).select(key, "date", "log_return")
    w = series_window(key)
    mean = full_rolling(F.avg, "log_return", w, window)
    std = full_rolling(F.stddev_samp, "log_return", w, window)
    z = safe_div(F.col("log_return") - mean, F.when(std != 0, std))
    return (r.select(key, "date", "log_return", z.alias("zscore"))
            .withColumn("is_anomaly", F.coalesce(F.abs("zscore") > threshold, F.lit(False))))


def top_anomalies(flags: DataFrame, k: int = 10, key: str = "ticker") -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.abs("zscore").desc(), "date")
    return (flags.where("is_anomaly").withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k).select(key, "rank", "date", "log_return", "zscore"))


def anomaly_rate(flags: DataFrame, key: str = "ticker") -> DataFrame:
    return (flags.groupBy(key).agg(F.count(F.lit(1)).alias("days"),
                                   F.count_if("is_anomaly").alias("flagged"))
            .withColumn("pct", 100.0 * F.col("flagged") / F.col("days")))


def recent_anomalies(flags: DataFrame, as_of, days: int = 30, k: int = 10) -> DataFrame:
    d = F.lit(as_of).cast("date")
    return (flags.where(F.col("is_anomaly") & F.col("date").between(F.date_sub(d, days), d))
            .orderBy(F.col("date").desc(), "ticker").limit(k)
            .select("date", "ticker", "log_return", "zscore"))


def isolation_scores(features: DataFrame, n_trees: int = 100, sample: int = 256,
                     seed: int = 42, key: str = "ticker") -> DataFrame:
    """Isolation-forest score per complete row: -2^(-E[h]/c); lower is stranger."""
    rows = features.select(key, "date", *FOREST_FEATURES).dropna(subset=FOREST_FEATURES)

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date").reset_index(drop=True)
        X = pdf[FOREST_FEATURES].to_numpy(dtype="float64")
        rng = np.random.default_rng(stable_seed(seed, pdf[key].iat[0]))
        score = isolation_forest_scores(X, n_trees, sample, rng)
        return pd.DataFrame({key: pdf[key], "date": pdf["date"],
                             "log_return": pdf["log_return"], "score": score})

    return spread_groups(rows, key).groupBy(key).applyInPandas(
        kernel, f"{key} string, date date, log_return double, score double")


def contamination_flags(scores: DataFrame, contamination: float = 0.02,
                        key: str = "ticker", keep=()) -> DataFrame:
    """Rows strictly below the ticker's exact score quantile (linear interpolation).

    The quantile is a window aggregate over the ticker, so the scores cross
    one exchange and are never joined back to themselves.
    """
    q = F.percentile("score", contamination).over(Window.partitionBy(key))
    return (scores.select(key, "date", "score", *keep, q.alias("threshold"))
            .withColumn("is_anomaly", F.col("score") < F.col("threshold"))
            .select(key, "date", "score", "threshold", "is_anomaly", *keep))


def anomaly_log(z_flags: DataFrame, forest_flags: DataFrame | None) -> DataFrame:
    z = z_flags.where("is_anomaly").select("date", "log_return", "ticker",
                                           F.lit("zscore").alias("method"))
    if forest_flags is None:
        return z
    f = forest_flags.where("is_anomaly").select("date", "log_return", "ticker",
                                                F.lit("isolation_forest").alias("method"))
    return z.unionByName(f)


def zscore_sql(returns_sql: str) -> str:
    """Reference SQL (DuckDB) for the z-score flags, given SQL of the returns."""
    frame = "(PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)"
    return f"""
WITH r AS (SELECT ticker, date, log_return FROM ({returns_sql}) WHERE log_return IS NOT NULL),
s AS (SELECT *, CASE WHEN count(log_return) OVER {frame} = 21 THEN avg(log_return) OVER {frame} END AS m,
             CASE WHEN count(log_return) OVER {frame} = 21 THEN stddev_samp(log_return) OVER {frame} END AS sd
      FROM r)
SELECT ticker, date, log_return, CASE WHEN sd <> 0 THEN (log_return - m) / sd END AS zscore,
       coalesce(abs(CASE WHEN sd <> 0 THEN (log_return - m) / sd END) > 3, false) AS is_anomaly
FROM s"""


def _anomaly_sql() -> dict[str, str]:
    from marketspark.operators.indicators import LOG_RETURN_SQL
    z = zscore_sql(LOG_RETURN_SQL)
    return {
        "rate": f"""WITH z AS ({z})
SELECT ticker, count(*) AS days, count(*) FILTER (WHERE is_anomaly) AS flagged,
       100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) AS pct
FROM z GROUP BY ticker""",
        "top": f"""WITH z AS ({z}),
r AS (SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY abs(zscore) DESC, date)
                          AS INTEGER) AS rank, date, log_return, zscore
      FROM z WHERE is_anomaly)
SELECT ticker, rank, date, log_return, zscore FROM r WHERE rank <= 10""",
        "recent": f"""WITH z AS ({z})
SELECT date, ticker, log_return, zscore FROM z
WHERE is_anomaly AND date BETWEEN CAST(DATE '2024-12-31' - INTERVAL 30 DAY AS DATE) AND DATE '2024-12-31'
ORDER BY date DESC, ticker LIMIT 10""",
    }


_ANOMALY_SQL = _anomaly_sql()
# Reference SQL (DuckDB) of the z-score rate, top ten per ticker and newest ten (as of 2024-12-31).
ANOMALY_RATE_SQL = _ANOMALY_SQL["rate"]
TOP_ANOMALIES_SQL = _ANOMALY_SQL["top"]
RECENT_ANOMALIES_SQL = _ANOMALY_SQL["recent"]
