"""Technical features over clean bars, every ticker in one pass.

All row-count windows share one specification, ``partitionBy(ticker)
.orderBy(date)``, so Spark plans a single exchange and a single sort for the
whole feature set. Windows count rows, not days, and a rolling value is NULL
until its frame holds ``n`` non-missing values.

The exponential averages (EMA, MACD) are a recurrence that no built-in
window expresses exactly; they run as one grouped pandas pass per ticker,
planned last so it reuses the windows' exchange. A ticker's rows are bounded
by its trading days, so a group always fits one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.functions.columns import full_rolling, safe_div, series_window
from marketspark.operators.cleaning import CLEAN_BARS_SQL

TECHNICAL_COLUMNS = [
    "log_return", "mom_5d", "mom_10d", "mom_21d", "mom_63d", "rsi_14", "atr_14",
    "zscore_63", "vol_5d", "vol_21d", "vol_63d", "macd", "macd_signal", "macd_hist",
    "bb_upper", "bb_mid", "bb_lower", "bb_pct", "dollar_vol", "vol_ratio", "fwd_5d_return",
]
MOMENTUM_PERIODS = (5, 10, 21, 63)
VOL_WINDOWS = (5, 21, 63)


def _w(key: str = "ticker"):
    return series_window(key)


def log_return_col(key: str = "ticker") -> Column:
    """ln(close / previous close); NULL on a series' first row."""
    return F.log(safe_div(F.col("close"), F.lag("close").over(_w(key))))


def momentum_cols(periods=MOMENTUM_PERIODS, key: str = "ticker") -> list[Column]:
    w = _w(key)
    return [(safe_div(F.col("close"), F.lag("close", p).over(w)) - 1).alias(f"mom_{p}d")
            for p in periods]


def rsi_col(window: int = 14, key: str = "ticker") -> Column:
    """RSI on simple rolling means of gains and losses; NULL when loss is 0."""
    w = _w(key)
    d = F.col("close") - F.lag("close").over(w)
    gain = F.when(d.isNotNull(), F.greatest(d, F.lit(0.0)))
    loss = F.when(d.isNotNull(), F.greatest(-d, F.lit(0.0)))
    g = full_rolling(F.avg, gain, w, window)
    lo = full_rolling(F.avg, loss, w, window)
    return 100 - 100 / (1 + safe_div(g, F.when(lo != 0, lo)))


def atr_col(window: int = 14, key: str = "ticker") -> Column:
    """Mean true range; the first row's range is high - low."""
    w = _w(key)
    p = F.lag("close").over(w)
    tr = F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - p),
                    F.abs(F.col("low") - p))
    return full_rolling(F.avg, tr, w, window)


def zscore_col(x: str | Column, window: int, key: str = "ticker") -> Column:
    """(x - rolling mean) / rolling sample std, current row included."""
    w = _w(key)
    x = F.col(x) if isinstance(x, str) else x
    mean = full_rolling(F.avg, x, w, window)
    std = full_rolling(F.stddev_samp, x, w, window)
    return safe_div(x - mean, F.when(std != 0, std))


def bollinger_cols(window: int = 20, n_std: float = 2.0, key: str = "ticker") -> list[Column]:
    w = _w(key)
    mid = full_rolling(F.avg, "close", w, window)
    s = full_rolling(F.stddev_samp, "close", w, window)
    upper, lower = mid + n_std * s, mid - n_std * s
    pct = F.when(s != 0, safe_div(F.col("close") - lower, upper - lower))
    return [upper.alias("bb_upper"), mid.alias("bb_mid"), lower.alias("bb_lower"),
            pct.alias("bb_pct")]


def volume_cols(window: int = 20, key: str = "ticker") -> list[Column]:
    w = _w(key)
    mean_vol = full_rolling(F.avg, "volume", w, window)
    return [(F.col("close") * F.col("volume")).alias("dollar_vol"),
            safe_div(F.col("volume"), F.when(mean_vol != 0, mean_vol)).alias("vol_ratio")]


def forward_return_col(horizon: int = 5, key: str = "ticker") -> Column:
    return safe_div(F.lead("close", horizon).over(_w(key)), F.col("close")) - 1


def rolling_volatility_cols(windows=VOL_WINDOWS, key: str = "ticker") -> list[Column]:
    w = _w(key)
    return [full_rolling(F.stddev_samp, "log_return", w, n).alias(f"vol_{n}d") for n in windows]


def with_log_return(bars: DataFrame, key: str = "ticker") -> DataFrame:
    return bars.withColumn("log_return", log_return_col(key))


def rolling_stats(bars: DataFrame, window: int = 21, key: str = "ticker") -> DataFrame:
    w = _w(key)
    return bars.select(key, "date", "close",
                       full_rolling(F.avg, "close", w, window).alias("roll_mean"),
                       full_rolling(F.stddev_samp, "close", w, window).alias("roll_std"))


def volatility_clustering(returns: DataFrame, window: int = 21, key: str = "ticker") -> DataFrame:
    """|log return| and realised volatility over the non-missing returns."""
    r = returns.where(F.col("log_return").isNotNull())
    w = _w(key)
    return r.select(key, "date", F.abs("log_return").alias("abs_return"),
                    full_rolling(F.stddev_samp, "log_return", w, window).alias("realized_vol"))


# --- exponential averages: grouped recurrence ---------------------------------

def _ema(x: pd.Series, span: int) -> pd.Series:
    """e[0] = x[0]; e[t] = a x[t] + (1 - a) e[t-1], a = 2 / (span + 1)."""
    return x.ewm(span=span, adjust=False).mean()


def ema(bars: DataFrame, span: int = 12, value: str = "close", key: str = "ticker") -> DataFrame:
    """Exponential moving average per series, no warm-up NULLs."""

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        return pd.DataFrame({key: pdf[key], "date": pdf["date"],
                             "ema": _ema(pdf[value].astype("float64"), span)})

    return (bars.select(key, "date", value).groupBy(key)
            .applyInPandas(kernel, f"{key} string, date date, ema double"))


def with_macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9,
              key: str = "ticker") -> DataFrame:
    """Append macd, macd_signal and macd_hist, keeping every other column.

    One grouped pass per ticker; put it after the windows on the same key so
    the plan keeps one exchange.
    """
    out_schema = T.StructType(list(df.schema.fields) + [
        T.StructField(c, T.DoubleType()) for c in ("macd", "macd_signal", "macd_hist")])
    cols = df.columns

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date").reset_index(drop=True)
        close = pdf["close"].astype("float64")
        line = _ema(close, fast) - _ema(close, slow)
        sig = _ema(line, signal)
        pdf["macd"] = line
        pdf["macd_signal"] = sig
        pdf["macd_hist"] = line - sig
        return pdf[cols + ["macd", "macd_signal", "macd_hist"]]

    return df.groupBy(key).applyInPandas(kernel, out_schema)


def window_features(bars: DataFrame, key: str = "ticker") -> DataFrame:
    """The 18 technical columns that are windows, for every bar; Spark computes only those a caller selects.

    Every rolling statistic (count and mean or deviation per frame) is
    computed once as a column and the features are derived from those
    columns, so the window operator evaluates each sliding frame once. All
    windows share one specification, hence one exchange and one sort.
    """
    w = _w(key)
    close = F.col("close")
    prev = F.lag("close").over(w)
    step1 = bars.select(
        *bars.columns,
        F.log(safe_div(close, prev)).alias("log_return"),
        *[(safe_div(close, F.lag("close", p).over(w)) - 1).alias(f"mom_{p}d")
          for p in MOMENTUM_PERIODS],
        (safe_div(F.lead("close", 5).over(w), close) - 1).alias("fwd_5d_return"),
        (close - prev).alias("_d"),
        F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - prev),
                   F.abs(F.col("low") - prev)).alias("_tr"),
    )
    d = F.col("_d")
    step1 = step1.withColumn("_gain", F.when(d.isNotNull(), F.greatest(d, F.lit(0.0)))) \
        .withColumn("_loss", F.when(d.isNotNull(), F.greatest(-d, F.lit(0.0))))

    def roll(x: str, n: int, agg, name: str) -> list[Column]:
        frame = w.rowsBetween(1 - n, 0)
        return [F.count(x).over(frame).alias(f"_n_{name}"), agg(x).over(frame).alias(f"_{name}")]

    stats = step1.select(
        *step1.columns,
        *roll("close", 20, F.avg, "m20"), F.stddev_samp("close").over(w.rowsBetween(-19, 0)).alias("_s20"),
        *roll("close", 63, F.avg, "m63"), F.stddev_samp("close").over(w.rowsBetween(-62, 0)).alias("_s63"),
        *roll("_gain", 14, F.avg, "g14"), F.avg("_loss").over(w.rowsBetween(-13, 0)).alias("_l14"),
        *roll("_tr", 14, F.avg, "tr14"),
        *roll("volume", 20, F.avg, "v20"),
        *[c for n in VOL_WINDOWS for c in roll("log_return", n, F.stddev_samp, f"r{n}")],
    )

    def full(name: str, n: int, col: str | None = None) -> Column:
        return F.when(F.col(f"_n_{name}") == n, F.col(col or f"_{name}"))

    mid, s20 = full("m20", 20), full("m20", 20, "_s20")
    m63, s63 = full("m63", 63), full("m63", 63, "_s63")
    g, lo = full("g14", 14), full("g14", 14, "_l14")
    upper, lower = mid + 2.0 * s20, mid - 2.0 * s20
    mean_vol = full("v20", 20)
    return stats.select(
        *bars.columns, "log_return", *[f"mom_{p}d" for p in MOMENTUM_PERIODS],
        (100 - 100 / (1 + safe_div(g, F.when(lo != 0, lo)))).alias("rsi_14"),
        full("tr14", 14).alias("atr_14"),
        safe_div(close - m63, F.when(s63 != 0, s63)).alias("zscore_63"),
        upper.alias("bb_upper"), mid.alias("bb_mid"), lower.alias("bb_lower"),
        F.when(s20 != 0, safe_div(close - lower, upper - lower)).alias("bb_pct"),
        (close * F.col("volume")).alias("dollar_vol"),
        safe_div(F.col("volume"), F.when(mean_vol != 0, mean_vol)).alias("vol_ratio"),
        "fwd_5d_return",
        *[full(f"r{n}", n).alias(f"vol_{n}d") for n in VOL_WINDOWS],
    )


def rolling_moments(x: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample deviation of each value and the ``n`` - 1 before it; NaN unless all are present.

    Each frame is summed on its own and measured from its first value, so equal values deviate by exactly 0.
    """
    deviation = np.full(len(x), np.nan)
    if len(x) >= n:
        frames = np.lib.stride_tricks.sliding_window_view(x, n)
        apart = frames - frames[:, :1]
        apart -= apart.mean(axis=1, keepdims=True)
        deviation[n - 1:] = np.sqrt(np.einsum("ij,ij->i", apart, apart) / (n - 1))
    return rolling_sum(x, n) / n, deviation


def _technical_values(high: np.ndarray, low: np.ndarray, close: np.ndarray, volume: np.ndarray) -> dict[str, np.ndarray]:
    """The 21 technical columns of one series in date order; NaN where a value is missing."""
    def ratio(a, b):
        return np.divide(a, b, out=np.full(len(a), np.nan), where=b != 0)

    def before(n):
        return np.concatenate([np.full(min(n, len(close)), np.nan), close[:-n]])

    prev = before(1)
    change = close - prev
    with np.errstate(invalid="ignore", divide="ignore"):
        moved = ratio(close, prev)
        out = {"log_return": np.log(np.where(moved > 0, moved, np.nan))}
    out |= {f"mom_{n}d": ratio(close, before(n)) - 1 for n in MOMENTUM_PERIODS}
    gain, loss = (rolling_sum(np.where(np.isnan(change), np.nan, np.maximum(part, 0.0)), 14) / 14 for part in (change, -change))
    out["rsi_14"] = 100 - 100 / (1 + ratio(gain, loss))
    ranges = np.fmax(high - low, np.fmax(np.abs(high - prev), np.abs(low - prev)))
    out["atr_14"] = rolling_sum(ranges, 14) / 14
    mean, deviation = rolling_moments(close, 63)
    out["zscore_63"] = ratio(close - mean, deviation)
    out |= {f"vol_{n}d": rolling_moments(out["log_return"], n)[1] for n in VOL_WINDOWS}
    mid, deviation = rolling_moments(close, 20)
    upper, lower = mid + 2.0 * deviation, mid - 2.0 * deviation
    out |= {"bb_upper": upper, "bb_mid": mid, "bb_lower": lower, "bb_pct": ratio(close - lower, np.where(deviation != 0, upper - lower, 0.0))}
    out["dollar_vol"] = close * volume
    out["vol_ratio"] = ratio(volume, rolling_sum(volume, 20) / 20)
    out["fwd_5d_return"] = ratio(np.concatenate([close[5:], np.full(min(5, len(close)), np.nan)]), close) - 1
    return out


def rolling_sum(x: np.ndarray, n: int) -> np.ndarray:
    """Sum of each value and the ``n`` - 1 before it, oldest first as in a window function; NaN unless all are present."""
    out = np.full(len(x), np.nan)
    if len(x) >= n:
        out[n - 1:] = 0
        for start in range(n):
            out[n - 1:] += x[start:len(x) - n + 1 + start]
    return out


def with_technical(df: DataFrame, key: str = "ticker", columns: Sequence[str] | None = None) -> DataFrame:
    """Append all 21 technical columns, keeping every other column, or give just ``columns`` of these.

    ``columns`` may also name ``date_before_N``, the date of the series' row N places earlier.

    A window function adds up each sliding frame row by row; a grouped pass adds up all frames of a
    series at once, and MACD needs that pass anyway.
    """
    fields = {f.name: f for f in [*df.schema.fields, *(T.StructField(c, T.DoubleType()) for c in TECHNICAL_COLUMNS)]}
    wanted = list(fields) if columns is None else list(columns)
    places = {c: int(c.removeprefix("date_before_")) for c in wanted if c.startswith("date_before_")}
    fields |= {c: T.StructField(c, T.DateType()) for c in places}
    used = {*wanted, key, "date", "high", "low", "close", "volume"}
    df = df.select(*[c for c in df.columns if c in used])
    cols = [c for c in df.columns if c in wanted]

    def kernel(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table["date"]))
        high, low, close, volume = (table[c].to_numpy().astype("float64") for c in ("high", "low", "close", "volume"))
        found = _technical_values(high, low, close, volume)
        close = pd.Series(close)
        line = _ema(close, 12) - _ema(close, 26)
        signal = _ema(line, 9)
        found |= {"macd": line, "macd_signal": signal, "macd_hist": line - signal}
        kept = [pc.if_else(pc.is_nan(c), None, c) if pa.types.is_floating(c.type) else c for c in table.select(cols).columns]
        given, dates = dict(zip(cols, kept)), table["date"].combine_chunks()
        given |= {c: pa.concat_arrays([pa.nulls(min(n, len(dates)), dates.type), dates[:max(0, len(dates) - n)]]) for c, n in places.items()}
        return pa.table([given[c] if c in given else pa.array(found[c], from_pandas=True) for c in wanted], names=wanted)

    return df.groupBy(key).applyInArrow(kernel, T.StructType([fields[c] for c in wanted]))


def technical_features(bars: DataFrame, key: str = "ticker") -> DataFrame:
    """All 21 technical columns for every bar, in one grouped pass."""
    return with_technical(bars, key)


def technical_table(bars: DataFrame, key: str = "ticker") -> DataFrame:
    """technical_features projected to key, date, close and the 21 columns."""
    return technical_features(bars.select(key, "date", "high", "low", "close", "volume"), key) \
        .select(key, "date", "close", *TECHNICAL_COLUMNS)


def _sql_over(clean_sql: str, select: str) -> str:
    return f"WITH clean AS ({clean_sql})\n{select}"


def indicator_sql(clean_sql: str) -> dict[str, str]:
    """Reference SQL (DuckDB) for the window features, given SQL of the clean bars."""
    w = "WINDOW w AS (PARTITION BY ticker ORDER BY date)"

    def roll(expr: str, agg: str, n: int, src: str = "") -> str:
        frame = f"(PARTITION BY ticker ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        return (f"CASE WHEN count({expr}) OVER {frame} = {n} "
                f"THEN {agg}({expr}) OVER {frame} END")

    lr = f"""WITH clean AS ({clean_sql}),
lr AS (SELECT ticker, date, close, high, low, volume,
              ln(close / lag(close) OVER w) AS log_return FROM clean {w})"""
    out = {}
    out["log_return"] = f"{lr}\nSELECT ticker, date, close, log_return FROM lr"
    out["momentum"] = _sql_over(clean_sql, "SELECT ticker, date, " + ", ".join(
        f"close / lag(close, {p}) OVER w - 1 AS mom_{p}d" for p in MOMENTUM_PERIODS)
        + f" FROM clean {w}")
    out["rsi"] = _sql_over(clean_sql, f"""
, d AS (SELECT ticker, date, close - lag(close) OVER w AS d FROM clean {w}),
gl AS (SELECT ticker, date, CASE WHEN d > 0 THEN d WHEN d IS NOT NULL THEN 0 END AS gain,
              CASE WHEN d < 0 THEN -d WHEN d IS NOT NULL THEN 0 END AS loss FROM d),
m AS (SELECT ticker, date, {roll('gain', 'avg', 14)} AS g, {roll('loss', 'avg', 14)} AS l FROM gl)
SELECT ticker, date, CASE WHEN l <> 0 THEN 100 - 100 / (1 + g / l) END AS rsi_14 FROM m""")
    out["atr"] = _sql_over(clean_sql, f"""
, t AS (SELECT ticker, date,
   list_max([high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)]) AS tr
   FROM clean {w})
SELECT ticker, date, {roll('tr', 'avg', 14)} AS atr_14 FROM t""")
    out["bollinger"] = _sql_over(clean_sql, f"""
, b AS (SELECT ticker, date, close, {roll('close', 'avg', 20)} AS mid,
              {roll('close', 'stddev_samp', 20)} AS s FROM clean)
SELECT ticker, date, mid + 2 * s AS bb_upper, mid AS bb_mid, mid - 2 * s AS bb_lower,
       CASE WHEN s <> 0 THEN (close - (mid - 2 * s)) / ((mid + 2 * s) - (mid - 2 * s)) END AS bb_pct
FROM b""")
    out["rolling_zscore"] = _sql_over(clean_sql, f"""
, b AS (SELECT ticker, date, close, {roll('close', 'avg', 63)} AS m,
              {roll('close', 'stddev_samp', 63)} AS s FROM clean)
SELECT ticker, date, CASE WHEN s <> 0 THEN (close - m) / s END AS zscore_63 FROM b""")
    out["rolling_volatility"] = f"""{lr}
SELECT ticker, date, {roll('log_return', 'stddev_samp', 5)} AS vol_5d,
       {roll('log_return', 'stddev_samp', 21)} AS vol_21d,
       {roll('log_return', 'stddev_samp', 63)} AS vol_63d FROM lr"""
    out["volume_features"] = _sql_over(clean_sql, f"""
, v AS (SELECT ticker, date, close, volume, {roll('volume', 'avg', 20)} AS mv FROM clean)
SELECT ticker, date, close * volume AS dollar_vol,
       CASE WHEN mv <> 0 THEN volume / mv END AS vol_ratio FROM v""")
    out["forward_return"] = _sql_over(
        clean_sql, f"SELECT ticker, date, lead(close, 5) OVER w / close - 1 AS fwd_5d_return FROM clean {w}")
    out["rolling_stats"] = _sql_over(clean_sql, f"""
SELECT ticker, date, close, {roll('close', 'avg', 21)} AS roll_mean,
       {roll('close', 'stddev_samp', 21)} AS roll_std FROM clean""")
    out["volatility_clustering"] = f"""{lr},
r AS (SELECT * FROM lr WHERE log_return IS NOT NULL)
SELECT ticker, date, abs(log_return) AS abs_return,
       {roll('log_return', 'stddev_samp', 21)} AS realized_vol FROM r"""
    return out


_INDICATOR_SQL = indicator_sql(CLEAN_BARS_SQL)
# Reference SQL (DuckDB) of each window feature over the landed price_bars.
LOG_RETURN_SQL = _INDICATOR_SQL["log_return"]
MOMENTUM_SQL = _INDICATOR_SQL["momentum"]
RSI_SQL = _INDICATOR_SQL["rsi"]
ATR_SQL = _INDICATOR_SQL["atr"]
BOLLINGER_SQL = _INDICATOR_SQL["bollinger"]
ROLLING_ZSCORE_SQL = _INDICATOR_SQL["rolling_zscore"]
ROLLING_VOLATILITY_SQL = _INDICATOR_SQL["rolling_volatility"]
VOLUME_FEATURES_SQL = _INDICATOR_SQL["volume_features"]
FORWARD_RETURN_SQL = _INDICATOR_SQL["forward_return"]
ROLLING_STATS_SQL = _INDICATOR_SQL["rolling_stats"]
VOLATILITY_CLUSTERING_SQL = _INDICATOR_SQL["volatility_clustering"]
