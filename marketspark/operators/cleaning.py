"""Landed vendor bars to one valid, gap-filled bar per ticker and trading day.

Pipeline (``clean_bars``)::

    normalize      ticker upper-cased and trimmed, trading date = local date of
                   ts in the exchange zone, NaN -> NULL
    newest_bars    per (ticker, date) the row of the newest delivery
                   (latest received_at, then highest delivery_id)
    valid_close    close present and above 0 (close is never filled)
    forward_fill   open/high/low/volume take the last earlier non-null value
    drop thin      tickers with fewer than 252 valid rows go

Scale notes: the newest-delivery step is a hash aggregate on (ticker, date)
with map-side partial aggregation, so the many re-deliveries of a hot ticker
are spread over all of its dates and collapse before the exchange. After it a
ticker holds at most one row per calendar day, so the per-ticker windows that
follow work on calendar-bounded groups and share one exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import forward_filled, local_date, nan_to_null, series_window
from marketspark.operators.macro import checked_broadcast

BAR_VALUES = ["open", "high", "low", "close", "volume", "dividend", "split_ratio"]
CLEAN_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume",
                 "dividend", "split_ratio"]
MIN_ROWS = 252
# Broadcast limit for per-ticker tables (one row per ticker).
TICKER_BROADCAST_ROWS = 1_000_000


def normalize_ticker(c: Column) -> Column:
    """Symbols as typed or delivered -> canonical upper-case, trimmed."""
    return F.upper(F.trim(c))


def normalize(raw: DataFrame) -> DataFrame:
    """Canonical ticker, local trading date and NULL for NaN values."""
    return raw.select(
        normalize_ticker(F.col("ticker")).alias("ticker"),
        local_date("ts", "tz").alias("date"),
        *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close"]],
        F.col("volume"),
        nan_to_null("dividend").alias("dividend"),
        nan_to_null("split_ratio").alias("split_ratio"),
        "delivery_id", "received_at",
    )


def newest_bars(raw: DataFrame) -> DataFrame:
    """One row per (ticker, date): the values of the newest delivery.

    ``max_by`` over the (received_at, delivery_id) struct is a partial
    aggregate, so exact duplicates and superseded copies are dropped map-side.
    """
    vals = BAR_VALUES + ["delivery_id", "received_at"]
    best = (normalize(raw).groupBy("ticker", "date")
            .agg(F.max_by(F.struct(*[F.col(c) for c in vals]),
                          F.struct("received_at", "delivery_id")).alias("b")))
    return best.select("ticker", "date", *[F.col("b")[c].alias(c) for c in vals])


def is_valid_close() -> Column:
    return F.coalesce(F.col("close") > 0, F.lit(False))


def valid_close(newest: DataFrame) -> DataFrame:
    """Bars whose close is present and positive."""
    return newest.where(is_valid_close())


def forward_fill(bars: DataFrame, columns=("open", "high", "low", "volume"),
                 key: str = "ticker") -> DataFrame:
    """Carry each column's last non-null value forward within a series."""
    w = series_window(key)
    return bars.select(*[forward_filled(c, w).alias(c) if c in columns else F.col(c)
                         for c in bars.columns])


def series_sizes(valid: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Tickers with at least ``min_rows`` valid bars, with their count."""
    return (valid.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_rows))


def clean_from_newest(newest: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """valid_close -> forward fill -> thin-series drop on one ticker exchange."""
    w = series_window("ticker")
    per_ticker = Window.partitionBy("ticker")
    filled = valid_close(newest).select(
        "ticker", "date",
        *[forward_filled(c, w).alias(c) for c in ["open", "high", "low"]],
        "close",
        forward_filled("volume", w).alias("volume"),
        "dividend", "split_ratio",
        F.count(F.lit(1)).over(per_ticker).alias("_n"),
    )
    return filled.where(F.col("_n") >= min_rows).select(*CLEAN_COLUMNS)


def clean_bars(raw: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Landed vendor rows -> one valid, gap-filled bar per ticker and day."""
    return clean_from_newest(newest_bars(raw), min_rows)


def tag_rejections(raw: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Every landed row with a ``reason``: NULL if it is the kept clean bar.

    Reasons: ``duplicate`` (an exact second copy of the winning row),
    ``superseded`` (a newer delivery exists for its ticker and day),
    ``invalid_close`` (winning row with NULL, NaN, zero or negative close),
    ``thin_series`` (its ticker has fewer than ``min_rows`` valid days).
    The ranking window is keyed by (ticker, date), so a hot ticker's
    re-deliveries spread over all of its days.
    """
    base = raw.select(
        normalize_ticker(F.col("ticker")).alias("ticker"),
        local_date("ts", "tz").alias("date"),
        *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close"]],
        "volume", *[nan_to_null(c).alias(c) for c in ["dividend", "split_ratio"]], "delivery_id", "received_at", "source_file")
    by_day = Window.partitionBy("ticker", "date").orderBy(
        F.col("received_at").desc(), F.col("delivery_id").desc())
    ranked = base.withColumn("_rk", F.row_number().over(by_day)) \
        .withColumn("_top", F.first(F.struct("received_at", "delivery_id")).over(by_day))
    winner = F.col("_rk") == 1
    same_delivery = (F.col("_top.received_at") == F.col("received_at")) & \
        (F.col("_top.delivery_id") == F.col("delivery_id"))
    valid = winner & is_valid_close()
    ranked = ranked.withColumn("_valid", valid)
    # Valid days per ticker: a partial aggregate, so a hot ticker's raw rows
    # are counted map-side; the per-ticker table (one row per ticker) is
    # attached by a broadcast under a checked row limit.
    per_ticker = ranked.where("_valid").groupBy("ticker").agg(F.count(F.lit(1)).alias("_n_valid"))
    tagged = ranked.join(checked_broadcast(per_ticker, TICKER_BROADCAST_ROWS), "ticker", "left")
    n_valid = F.coalesce(F.col("_n_valid"), F.lit(0))
    return tagged.select(
        *base.columns,
        F.when(~winner & same_delivery, F.lit("duplicate"))
         .when(~winner, F.lit("superseded"))
         .when(~is_valid_close(), F.lit("invalid_close"))
         .when(n_valid < min_rows, F.lit("thin_series"))
         .alias("reason"))


def cleaning_audit(newest: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """One row of counts before and after cleaning.

    Built from one per-ticker aggregate, then a global aggregate over the
    per-ticker rows, so no bar is moved twice.
    """
    per = (newest.groupBy("ticker")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_if(is_valid_close()).alias("valid")))
    kept = F.col("valid") >= min_rows
    return per.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum(F.when(kept, F.col("valid"))), F.lit(0)).cast("bigint").alias("rows_after"),
        F.coalesce(F.sum(F.col("rows") - F.col("valid")), F.lit(0)).cast("bigint")
        .alias("rows_invalid_close"),
        F.count_if((F.col("valid") > 0) & ~kept).cast("bigint").alias("tickers_dropped"),
        F.count_if(kept).cast("bigint").alias("tickers_remaining"),
    )


def coverage_report(newest: DataFrame, min_rows: int = MIN_ROWS,
                    max_null_pct: float = 5.0) -> DataFrame:
    """Raw coverage per ticker: rows, date range, % missing close and a grade."""
    return (newest.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("date").alias("start"),
                 F.max("date").alias("end"),
                 (F.count_if(F.col("close").isNull()) * 100.0 / F.count(F.lit(1)))
                 .alias("null_pct"))
            .withColumn("ok", (F.col("n") >= min_rows) & (F.col("null_pct") < max_null_pct)))


def dataset_summary(clean: DataFrame) -> DataFrame:
    """Ticker count, row count and date range of a clean panel."""
    return clean.agg(F.count_distinct("ticker").alias("tickers"),
                     F.count(F.lit(1)).alias("rows"),
                     F.min("date").alias("first_date"),
                     F.max("date").alias("last_date"))


def slice_panel(panel: DataFrame, ticker: str, start, end) -> DataFrame:
    """One ticker between two inclusive dates, in date order."""
    t = ticker.strip().upper()
    return (panel.where((F.col("ticker") == F.lit(t))
                        & F.col("date").between(F.lit(start).cast("date"),
                                                F.lit(end).cast("date")))
            .orderBy("date"))


# Reference SQL (DuckDB) for the cleaning steps, over the landed ``price_bars``.
NEWEST_BARS_SQL = """
WITH norm AS (
  SELECT upper(trim(ticker)) AS ticker,
         CAST(timezone(tz, ts) AS DATE) AS date,
         CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE high END AS high,
         CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE low END AS low,
         CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE close END AS close,
         volume, dividend, split_ratio, delivery_id, received_at
  FROM price_bars
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
                               ORDER BY received_at DESC, delivery_id DESC) AS rk
  FROM norm
)
SELECT ticker, date, open, high, low, close, volume, dividend, split_ratio
FROM ranked WHERE rk = 1
"""

CLEAN_BARS_SQL = f"""
WITH newest AS ({NEWEST_BARS_SQL}),
valid AS (SELECT * FROM newest WHERE close > 0),
filled AS (
  SELECT ticker, date,
    last_value(open IGNORE NULLS) OVER w AS open,
    last_value(high IGNORE NULLS) OVER w AS high,
    last_value(low IGNORE NULLS) OVER w AS low,
    close,
    last_value(volume IGNORE NULLS) OVER w AS volume,
    dividend, split_ratio,
    count(*) OVER (PARTITION BY ticker) AS n
  FROM valid
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT ticker, date, open, high, low, close, volume, dividend, split_ratio
FROM filled WHERE n >= 252
"""

VALID_CLOSE_SQL = f"""
SELECT ticker, date, close FROM ({NEWEST_BARS_SQL}) WHERE close > 0
"""

FORWARD_FILL_SQL = f"""
SELECT ticker, date,
  last_value(open IGNORE NULLS) OVER w AS open,
  last_value(high IGNORE NULLS) OVER w AS high,
  last_value(low IGNORE NULLS) OVER w AS low,
  last_value(volume IGNORE NULLS) OVER w AS volume
FROM ({NEWEST_BARS_SQL}) WHERE close > 0
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DROP_THIN_SERIES_SQL = f"""
SELECT ticker, count(*) AS n FROM ({NEWEST_BARS_SQL}) WHERE close > 0
GROUP BY ticker HAVING count(*) >= 252
"""

CLEANING_AUDIT_SQL = f"""
WITH per AS (
  SELECT ticker, count(*) AS rows, count(*) FILTER (WHERE close > 0) AS valid
  FROM ({NEWEST_BARS_SQL}) GROUP BY ticker
)
SELECT CAST(sum(rows) AS BIGINT) AS rows_before,
       CAST(coalesce(sum(valid) FILTER (WHERE valid >= 252), 0) AS BIGINT) AS rows_after,
       CAST(sum(rows - valid) AS BIGINT) AS rows_invalid_close,
       CAST(count(*) FILTER (WHERE valid > 0 AND valid < 252) AS BIGINT) AS tickers_dropped,
       CAST(count(*) FILTER (WHERE valid >= 252) AS BIGINT) AS tickers_remaining
FROM per
"""

COVERAGE_REPORT_SQL = f"""
SELECT ticker, count(*) AS n, min(date) AS start, max(date) AS "end",
       100.0 * count(*) FILTER (WHERE close IS NULL) / count(*) AS null_pct,
       count(*) >= 252 AND 100.0 * count(*) FILTER (WHERE close IS NULL) / count(*) < 5 AS ok
FROM ({NEWEST_BARS_SQL}) GROUP BY ticker
"""

DATASET_SUMMARY_SQL = f"""
SELECT count(DISTINCT ticker) AS tickers, count(*) AS rows,
       min(date) AS first_date, max(date) AS last_date
FROM ({CLEAN_BARS_SQL})
"""

SCAN_PANEL_SQL = f"""
SELECT ticker, date, open, high, low, close, volume FROM ({CLEAN_BARS_SQL})
ORDER BY ticker, date
"""

SLICE_PANEL_SQL = f"""
SELECT ticker, date, open, high, low, close, volume FROM ({CLEAN_BARS_SQL})
WHERE ticker = 'QZXV' AND date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
ORDER BY date
"""
