"""Sector returns from clean bars and today's listings, and how they move with the benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import series_window, trailing
from marketspark.operators.cleaning import CLEAN_BARS_SQL, TICKER_BROADCAST_ROWS
from marketspark.operators.macro import CALENDAR_BROADCAST_ROWS, checked_broadcast

CORRELATION_ROWS = 63


def sector_rollup(clean: DataFrame, listings: DataFrame, rows: int = CORRELATION_ROWS) -> DataFrame:
    """Per (sector, date): members, their plain mean return, the benchmark's, and the rolling correlation of both.

    The mean is a partial aggregate, so a sector with most tickers costs no more than others after
    it; the correlation then works on one row per sector and date. It covers the last ``rows`` rows
    on which both returns exist, and is null where one of them is constant.
    """
    close = F.col("close")
    returns = clean.select("ticker", "date", (F.try_divide(close, F.lag(close).over(series_window("ticker"))) - 1).alias("r"))
    groups = listings.select("ticker", F.coalesce("is_benchmark", F.lit(False)).alias("is_benchmark"), "sector")
    groups = groups.where(F.col("is_benchmark") | F.col("sector").isNotNull())
    named = returns.where(F.col("r").isNotNull()).join(checked_broadcast(groups, TICKER_BROADCAST_ROWS), "ticker")
    daily = (named.groupBy("date", F.when(~F.col("is_benchmark"), F.col("sector")).alias("sector"))
             .agg(F.count("r").alias("members"), F.avg("r").alias("sector_return")))
    benchmark = named.where("is_benchmark").groupBy("date").agg(F.avg("r").alias("benchmark_return"))
    joined = daily.where(F.col("sector").isNotNull()).join(checked_broadcast(benchmark, CALENDAR_BROADCAST_ROWS), "date", "left")
    x, y = F.col("sector_return"), F.col("benchmark_return")
    frame = trailing(Window.partitionBy("sector", y.isNotNull()).orderBy("date"), rows)
    spread = F.stddev_pop(x).over(frame) * F.stddev_pop(y).over(frame)
    together = F.try_divide(F.covar_pop(x, y).over(frame), spread)
    return joined.select("sector", "date", "members", "sector_return", "benchmark_return",
                         F.when(F.count(y).over(frame) == rows, together).alias("corr_63"))


# Reference SQL (DuckDB) over price_bars and listings.
SECTOR_ROLLUP_SQL = f"""
WITH r AS (SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS r FROM ({CLEAN_BARS_SQL})),
b AS (SELECT date, avg(r) AS benchmark_return FROM r JOIN listings USING (ticker) WHERE is_benchmark AND r IS NOT NULL GROUP BY date),
s AS (SELECT l.sector, date, count(*) AS members, avg(r) AS sector_return FROM r JOIN listings l USING (ticker)
      WHERE r IS NOT NULL AND l.sector IS NOT NULL AND NOT l.is_benchmark GROUP BY l.sector, date),
j AS (SELECT s.*, benchmark_return, benchmark_return IS NOT NULL AS paired FROM s LEFT JOIN b USING (date))
SELECT sector, date, members, sector_return, benchmark_return,
       CASE WHEN paired AND count(*) OVER w = {CORRELATION_ROWS} THEN corr(sector_return, benchmark_return) OVER w END AS corr_63
FROM j WINDOW w AS (PARTITION BY sector, paired ORDER BY date ROWS BETWEEN {CORRELATION_ROWS - 1} PRECEDING AND CURRENT ROW)
"""
