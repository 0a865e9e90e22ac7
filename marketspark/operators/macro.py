"""Macro indicators: landing, business-day calendar, lagged as-of join.

The indicator tables are keyed by (indicator, date). Every fill and lag runs
over ``Window.partitionBy(indicator)``, never over one global window, so the
work spreads by indicator and stays long-form until the final pivot. The
pivoted calendar holds one row per weekday of the covered span; its row count
is checked before it is broadcast to the bar panel, and a regular shuffle
join is used beyond the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import series_window

CORE_INDICATORS = ["CPI", "FedFunds", "Unemployment", "Yield10yr", "M2", "VIX"]
LANDING_START = "2018-01-01"
# Broadcast limit for the weekday calendar (about 38 years of weekdays).
CALENDAR_BROADCAST_ROWS = 10_000


def land_macro(observations: DataFrame, series: DataFrame, start: str = LANDING_START) -> DataFrame:
    """Current vintage per (series, period), parsed, named, from ``start`` on.

    ``max_by`` on realtime_start is a partial aggregate: exact duplicates and
    older vintages collapse map-side. Series missing from the series master
    are dropped by the inner join.
    """
    text = F.trim(F.col("value"))
    current = (observations.where(F.col("obs_date") >= F.lit(start).cast("date"))
               .groupBy("series_id", "obs_date")
               .agg(F.max_by(text, F.col("realtime_start")).alias("value")))
    parsed = current.select(
        "series_id", F.col("obs_date").alias("date"),
        F.when(F.col("value") == ".", F.lit(None).cast("double"))
         .otherwise(F.col("value").try_cast("double")).alias("value"))
    return (parsed.join(series.select("series_id", F.col("name").alias("indicator")), "series_id")
            .select("indicator", "date", "value"))


def macro_wide(long: DataFrame, indicators=CORE_INDICATORS) -> DataFrame:
    """Wide table of the chosen indicators on the union of their dates."""
    return (long.where(F.col("indicator").isin(list(indicators)))
            .groupBy("date").pivot("indicator", list(indicators)).agg(F.first("value")))


def business_day_fill_long(long: DataFrame, indicators=CORE_INDICATORS,
                           extra_weekdays: int = 5) -> DataFrame:
    """(indicator, date, value) on every weekday of the span, filled forward.

    Fill on the union of dates, keep weekdays from the first date to the last
    plus ``extra_weekdays`` weekdays, fill again. A Saturday value survives
    only through a later weekday of the union.
    """
    core = long.where(F.col("indicator").isin(list(indicators)))
    union_dates = core.select("date").distinct()
    names = F.explode(F.array(*[F.lit(i) for i in indicators])).alias("indicator")
    grid = union_dates.select(names, "date")
    w = series_window("indicator")
    step1 = (grid.join(core, ["indicator", "date"], "left")
             .select("indicator", "date",
                     F.last("value", ignorenulls=True).over(
                         w.rowsBetween(Window.unboundedPreceding, 0)).alias("value")))
    span = union_dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    # the last covered day: the extra_weekdays-th weekday after the last date
    ahead = F.filter(F.sequence(F.date_add("hi", 1), F.date_add("hi", extra_weekdays + 4)),
                     lambda d: F.weekday(d) < 5)
    end = F.element_at(ahead, extra_weekdays) if extra_weekdays > 0 else F.col("hi")
    calendar = (span.select(F.explode(F.sequence("lo", end)).alias("date"))
                .where(F.weekday("date") < 5))
    cal = calendar.select(names, "date")
    step2 = cal.join(step1, ["indicator", "date"], "left")
    return step2.select("indicator", "date",
                        F.last("value", ignorenulls=True).over(
                            w.rowsBetween(Window.unboundedPreceding, 0)).alias("value"))


def business_day_fill(long: DataFrame, indicators=CORE_INDICATORS) -> DataFrame:
    """Wide weekday calendar: one row per weekday, one column per indicator."""
    return (business_day_fill_long(long, indicators)
            .groupBy("date").pivot("indicator", list(indicators)).agg(F.first("value")))


def lagged_calendar(long: DataFrame, lag: int = 1, indicators=CORE_INDICATORS) -> DataFrame:
    """The weekday calendar shifted down ``lag`` rows, columns ``{name}_lag{lag}``."""
    filled = business_day_fill_long(long, indicators)
    w = series_window("indicator")
    shifted = filled.select("indicator", "date", F.lag("value", lag).over(w).alias("value"))
    return (shifted.groupBy("date").pivot("indicator", list(indicators)).agg(F.first("value"))
            .select("date", *[F.col(i).alias(f"{i}_lag{lag}") for i in indicators]))


def checked_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint only when ``small`` has at most ``max_rows`` rows."""
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small


def macro_asof_join(bars: DataFrame, long: DataFrame, lag: int = 1,
                    indicators=CORE_INDICATORS) -> DataFrame:
    """Left-join the lagged weekday calendar to every bar on date."""
    cal = lagged_calendar(long, lag, indicators).persist()
    return bars.join(checked_broadcast(cal, CALENDAR_BROADCAST_ROWS), "date", "left") \
        .select(*bars.columns, *[f"{i}_lag{lag}" for i in indicators])


def macro_changes_cols(key: str = "ticker", cpi: str = "CPI_lag1",
                       yld: str = "Yield10yr_lag1", yield_rows: int = 21):
    w = series_window(key)
    prev = F.lag(cpi).over(w)
    return [
        (F.try_divide(F.col(cpi), F.when(prev != 0, prev)) - 1).alias("CPI_mom_change"),
        (F.col(yld) - F.lag(yld, yield_rows).over(w)).alias("yield_21d_change"),
    ]


def macro_by_dates(rows: DataFrame, long: DataFrame, lag: int = 1, yield_rows: int = 21, indicators=CORE_INDICATORS) -> DataFrame:
    """What :func:`macro_asof_join` and :func:`macro_changes_cols` add, for rows that name their own earlier dates.

    ``date_before_1`` and ``date_before_{yield_rows}`` are looked up in the calendar like the date itself, so no
    window passes over the rows.
    """
    calendar = checked_broadcast(lagged_calendar(long, lag, indicators).persist(), CALENDAR_BROADCAST_ROWS)
    cpi, rate = f"CPI_lag{lag}", f"Yield10yr_lag{lag}"
    for column, earlier, name in ((cpi, "date_before_1", "_cpi"), (rate, f"date_before_{yield_rows}", "_rate")):
        rows = rows.join(calendar.select(F.col("date").alias(earlier), F.col(column).alias(name)), earlier, "left").drop(earlier)
    return rows.join(calendar, "date", "left").select(
        "*", (F.try_divide(F.col(cpi), F.when(F.col("_cpi") != 0, F.col("_cpi"))) - 1).alias("CPI_mom_change"),
        (F.col(rate) - F.col("_rate")).alias("yield_21d_change")).drop("_cpi", "_rate")


def vix_regime_col(vix: str = "VIX_lag1", threshold: float = 25.0):
    return F.when(F.coalesce(F.col(vix) > threshold, F.lit(False)), 1).otherwise(0).cast("int")


def resample_monthly(long: DataFrame) -> DataFrame:
    """First non-missing value per indicator and month, labelled by month start."""
    return (long.where(F.col("value").isNotNull())
            .groupBy("indicator", F.trunc("date", "month").alias("ds"))
            .agg(F.min_by("value", "date").alias("y")))


def macro_snapshot(long: DataFrame, vix: str = "VIX") -> DataFrame:
    """Latest non-missing value per indicator (2 decimals, half-even) and fear label."""
    last = (long.where(F.col("value").isNotNull()).groupBy("indicator")
            .agg(F.max_by(F.struct("date", "value"), "date").alias("s"))
            .select("indicator", F.col("s.date").alias("date"), F.bround("s.value", 2).alias("value")))
    # one row per indicator, so a window over the whole table is small
    v = F.max(F.when(F.col("indicator") == vix, F.col("value"))).over(Window.partitionBy())
    fear = (F.when(v > 25, "high fear").when(v < 15, "low fear")
            .when(v.isNotNull(), "neutral"))
    return last.select("indicator", "date", "value", fear.alias("fear"))


# Reference SQL (DuckDB) over macro_observations and macro_series.
MACRO_LANDING_SQL = """
WITH cur AS (
  SELECT series_id, obs_date, arg_max(trim(value), realtime_start) AS value
  FROM macro_observations WHERE obs_date >= DATE '2018-01-01'
  GROUP BY series_id, obs_date
)
SELECT s.name AS indicator, c.obs_date AS date,
       CASE WHEN c.value = '.' THEN NULL ELSE TRY_CAST(c.value AS DOUBLE) END AS value
FROM cur c JOIN macro_series s USING (series_id)
"""

RESAMPLE_MONTHLY_SQL = f"""
SELECT indicator, CAST(date_trunc('month', date) AS DATE) AS ds, arg_min(value, date) AS y
FROM ({MACRO_LANDING_SQL}) WHERE value IS NOT NULL
GROUP BY indicator, date_trunc('month', date)
"""

BUSINESS_DAY_FILL_SQL = f"""
WITH core AS (SELECT * FROM ({MACRO_LANDING_SQL})
              WHERE indicator IN ('CPI','FedFunds','Unemployment','Yield10yr','M2','VIX')),
names AS (SELECT unnest(['CPI','FedFunds','Unemployment','Yield10yr','M2','VIX']) AS indicator),
ud AS (SELECT DISTINCT date FROM core),
s1 AS (
  SELECT n.indicator, ud.date,
         last_value(c.value IGNORE NULLS) OVER (PARTITION BY n.indicator ORDER BY ud.date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
  FROM names n CROSS JOIN ud LEFT JOIN core c ON c.indicator = n.indicator AND c.date = ud.date
),
days AS (
  SELECT CAST(d AS DATE) AS date FROM (SELECT min(date) lo, max(date) hi FROM ud),
    generate_series(lo, hi + INTERVAL 9 DAY, INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5
),
cal AS (
  SELECT date FROM (
    SELECT date, sum(CASE WHEN date > (SELECT max(date) FROM ud) THEN 1 ELSE 0 END)
           OVER (ORDER BY date) AS k FROM days) WHERE k <= 5
),
s3 AS (
  SELECT n.indicator, cal.date,
         last_value(s1.value IGNORE NULLS) OVER (PARTITION BY n.indicator ORDER BY cal.date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
  FROM names n CROSS JOIN cal LEFT JOIN s1 ON s1.indicator = n.indicator AND s1.date = cal.date
)
SELECT date,
  max(value) FILTER (WHERE indicator = 'CPI') AS CPI,
  max(value) FILTER (WHERE indicator = 'FedFunds') AS FedFunds,
  max(value) FILTER (WHERE indicator = 'Unemployment') AS Unemployment,
  max(value) FILTER (WHERE indicator = 'Yield10yr') AS Yield10yr,
  max(value) FILTER (WHERE indicator = 'M2') AS M2,
  max(value) FILTER (WHERE indicator = 'VIX') AS VIX
FROM s3 GROUP BY date
"""

LAGGED_CALENDAR_SQL = f"""
SELECT date,
  lag(CPI) OVER w AS CPI_lag1, lag(FedFunds) OVER w AS FedFunds_lag1,
  lag(Unemployment) OVER w AS Unemployment_lag1, lag(Yield10yr) OVER w AS Yield10yr_lag1,
  lag(M2) OVER w AS M2_lag1, lag(VIX) OVER w AS VIX_lag1
FROM ({BUSINESS_DAY_FILL_SQL}) WINDOW w AS (ORDER BY date)
"""

MACRO_SNAPSHOT_SQL = f"""
WITH last AS (
  SELECT indicator, max(date) AS date, arg_max(value, date) AS raw
  FROM ({MACRO_LANDING_SQL}) WHERE value IS NOT NULL GROUP BY indicator
), v AS (SELECT max(round_even(raw, 2)) FILTER (WHERE indicator = 'VIX') AS vix FROM last)
SELECT indicator, date, round_even(raw, 2) AS value,
  CASE WHEN vix > 25 THEN 'high fear' WHEN vix < 15 THEN 'low fear'
       WHEN vix IS NOT NULL THEN 'neutral' END AS fear
FROM last, v
"""
