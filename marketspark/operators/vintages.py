"""The publication history of macro indicators: what was known on a day, and what was revised later.

A vintage is one publication day of a (series, period). Copies of a row count once, and the
order in which rows were loaded does not matter.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.operators.macro import CALENDAR_BROADCAST_ROWS, CORE_INDICATORS, LANDING_START, checked_broadcast

DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def published_number(text: str = "value") -> Column:
    """A published text as a number; null if it states none, such as ``.`` for not available."""
    trimmed = F.trim(F.col(text))
    number = F.when(trimmed.rlike(DECIMAL), trimmed.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def revision_audit(observations: DataFrame) -> DataFrame:
    """Per (series, period): its vintages, their first and last day, the current value and the last change.

    The vintages of one period are one small set, deduplicated before the shuffle.
    """
    vintage = F.struct(F.col("realtime_start").alias("day"), published_number().alias("number"))
    found = observations.groupBy("series_id", "obs_date").agg(F.array_sort(F.collect_set(vintage)).alias("v"))
    return found.select(
        "series_id", "obs_date", F.size("v").cast("bigint").alias("vintages"), F.col("v")[0]["day"].alias("first_published"),
        F.element_at("v", -1)["day"].alias("last_published"), F.element_at("v", -1)["number"].alias("current_value"),
        (F.element_at("v", -1)["number"] - F.try_element_at("v", F.lit(-2))["number"]).alias("revision"))


KNOWN_SCHEMA = "indicator string, known_from date, value double"


def known_values(observations: DataFrame, series: DataFrame, indicators=CORE_INDICATORS, start: str = LANDING_START) -> DataFrame:
    """(indicator, known_from, value): the newest period's value as known from each publication day on.

    A period counts with its latest vintage of that day, and is passed over while that states no
    number. One group holds the vintages of one indicator, as many as its publications.
    """
    named = series.where(F.col("name").isin(list(indicators))).select("series_id", F.col("name").alias("indicator"))
    vintages = (observations.where(F.col("obs_date") >= F.lit(start).cast("date")).join(F.broadcast(named), "series_id")
                .select("indicator", "obs_date", "realtime_start", published_number().alias("number")).distinct())

    def sweep(pdf: pd.DataFrame) -> pd.DataFrame:
        current: dict = {}
        newest: list = []
        rows = []
        for day, published in pdf.sort_values("realtime_start").groupby("realtime_start"):
            for period, number in zip(published["obs_date"], published["number"]):
                current[period] = number
                if number == number:
                    heapq.heappush(newest, (-period.toordinal(), period))
            while newest and current[newest[0][1]] != current[newest[0][1]]:
                heapq.heappop(newest)
            rows.append((pdf["indicator"].iloc[0], day, current[newest[0][1]] if newest else None))
        return pd.DataFrame(rows, columns=["indicator", "known_from", "value"])

    return vintages.groupBy("indicator").applyInPandas(sweep, KNOWN_SCHEMA)


def point_in_time_join(bars: DataFrame, known: DataFrame, indicators=CORE_INDICATORS) -> DataFrame:
    """``bars`` with a column ``{indicator}_known``: the value that was public on each bar's date.

    Every span between two publication days is spread over its days, so the join is on equal dates.
    """
    last = bars.agg(F.max("date")).scalar()
    after = F.lead("known_from").over(Window.partitionBy("indicator").orderBy("known_from"))
    until = F.coalesce(F.date_sub(after, 1), F.greatest(last, F.col("known_from")))
    spans = known.select("indicator", "value", "known_from", until.alias("until"))
    days = spans.select("indicator", "value", F.explode(F.sequence("known_from", "until")).alias("date"))
    wide = days.groupBy("date").pivot("indicator", list(indicators)).agg(F.first("value"))
    calendar = wide.select("date", *[F.col(i).alias(f"{i}_known") for i in indicators])
    return bars.join(checked_broadcast(calendar, CALENDAR_BROADCAST_ROWS), "date", "left").select(
        *bars.columns, *[f"{i}_known" for i in indicators])


# Reference SQL (DuckDB) over macro_observations and macro_series.
NUMBER_SQL = "CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END"

REVISION_AUDIT_SQL = f"""
WITH v AS (SELECT DISTINCT series_id, obs_date, realtime_start, {NUMBER_SQL} AS number FROM macro_observations),
ranked AS (
  SELECT *, lag(number) OVER w AS before, row_number() OVER (PARTITION BY series_id, obs_date ORDER BY realtime_start DESC) AS back
  FROM v WINDOW w AS (PARTITION BY series_id, obs_date ORDER BY realtime_start)
)
SELECT series_id, obs_date, count(*) AS vintages, min(realtime_start) AS first_published, max(realtime_start) AS last_published,
       max(number) FILTER (WHERE back = 1) AS current_value, max(number - before) FILTER (WHERE back = 1) AS revision
FROM ranked GROUP BY series_id, obs_date
"""


def point_in_time_sql(bars_sql: str) -> str:
    """Each bar date against all vintages public by then, for bars given as SQL."""
    columns = ", ".join(f"max(number) FILTER (WHERE indicator = '{i}') AS {i}_known" for i in CORE_INDICATORS)
    return f"""
WITH bars AS ({bars_sql}),
days AS (SELECT DISTINCT date FROM bars),
v AS (SELECT DISTINCT s.name AS indicator, obs_date, realtime_start, {NUMBER_SQL} AS number
      FROM macro_observations JOIN macro_series s USING (series_id) WHERE obs_date >= DATE '{LANDING_START}'),
newest AS (
  SELECT date, indicator, obs_date, number FROM days JOIN v ON realtime_start <= date
  QUALIFY row_number() OVER (PARTITION BY date, indicator, obs_date ORDER BY realtime_start DESC) = 1
),
known AS (
  SELECT date, indicator, number FROM newest WHERE number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date, indicator ORDER BY obs_date DESC) = 1
),
wide AS (SELECT date, {columns} FROM known GROUP BY date)
SELECT ticker, bars.date, {', '.join(f'{i}_known' for i in CORE_INDICATORS)} FROM bars LEFT JOIN wide ON bars.date = wide.date
"""
