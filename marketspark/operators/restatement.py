"""Stored bars that follow restated history: what changed per ticker, and versions of the changed tickers.

The store is a folder of versions. Each holds all bars of the tickers that changed in one run,
and its change log says which; a ticker's current bars are those of its newest version. So
unchanged tickers are never written again, written files never change, and a run that stops
half-way leaves the table as it was, because its log is written last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators.cleaning import BAR_VALUES, CLEAN_COLUMNS, TICKER_BROADCAST_ROWS
from marketspark.operators.macro import checked_broadcast
from marketspark.sources import store

CHANGE_COLUMNS = ["ticker", "added", "revised", "removed", "unchanged", "first_change"]


def compare_bars(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per ticker of either table: bars added, revised, removed and unchanged, and the first changed date.

    Two missing values are equal; any other difference counts.
    """
    def side(bars: DataFrame, name: str) -> DataFrame:
        return bars.select("ticker", "date", F.struct(*BAR_VALUES).alias(name))

    both = side(old, "old").join(side(new, "new"), ["ticker", "date"], "full")
    before, after = F.col("old").isNotNull(), F.col("new").isNotNull()
    same = F.col("old").eqNullSafe(F.col("new"))
    return both.groupBy("ticker").agg(
        F.count_if(after & ~before).alias("added"), F.count_if(before & after & ~same).alias("revised"),
        F.count_if(before & ~after).alias("removed"), F.count_if(same).alias("unchanged"),
        F.min(F.when(~same, F.col("date"))).alias("first_change"))


def stored_bars(spark: SparkSession, base: str) -> DataFrame:
    """The current bars of a store; a ticker without any left is absent."""
    newest = (spark.read.parquet(f"{base}/changes").where(F.col("first_change").isNotNull())
              .groupBy("ticker").agg(F.max("version").alias("version")))
    bars = spark.read.parquet(f"{base}/bars")
    return bars.join(checked_broadcast(newest, TICKER_BROADCAST_ROWS), ["ticker", "version"], "left_semi").select(*CLEAN_COLUMNS)


def next_version(spark: SparkSession, base: str) -> int:
    """The number of finished runs."""
    version = 0
    while store.is_written(spark, f"{base}/changes/version={version}"):
        version += 1
    return version


def write_version(spark: SparkSession, base: str, changes: DataFrame, bars: DataFrame) -> DataFrame:
    """Write the changed tickers' bars, then the change log that makes them current; returns the log."""
    version = next_version(spark, base)
    store.write_stage(bars, f"{base}/bars/version={version}")
    store.write_stage(changes.select(*CHANGE_COLUMNS), f"{base}/changes/version={version}")
    return spark.read.parquet(f"{base}/changes/version={version}").select(*CHANGE_COLUMNS)
