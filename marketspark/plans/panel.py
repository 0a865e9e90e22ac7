"""Shared derivations from a folder of landed tables.

Each function reads the tables it needs with declared schemas and returns a
lazy DataFrame; callers compose them, and Catalyst prunes columns and pushes
filters down to the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators import cleaning, evaluation, indicators, macro, validation
from marketspark.sources import tables

FEATURE_MATRIX_COLUMNS = (
    ["ticker", "date", "open", "high", "low", "close", "volume"]
    + indicators.TECHNICAL_COLUMNS
    + [f"{i}_lag1" for i in macro.CORE_INDICATORS]
    + ["CPI_mom_change", "yield_21d_change", "vix_high_regime"]
)


def newest_bars(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.newest_bars(tables.price_bars(spark, folder))


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_bars(tables.price_bars(spark, folder))


def returns(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars with their log return."""
    return indicators.with_log_return(clean_bars(spark, folder))


def listed_returns(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Log returns of the tickers on watch lists of one kind; other bars are dropped before the cleaning."""
    listed = (tables.watchlists(spark, folder).where(F.col("kind") == kind)
              .select(cleaning.normalize_ticker(F.col("ticker")).alias("listed")).distinct())
    bars = tables.price_bars(spark, folder)
    bars = bars.join(listed, cleaning.normalize_ticker(bars["ticker"]) == F.col("listed"), "left_semi")
    return indicators.with_log_return(cleaning.clean_bars(bars))


def macro_long(spark: SparkSession, folder: str) -> DataFrame:
    return macro.land_macro(tables.macro_observations(spark, folder),
                            tables.macro_series(spark, folder))


def window_matrix(clean: DataFrame, macro_rows: DataFrame, lag: int = 1) -> DataFrame:
    """The feature matrix without MACD: no Python pass, and only the columns a caller selects are computed."""
    tech = indicators.window_features(
        clean.select("ticker", "date", "open", "high", "low", "close", "volume"))
    return _with_macro(tech, macro_rows, lag)


def _with_macro(bars: DataFrame, macro_rows: DataFrame, lag: int) -> DataFrame:
    joined = macro.macro_asof_join(bars, macro_rows, lag)
    full = joined.select(*joined.columns, *macro.macro_changes_cols())
    return full.withColumn("vix_high_regime", macro.vix_regime_col())


def build_feature_matrix(clean: DataFrame, macro_rows: DataFrame, lag: int = 1, columns: Sequence[str] = FEATURE_MATRIX_COLUMNS) -> DataFrame:
    """Technical features, lagged macro columns, macro changes and the VIX regime, or those of them in ``columns``.

    The technical pass runs on the partitioning of the clean bars; macro values join its rows by date, so they
    do not pass through it.
    """
    own = [c for c in ["ticker", "date", "open", "high", "low", "close", "volume", *indicators.TECHNICAL_COLUMNS] if c in {"date", *columns}]
    tech = indicators.with_technical(clean, columns=[*own, "date_before_1", "date_before_21"])
    return macro.macro_by_dates(tech, macro_rows, lag).withColumn("vix_high_regime", macro.vix_regime_col()).select(*columns)


def feature_matrix(spark: SparkSession, folder: str, columns: Sequence[str] = FEATURE_MATRIX_COLUMNS) -> DataFrame:
    return build_feature_matrix(clean_bars(spark, folder), macro_long(spark, folder), columns=columns)


def model_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The columns of the feature matrix that models read; no others pass between Spark and the grouped pass."""
    return feature_matrix(spark, folder, ["ticker", "date", *validation.FEATURES, validation.LABEL])


def current_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.current_predictions(tables.model_predictions(spark, folder))


def comparison(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.model_comparison(current_predictions(spark, folder))
