"""Declared schemas and readers for the landed tables.

Every reader takes the folder that holds the tables as an argument and reads
``{folder}/{name}.parquet`` with an explicit schema, so a schema drift in a
landed file fails loudly instead of being inferred away, and column pruning
and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("tz", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividend", T.DoubleType()),
    T.StructField("split_ratio", T.DoubleType()),
    T.StructField("delivery_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

LISTINGS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("tz", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("is_benchmark", T.BooleanType()),
    T.StructField("description", T.StringType()),
])

MACRO_SERIES = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("notes", T.StringType()),
])

MACRO_OBSERVATIONS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("value", T.StringType()),
    T.StructField("realtime_start", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
])

WATCHLISTS = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

MODEL_PREDICTIONS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

SCHEMAS = {
    "price_bars": PRICE_BARS,
    "listings": LISTINGS,
    "macro_series": MACRO_SERIES,
    "macro_observations": MACRO_OBSERVATIONS,
    "watchlists": WATCHLISTS,
    "model_predictions": MODEL_PREDICTIONS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def price_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_bars")


def listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings")


def macro_series(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "macro_series")


def macro_observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "macro_observations")


def watchlists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watchlists")


def model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_predictions")
