"""Structured Streaming over landed bar files: newest valid bar per key, and z-score alerts.

Landed vendor files are read as a file stream with the declared schema.
Each micro-batch is folded into a stateful aggregation keyed by
(ticker, date) that keeps the newest delivery among rows with a positive
close -- the maximum of (received_at, delivery_id, values) -- so files may
arrive in any order and late re-deliveries still replace older ones.

Updated keys of every micro-batch are written by ``foreachBatch`` into a bar
log partitioned by batch id. A retried batch overwrites its own partition,
so a restart from the checkpoint applies nothing twice; the current table
is, per key, the row of the highest batch id.

With alerts on, the same batch function recomputes the 21-row z-scores of
every ticker the batch touched over that ticker's current bars and writes
them as that ticker's alert snapshot for the batch; the current alerts are
the snapshot of each ticker's latest touching batch, so alerts of values
that a later delivery superseded disappear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.columns import local_date, nan_to_null
from marketspark.operators import anomaly, indicators
from marketspark.operators.cleaning import normalize_ticker
from marketspark.sources import store, tables

BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume", "delivery_id"]
BAR_LOG = ("ticker string, date date, open double, high double, low double, close double, volume bigint, "
           "delivery_id bigint, batch_id bigint")
ALERT_LOG = "ticker string, date date, log_return double, zscore double, batch_id bigint"


def newest_valid_bars(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: per (ticker, date) the newest delivery with close > 0."""
    rows = stream.select(
        normalize_ticker(F.col("ticker")).alias("ticker"),
        local_date("ts", "tz").alias("date"),
        *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close"]],
        "volume", "delivery_id", "received_at")
    valid = rows.where(F.coalesce(F.col("close") > 0, F.lit(False)))
    newest = F.max(F.struct("received_at", "delivery_id", "open", "high", "low", "close",
                            "volume")).alias("b")
    return valid.groupBy("ticker", "date").agg(newest).select(
        "ticker", "date", "b.open", "b.high", "b.low", "b.close", "b.volume", "b.delivery_id")


def current_bars(spark: SparkSession, log_path: str) -> DataFrame:
    """The bar table: per key, the row of the latest batch that wrote it."""
    log = store.read_stage(spark, log_path, BAR_LOG)
    latest = F.max_by(F.struct(*[c for c in BAR_COLUMNS if c not in ("ticker", "date")]),
                      "batch_id")
    return log.groupBy("ticker", "date").agg(latest.alias("b")).select("ticker", "date", "b.*")


def current_alerts(spark: SparkSession, log_path: str, alert_path: str) -> DataFrame:
    """Alerts of each ticker's latest touching batch."""
    last = (store.read_stage(spark, log_path, BAR_LOG).groupBy("ticker")
            .agg(F.max("batch_id").alias("batch_id")))
    return (store.read_stage(spark, alert_path, ALERT_LOG).join(last, ["ticker", "batch_id"])
            .select("ticker", "date", "log_return", "zscore"))


def _batch_writer(log_path: str, alert_path: str | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updated = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (updated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(log_path))
        if alert_path is None:
            return
        touched = updated.select("ticker").distinct()
        bars = current_bars(spark, log_path).join(touched, "ticker", "left_semi")
        flags = anomaly.zscore_anomalies(indicators.with_log_return(bars.select(
            "ticker", "date", "close")))
        alerts = (flags.where("is_anomaly").select("ticker", "date", "log_return", "zscore")
                  .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        (alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(alert_path))
    return write


def run_bar_stream(spark: SparkSession, source: str, base: str, alerts: bool = False,
                   max_files_per_trigger: int = 1000) -> None:
    """Consume every landed file available now, then stop; rerunning resumes from the checkpoint."""
    stream = (spark.readStream.schema(tables.PRICE_BARS)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    alert_path = f"{base}/alerts" if alerts else None
    query = (newest_valid_bars(stream).writeStream.outputMode("update")
             .option("checkpointLocation", f"{base}/checkpoint")
             .foreachBatch(_batch_writer(f"{base}/bar_log", alert_path))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _stream_sql() -> str:
    from marketspark.operators.cleaning import NEWEST_BARS_SQL
    norm = NEWEST_BARS_SQL[:NEWEST_BARS_SQL.index("), ranked AS")] + ")"
    return f"""
{norm}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
                               ORDER BY received_at DESC, delivery_id DESC) AS rk
  FROM norm WHERE close > 0
)
SELECT ticker, date, open, high, low, close, volume, delivery_id FROM ranked WHERE rk = 1
"""


# Reference SQL (DuckDB) of the stream's final bar table over the landed price_bars.
BAR_STREAM_SQL = _stream_sql()


def _alerts_sql() -> str:
    frame = "(PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)"
    return f"""
WITH b AS ({BAR_STREAM_SQL}),
lr AS (SELECT ticker, date, ln(close / lag(close) OVER (PARTITION BY ticker ORDER BY date))
              AS log_return FROM b),
r AS (SELECT * FROM lr WHERE log_return IS NOT NULL),
s AS (SELECT *, CASE WHEN count(log_return) OVER {frame} = 21 THEN avg(log_return) OVER {frame} END AS m,
             CASE WHEN count(log_return) OVER {frame} = 21 THEN stddev_samp(log_return) OVER {frame} END AS sd
      FROM r),
z AS (SELECT ticker, date, log_return, CASE WHEN sd <> 0 THEN (log_return - m) / sd END AS zscore FROM s)
SELECT ticker, date, log_return, zscore FROM z WHERE abs(zscore) > 3
"""


# Reference SQL (DuckDB) of the current alerts after the whole stream.
ZSCORE_ALERTS_SQL = _alerts_sql()
