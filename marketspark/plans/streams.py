"""Named streaming queries: run the bar stream to completion and read its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark.sources import store, tables
from marketspark.streaming import bars


def landed_bar_files(spark: SparkSession, folder: str) -> str:
    """Stream source of the landed bar files: their folder, or a pattern over single files."""
    path = tables.table_path(folder, "price_bars")
    if store.is_directory(spark, path):
        return path
    return f"{folder.rstrip('/')}/price_bars.parque[t]"  # a file stream takes a pattern, not a file


def bar_stream_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the landed bar files into the latest valid bar per ticker and day."""
    base = store.job_dir(spark, "bar_stream", out_dir)
    source = landed_bar_files(spark, folder)
    bars.run_bar_stream(spark, source, base)
    return bars.current_bars(spark, f"{base}/bar_log").select(*bars.BAR_COLUMNS)


def streaming_zscore_alerts(spark: SparkSession, folder: str,
                            out_dir: str | None = None) -> DataFrame:
    """Stream the landed bar files and keep 3-sigma return alerts current per ticker."""
    base = store.job_dir(spark, "zscore_alerts", out_dir)
    source = landed_bar_files(spark, folder)
    bars.run_bar_stream(spark, source, base, alerts=True)
    return bars.current_alerts(spark, f"{base}/bar_log", f"{base}/alerts")
