"""Batch jobs: landing, feature building, anomaly logs, model stores and exports.

Each job reads the landed tables in ``folder``, writes its tables by
overwrite under ``out_dir`` (default: a fresh folder under the session's
checkpoint directory, which is shared storage on a cluster) and returns
the main table read back from storage. Reading back cuts the lineage, so a
lost executor in a later stage recomputes from the written files, not from
the landed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.operators import anomaly, cleaning, evaluation, indicators, macro, restatement, vintages
from marketspark.operators.macro import checked_broadcast
from marketspark.plans import panel
from marketspark.sources import store, tables

FEATURE_JOB_COLUMNS = ["ticker", "date", "close", "volume", "log_return", "rsi_14", "macd_hist",
                       "vol_21d", "fwd_5d_return", "VIX_lag1", "CPI_lag1", "CPI_mom_change",
                       "yield_21d_change", "vix_high_regime"]
COMPARISON_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("sharpe", T.DoubleType()), T.StructField("ic", T.DoubleType()),
    T.StructField("hit_rate", T.DoubleType()), T.StructField("max_dd", T.DoubleType()),
    T.StructField("n_preds", T.LongType()),
])
FIRST_LOAD_CUTOFF = "2025-01-05 00:00:00"


def _rel(base: str, name: str) -> str:
    return f"{base}/{name}"


# --- bars ---------------------------------------------------------------------

def land_bars(spark: SparkSession, folder: str, out_dir: str | None = None) -> str:
    """Write the clean bar table, the quarantine and the audit row; return the folder.

    Every landed row is tagged once; the kept rows (no reason) are forward
    filled into the clean table, the rest go to the quarantine with their
    reason, and the audit counts come from the same tagged rows.
    """
    base = store.job_dir(spark, "bar_landing", out_dir)
    raw = tables.price_bars(spark, folder)
    tagged = store.cut_lineage(cleaning.tag_rejections(raw))
    kept = tagged.where(F.col("reason").isNull()).select(
        "ticker", "date", "open", "high", "low", "close", "volume", "dividend", "split_ratio")
    clean = cleaning.forward_fill(kept).select(*cleaning.CLEAN_COLUMNS)
    store.write_stage(clean, _rel(base, "clean_bars"))
    store.write_stage(tagged.where(F.col("reason").isNotNull()), _rel(base, "quarantine"))
    audit = tagged.agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_if(F.col("reason").isNull()).alias("rows_kept"),
        *[F.count_if(F.col("reason") == r).alias(f"rows_{r}")
          for r in ["duplicate", "superseded", "invalid_close", "thin_series"]],
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("ticker"))).alias("tickers_kept"),
    )
    store.write_stage(audit, _rel(base, "audit"))
    return base


def bar_landing_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Landed vendor files -> stored clean bars, with quarantine and audit written."""
    base = land_bars(spark, folder, out_dir)
    return spark.read.parquet(_rel(base, "clean_bars")).select(*cleaning.CLEAN_COLUMNS)


def incremental_bar_ingest(spark: SparkSession, folder: str, out_dir: str | None = None,
                           first_load_before: str = FIRST_LOAD_CUTOFF) -> DataFrame:
    """Append to the stored bar table only (ticker, date) keys not yet stored.

    A store that does not exist yet starts as the clean bars of the first load
    (rows received before ``first_load_before``). Each run cleans all landed rows, keeps the
    listed tickers (semi join to the universe) and appends the bars whose key
    is absent from the store (anti join), so a rerun or a restart after a
    stop appends nothing twice and stored rows are never rewritten.
    """
    base = store.job_dir(spark, "incremental_bars", out_dir)
    target = _rel(base, "bars")
    universe = tables.listings(spark, folder).select(
        cleaning.normalize_ticker(F.col("ticker")).alias("ticker"))
    raw = tables.price_bars(spark, folder)
    cols = ["ticker", "date", "close", "volume"]

    def candidates(rows: DataFrame) -> DataFrame:
        return cleaning.clean_bars(rows).join(universe, "ticker", "left_semi").select(*cols)

    if not store.is_written(spark, target):
        first = candidates(raw.where(F.col("received_at") < F.lit(first_load_before).cast("timestamp")))
        store.write_stage(first.withColumn("loaded", F.lit("initial")), target)
    stored = spark.read.parquet(target).select("ticker", "date")
    new = candidates(raw).join(stored, ["ticker", "date"], "left_anti")
    new.withColumn("loaded", F.lit("appended")).write.mode("append").parquet(target)
    return spark.read.parquet(target).select(*cols, "loaded")


def bar_restatement_job(spark: SparkSession, folder: str, out_dir: str | None = None,
                        loaded_before: str = FIRST_LOAD_CUTOFF) -> DataFrame:
    """Bring the stored bars up to date with restated history and log per ticker what changed.

    A new store starts with the bars received before ``loaded_before``. Only tickers with a changed
    bar are cleaned again and written.
    """
    base = store.job_dir(spark, "bar_restatement", out_dir)
    raw = tables.price_bars(spark, folder)
    if not restatement.next_version(spark, base):
        first = cleaning.clean_bars(raw.where(F.col("received_at") < F.lit(loaded_before).cast("timestamp")))
        first = store.cut_lineage(first)
        restatement.write_version(spark, base, restatement.compare_bars(first.limit(0), first), first)
    stored = restatement.stored_bars(spark, base)
    changes = store.cut_lineage(restatement.compare_bars(stored, cleaning.clean_bars(raw)))
    changed = changes.where(F.col("first_change").isNotNull()).select(F.col("ticker").alias("changed"))
    changed = checked_broadcast(changed, cleaning.TICKER_BROADCAST_ROWS)
    again = raw.join(changed, cleaning.normalize_ticker(raw["ticker"]) == F.col("changed"), "left_semi")
    return restatement.write_version(spark, base, changes, cleaning.clean_bars(again))


# --- macro --------------------------------------------------------------------

def point_in_time_macro_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every clean bar with the macro figures that were public on its date, free of later revisions."""
    base = store.job_dir(spark, "point_in_time_macro", out_dir)
    bars = store.cut_lineage(panel.clean_bars(spark, folder).select("ticker", "date"))
    known = vintages.known_values(tables.macro_observations(spark, folder), tables.macro_series(spark, folder))
    store.write_stage(vintages.point_in_time_join(bars, known), _rel(base, "point_in_time_macro"))
    return spark.read.parquet(_rel(base, "point_in_time_macro"))


def macro_landing_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Current vintage per series and period, long and wide tables written."""
    base = store.job_dir(spark, "macro_landing", out_dir)
    long = panel.macro_long(spark, folder)
    store.write_stage(long, _rel(base, "macro_long"))
    stored = spark.read.parquet(_rel(base, "macro_long"))
    store.write_stage(macro.macro_wide(stored), _rel(base, "macro_wide"))
    return stored.select("indicator", "date", "value")


# --- features -----------------------------------------------------------------

def feature_matrix_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Landed bars and macro files -> the stored full feature matrix."""
    base = store.job_dir(spark, "feature_matrix", out_dir)
    bars_dir = land_bars(spark, folder, _rel(base, "bars"))
    macro_landing_job(spark, folder, _rel(base, "macro"))
    clean = spark.read.parquet(_rel(bars_dir, "clean_bars"))
    long = spark.read.parquet(_rel(base, "macro/macro_long"))
    full = panel.build_feature_matrix(clean, long)
    store.write_stage(full, _rel(base, "features"))
    return spark.read.parquet(_rel(base, "features")).select(*FEATURE_JOB_COLUMNS)


# --- anomalies ----------------------------------------------------------------

def anomaly_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Flagged days of both detectors in one log; rates and top ten written too."""
    base = store.job_dir(spark, "anomalies", out_dir)
    feats = indicators.technical_features(panel.clean_bars(spark, folder)).select("ticker", "date", *anomaly.FOREST_FEATURES)
    feats = store.cut_lineage(feats)
    z = anomaly.zscore_anomalies(feats.select("ticker", "date", "log_return"))
    forest = anomaly.contamination_flags(anomaly.isolation_scores(feats), keep=("log_return",))
    log = anomaly.anomaly_log(z, forest)
    store.write_stage(log, _rel(base, "anomaly_log"))
    store.write_stage(anomaly.anomaly_rate(z), _rel(base, "anomaly_rate"))
    store.write_stage(anomaly.top_anomalies(z), _rel(base, "top_anomalies"))
    return spark.read.parquet(_rel(base, "anomaly_log")).select("date", "log_return", "ticker",
                                                                 "method")


# --- predictions and evaluation -------------------------------------------------

def write_predictions(preds: DataFrame, path: str) -> None:
    """Replace only the (model, ticker) partitions present in ``preds``."""
    (preds.repartition("model", "ticker").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model", "ticker").parquet(path))


PREDICTION_STORE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("fold", T.IntegerType()),
    T.StructField("actual", T.DoubleType()), T.StructField("predicted", T.DoubleType()),
    T.StructField("run_id", T.LongType()), T.StructField("model", T.StringType()),
    T.StructField("ticker", T.StringType()),
])


def read_predictions(spark: SparkSession, path: str, model: str | None = None,
                     ticker: str | None = None) -> DataFrame:
    """Stored predictions; filters on model and ticker prune partitions."""
    df = store.read_stage(spark, path, PREDICTION_STORE_SCHEMA)
    if model is not None:
        df = df.where(F.col("model") == model)
    if ticker is not None:
        df = df.where(F.col("ticker") == ticker)
    return df


def prediction_store_merge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Keep each (model, ticker)'s newest run in a store partitioned by model and ticker."""
    base = store.job_dir(spark, "prediction_store", out_dir)
    path = _rel(base, "predictions")
    cur = evaluation.current_predictions(tables.model_predictions(spark, folder))
    write_predictions(cur, path)
    return read_predictions(spark, path).select(
        "model", "ticker", "date", "fold", "actual", "predicted", "run_id")


def write_comparison(comparison: DataFrame, base: str) -> None:
    store.write_stage(comparison, _rel(base, "comparison"))
    comparison.write.mode("overwrite").option("header", True).csv(_rel(base, "comparison_csv"))


def model_evaluation_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Comparison table of every (ticker, model), written as Parquet and CSV."""
    base = store.job_dir(spark, "model_evaluation", out_dir)
    write_comparison(panel.comparison(spark, folder), base)
    return spark.read.parquet(_rel(base, "comparison")).select(*COMPARISON_SCHEMA.names)


def export_comparison_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The comparison table as CSV with a header beside its Parquet copy, read back from CSV."""
    base = store.job_dir(spark, "comparison_export", out_dir)
    write_comparison(panel.comparison(spark, folder), base)
    return (spark.read.schema(COMPARISON_SCHEMA).option("header", True)
            .csv(_rel(base, "comparison_csv")))


def _clean_bars_over(source: str) -> str:
    """Reference SQL of the clean bars over another source relation."""
    return cleaning.CLEAN_BARS_SQL.replace("FROM price_bars", f"FROM {source}")


# Reference SQL (DuckDB): the store after the first load and one incremental run.
INCREMENTAL_BAR_INGEST_SQL = f"""
WITH universe AS (SELECT DISTINCT upper(trim(ticker)) AS ticker FROM listings),
first_load AS (
  SELECT ticker, date, close, volume FROM ({_clean_bars_over(
      "(SELECT * FROM price_bars WHERE received_at < TIMESTAMPTZ '2025-01-05 00:00:00+00')")})
  WHERE ticker IN (SELECT ticker FROM universe)),
everything AS (
  SELECT ticker, date, close, volume FROM ({cleaning.CLEAN_BARS_SQL})
  WHERE ticker IN (SELECT ticker FROM universe))
SELECT ticker, date, close, volume, 'initial' AS loaded FROM first_load
UNION ALL
SELECT e.ticker, e.date, e.close, e.volume, 'appended' AS loaded FROM everything e
ANTI JOIN first_load f ON e.ticker = f.ticker AND e.date = f.date
"""


def _bar_restatement_sql() -> str:
    early = "(SELECT * FROM price_bars WHERE received_at < TIMESTAMPTZ '2025-01-05 00:00:00+00')"
    same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in cleaning.BAR_VALUES)
    return f"""
WITH o AS ({_clean_bars_over(early)}), n AS ({cleaning.CLEAN_BARS_SQL}),
c AS (SELECT coalesce(o.ticker, n.ticker) AS ticker, coalesce(o.date, n.date) AS date,
             CASE WHEN o.date IS NULL THEN 'added' WHEN n.date IS NULL THEN 'removed' WHEN {same} THEN 'unchanged' ELSE 'revised' END AS what
      FROM o FULL JOIN n ON o.ticker = n.ticker AND o.date = n.date)
SELECT ticker, count(*) FILTER (WHERE what = 'added') AS added, count(*) FILTER (WHERE what = 'revised') AS revised,
       count(*) FILTER (WHERE what = 'removed') AS removed, count(*) FILTER (WHERE what = 'unchanged') AS unchanged,
       min(date) FILTER (WHERE what <> 'unchanged') AS first_change
FROM c GROUP BY ticker
"""


# Reference SQL (DuckDB): the change log of the first restatement after the first load.
BAR_RESTATEMENT_SQL = _bar_restatement_sql()
# Reference SQL (DuckDB): clean bars with the macro figures public on their dates.
POINT_IN_TIME_MACRO_SQL = vintages.point_in_time_sql(cleaning.CLEAN_BARS_SQL)


# --- digest -------------------------------------------------------------------

def insight_digest_job(spark: SparkSession, folder: str, out_dir: str | None = None,
                       as_of: str = "2024-12-31", days: int = 30) -> DataFrame:
    """Long digest per report watch list: macro, signals, graded performance, anomalies.

    ``as_of`` fixes the reporting date, so a rerun gives the same digest
    whatever the wall clock says.
    """
    from marketspark.operators import signals
    base = store.job_dir(spark, "insight_digest", out_dir)
    clean = store.cut_lineage(panel.clean_bars(spark, folder))
    long = panel.macro_long(spark, folder)
    watchlists = tables.watchlists(spark, folder)
    listed = store.cut_lineage(signals.report_tickers(watchlists).select("ticker").distinct())
    listed = checked_broadcast(listed, cleaning.TICKER_BROADCAST_ROWS)
    # Signals and scores of a ticker depend on no other ticker, so only listed ones are computed.
    features = panel.window_matrix(clean.join(listed, "ticker", "left_semi"), long)
    current = panel.current_predictions(spark, folder).join(listed, "ticker", "left_semi")
    comparison = evaluation.model_comparison(current)
    flags = anomaly.zscore_anomalies(indicators.with_log_return(clean))
    recent = anomaly.recent_anomalies(flags, as_of, days)
    digest = signals.insight_digest(
        watchlists, clean, macro.macro_snapshot(long),
        signals.current_signals(features, current), evaluation.performance_grades(comparison),
        comparison, recent)
    store.write_stage(digest, _rel(base, "digest"))
    return spark.read.parquet(_rel(base, "digest")).select(
        "list_id", "section", "subject", "metric", "value")
