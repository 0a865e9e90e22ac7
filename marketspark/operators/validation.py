"""Model-ready rows, walk-forward folds, fold scaling and out-of-sample prediction.

The unit of parallel work is a (ticker, fold): folds are assigned with
window functions (row numbers and counts per ticker), so a row is copied
once per fold it belongs to and never collected to the driver. Each
(ticker, fold) group is bounded by the ticker's trading days, so a grouped
learner always fits one task, however many tickers there are.

Learners are plain functions ``fit_predict(X_train, y_train, X_test, seed)``
returning test predictions; the least-squares learner is the default.
Boosted trees, whose folds are fitted side by side, are in
:mod:`marketspark.operators.learning`.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.functions.columns import spread_groups
from marketspark.functions.kernels import stable_seed

# Model inputs, in the order the learners and the stored scalers use.
FEATURES = [
    "rsi_14", "atr_14", "zscore_63", "mom_5d", "mom_10d", "mom_21d", "mom_63d",
    "vol_5d", "vol_21d", "vol_63d", "macd", "macd_signal", "macd_hist", "bb_pct",
    "CPI_lag1", "FedFunds_lag1", "Unemployment_lag1", "Yield10yr_lag1", "M2_lag1", "VIX_lag1",
    "CPI_mom_change", "yield_21d_change", "vix_high_regime", "vol_ratio",
]
LABEL = "fwd_5d_return"
N_SPLITS = 5
MIN_TRAIN_ROWS = 200
ARIMA_TRAIN = 504
ARIMA_TEST = 21

Learner = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


def training_set(features: DataFrame, columns=FEATURES, label: str = LABEL,
                 key: str = "ticker") -> DataFrame:
    """Complete rows only: the feature array in ``columns`` order and the label."""
    return _complete(features, columns).where(F.col(label).isNotNull()).select(
        key, "date", "features", F.col(label).cast("double").alias("label"))


def unlabelled_rows(features: DataFrame, columns=FEATURES, label: str = LABEL, key: str = "ticker") -> DataFrame:
    """The newest rows, whose features are complete but whose label lies in the future."""
    return _complete(features, columns).where(F.col(label).isNull()).select(key, "date", "features")


def _complete(features: DataFrame, columns) -> DataFrame:
    values = F.array(*[F.col(c).cast("double") for c in columns if c in features.columns])
    return features.withColumn("features", values).where(F.forall("features", lambda v: v.isNotNull()))


def assign_folds(train: DataFrame, n_splits: int = N_SPLITS, min_rows: int = MIN_TRAIN_ROWS,
                 key: str = "ticker") -> DataFrame:
    """Expanding-window folds: every column of ``train`` plus ``fold`` and ``role``.

    Rows are numbered 0..n-1 by date per key; with ``s = n // (n_splits + 1)``
    fold i tests rows ``n - (n_splits - i) s`` up to ``s`` rows on and trains on
    all earlier rows. Keys with fewer than ``min_rows`` rows are absent.
    """
    ordered = Window.partitionBy(key).orderBy("date")
    whole = Window.partitionBy(key)
    numbered = train.select(*train.columns,
                            (F.row_number().over(ordered) - 1).alias("_i"),
                            F.count(F.lit(1)).over(whole).alias("_n"))
    s = F.floor(F.col("_n") / (n_splits + 1))
    start = F.col("_n") - (F.lit(n_splits) - F.col("fold")) * s
    role = (F.when(F.col("_i") < start, F.lit("train"))
            .when(F.col("_i") < start + s, F.lit("test")))
    return (numbered.where(F.col("_n") >= min_rows)
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))).alias("fold"))
            .withColumn("role", role)
            .where(F.col("role").isNotNull())
            .drop("_i", "_n"))


def standardised(X: np.ndarray, train: np.ndarray) -> np.ndarray:
    """Every row of ``X`` scaled by the mean and population deviation of its ``train`` rows; a zero deviation divides by 1.

    Values are measured from the first training row, so equal values deviate by exactly 0.
    """
    if not len(X[train]):
        return np.full(X.shape, np.nan)
    apart = X - X[train][0]
    deviation = apart[train].std(axis=0)
    return (apart - apart[train].mean(axis=0)) / np.where(deviation == 0, 1.0, deviation)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of an Arrow column of equally long arrays."""
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def scale_folds(folded: DataFrame, key: str = "ticker") -> DataFrame:
    """Standardise each fold with its training rows' mean and population std, in one pass per key."""
    kept = [c for c in folded.columns if c != "features"]

    def kernel(table: pa.Table) -> pa.Table:
        X, folds = _matrix(table["features"]), table["fold"].to_numpy()
        train, scaled = table["role"].to_numpy() == "train", np.empty(X.shape)
        for fold in np.unique(folds):
            rows = folds == fold
            scaled[rows] = standardised(X[rows], train[rows])
        ends = np.arange(0, X.size + 1, X.shape[1], dtype=np.int32)
        return table.select([*kept, "features"]).append_column("scaled", pa.ListArray.from_arrays(ends, scaled.ravel()))

    out = T.StructType([*folded.select(*kept, "features").schema.fields, T.StructField("scaled", T.ArrayType(T.DoubleType()))])
    return folded.groupBy(key).applyInArrow(kernel, out)


def scaled_folds(train: DataFrame, n_splits: int = N_SPLITS, min_rows: int = MIN_TRAIN_ROWS, key: str = "ticker") -> DataFrame:
    """Cut and scale every fold of a key from one copy of its rows: (key, date, label, fold, role, scaled).

    Gives what :func:`assign_folds` and :func:`scale_folds` give in turn, without copying the unscaled rows once per fold.
    """

    def kernel(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table["date"]))
        n, X, found = len(table), _matrix(table["features"]), []
        size, rows = n // (n_splits + 1), table.select([key, "date", "label"])
        for fold in range(n_splits if n >= min_rows else 0):
            start = n - (n_splits - fold) * size
            train = np.arange(min(start + size, n)) < start
            scaled = standardised(X[:len(train)], train)
            ends = np.arange(0, scaled.size + 1, X.shape[1], dtype=np.int32)
            found.append(rows.slice(0, len(train))
                         .append_column("fold", pa.array(np.full(len(train), fold, dtype=np.int32)))
                         .append_column("role", pa.array(np.where(train, "train", "test"), pa.string()))
                         .append_column("scaled", pa.ListArray.from_arrays(ends, scaled.ravel())))
        return pa.concat_tables(found) if found else empty

    rows = train.select(key, "date", "label", "features")
    empty = pa.schema([(key, pa.string()), ("date", pa.date32()), ("label", pa.float64()), ("fold", pa.int32()), ("role", pa.string()),
                       ("scaled", pa.list_(pa.float64()))]).empty_table()
    return rows.groupBy(key).applyInArrow(kernel, f"{key} string, date date, label double, fold int, role string, scaled array<double>")


def linear_learner(X_train: np.ndarray, y_train: np.ndarray, X_test: np.ndarray,
                   seed: int = 0) -> np.ndarray:
    """Ordinary least squares with intercept; minimum-norm solution when singular."""
    A = np.column_stack([np.ones(len(X_train)), X_train])
    beta, *_ = np.linalg.lstsq(A, y_train, rcond=None)
    return np.column_stack([np.ones(len(X_test)), X_test]) @ beta


PREDICTION_SCHEMA = ("model string, ticker string, fold int, date date, "
                     "actual double, predicted double")


def walk_forward_predict(scaled: DataFrame, learner: Learner = linear_learner,
                         model: str = "linear", seed: int = 42, key: str = "ticker") -> DataFrame:
    """Fit a fresh learner per (key, fold) on the train rows; predict the test rows."""

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        train = pdf[pdf["role"] == "train"]
        test = pdf[pdf["role"] == "test"]
        if test.empty or train.empty:
            return pd.DataFrame(columns=["model", key, "fold", "date", "actual", "predicted"])
        X_tr = np.vstack(train["scaled"].to_numpy()).astype("float64")
        X_te = np.vstack(test["scaled"].to_numpy()).astype("float64")
        k, f = pdf[key].iloc[0], int(pdf["fold"].iloc[0])
        pred = learner(X_tr, train["label"].to_numpy("float64"), X_te, stable_seed(seed, k, f))
        return pd.DataFrame({"model": model, key: k, "fold": f, "date": test["date"].to_numpy(),
                             "actual": test["label"].to_numpy("float64"),
                             "predicted": np.asarray(pred, dtype="float64")})

    rows = spread_groups(scaled.select(key, "fold", "date", "role", "scaled", "label"), key, "fold")
    return rows.groupBy(key, "fold").applyInPandas(kernel, PREDICTION_SCHEMA.replace("ticker", key))


def walk_forward(train: DataFrame, learner: Learner = linear_learner, model: str = "linear", seed: int = 42,
                 n_splits: int = N_SPLITS, min_rows: int = MIN_TRAIN_ROWS, key: str = "ticker") -> DataFrame:
    """Cut, scale, fit and predict every fold of a key from one copy of its rows.

    Gives what :func:`assign_folds`, :func:`scale_folds` and :func:`walk_forward_predict` give in turn,
    without moving each row once per fold.
    """

    def kernel(table: pa.Table) -> pa.Table:
        table = table.take(np.argsort(table["date"].to_numpy(), kind="stable"))
        n, k, found = len(table), table[key][0].as_py(), []
        size = n // (n_splits + 1)
        X, y = _matrix(table["features"]), table["label"].to_numpy()
        for fold in range(n_splits if n >= min_rows and size else 0):
            start = n - (n_splits - fold) * size
            scaled = standardised(X[:start + size], np.arange(start + size) < start)
            predicted = learner(scaled[:start], y[:start], scaled[start:], stable_seed(seed, k, fold))
            found.append(pa.table({"model": [model] * size, key: [k] * size, "fold": np.full(size, fold, dtype=np.int32),
                                   "date": table["date"].slice(start, size), "actual": y[start:start + size],
                                   "predicted": np.asarray(predicted, dtype="float64")}))
        return pa.concat_tables(found) if found else empty

    empty = pa.schema([("model", pa.string()), (key, pa.string()), ("fold", pa.int32()), ("date", pa.date32()),
                       ("actual", pa.float64()), ("predicted", pa.float64())]).empty_table()
    rows = spread_groups(train.select(key, "date", "features", "label"), key)
    return rows.groupBy(key).applyInArrow(kernel, PREDICTION_SCHEMA.replace("ticker", key))


def rolling_origin_folds(series: DataFrame, train: int = ARIMA_TRAIN, test: int = ARIMA_TEST,
                         key: str = "ticker") -> DataFrame:
    """Sliding folds: starts 0, test, 2 test, ... strictly below n - (train + test).

    A row numbered i belongs to the folds f with ``f test <= i < f test + train
    + test``; it is copied once per such fold (at most ``(train+test)/test``).
    """
    span = train + test
    ordered = Window.partitionBy(key).orderBy("date")
    whole = Window.partitionBy(key)
    numbered = series.select(*series.columns,
                             (F.row_number().over(ordered) - 1).alias("_i"),
                             F.count(F.lit(1)).over(whole).alias("_n"))
    n_folds = F.floor((F.col("_n") - span - 1) / test) + 1
    first = F.greatest(F.lit(0), F.ceil((F.col("_i") - span + 1) / test))
    last = F.least(n_folds - 1, F.floor(F.col("_i") / test))
    out = (numbered.where(F.col("_n") > span).where(first <= last)
           .select("*", F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("fold")))
    role = F.when(F.col("_i") - F.col("fold") * test < train, F.lit("train")).otherwise(F.lit("test"))
    return out.withColumn("role", role).drop("_i", "_n")


def final_scaler(train: DataFrame, n_features: int = len(FEATURES), key: str = "ticker") -> DataFrame:
    """Per key: mean and population std (1 where 0) of every feature over all rows."""
    means = [F.avg(F.col("features")[j]) for j in range(n_features)]
    sds = [F.stddev_pop(F.col("features")[j]) for j in range(n_features)]
    return train.groupBy(key).agg(
        F.array(*means).alias("means"),
        F.array(*[F.when(s == 0, F.lit(1.0)).otherwise(s) for s in sds]).alias("scales"),
        F.count(F.lit(1)).alias("n_rows"))


def _rolling_origin_sql() -> str:
    from marketspark.operators.indicators import LOG_RETURN_SQL
    span = ARIMA_TRAIN + ARIMA_TEST
    return f"""
WITH r AS (SELECT ticker, date FROM ({LOG_RETURN_SQL}) WHERE log_return IS NOT NULL),
s AS (SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS i,
             count(*) OVER (PARTITION BY ticker) AS n FROM r),
f AS (SELECT *, unnest(range(0, CAST(ceil((n - {span}) / {ARIMA_TEST}.0) AS BIGINT))) AS fold
      FROM s WHERE n > {span})
SELECT ticker, CAST(fold AS INTEGER) AS fold, date,
       CASE WHEN i - fold * {ARIMA_TEST} < {ARIMA_TRAIN} THEN 'train' ELSE 'test' END AS role
FROM f WHERE i >= fold * {ARIMA_TEST} AND i < fold * {ARIMA_TEST} + {span}
"""


# Reference SQL (DuckDB) of the sliding ARIMA folds over the landed price_bars.
ROLLING_ORIGIN_FOLDS_SQL = _rolling_origin_sql()
