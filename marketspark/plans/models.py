"""Named queries of the modelling layer: training rows, folds and predictions."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators import validation
from marketspark.plans import panel


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Complete model-ready rows of every ticker: 24 features and the label."""
    return validation.training_set(panel.model_columns(spark, folder))


def folded(spark: SparkSession, folder: str) -> DataFrame:
    return validation.assign_folds(training_set(spark, folder))


def expanding_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five expanding walk-forward folds per ticker: (ticker, fold, date, role)."""
    return folded(spark, folder).select("ticker", "fold", "date", "role")


def fold_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Each fold's features standardised with its training statistics."""
    return validation.scaled_folds(training_set(spark, folder)).select("ticker", "fold", "date", "role", "scaled")


def walk_forward_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-sample least-squares predictions, one fresh fit per (ticker, fold)."""
    return validation.walk_forward(training_set(spark, folder))


def rolling_origin_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding 504/21-row folds over each ticker's return series."""
    series = panel.returns(spark, folder).where(F.col("log_return").isNotNull()) \
        .select("ticker", "date")
    return validation.rolling_origin_folds(series).select("ticker", "fold", "date", "role")


# --- boosted trees, stored models and explanations -------------------------------

def _scaled(spark: SparkSession, folder: str, train: DataFrame | None = None) -> DataFrame:
    train = training_set(spark, folder) if train is None else train
    return validation.scaled_folds(train)


def baseline_model_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Depth-wise booster per ticker under walk-forward validation.

    Writes the predictions by model and ticker, their comparison metrics, and
    the final refit on all labelled rows into the model store.
    """
    from marketspark.functions import trees
    from marketspark.operators import learning
    from marketspark.plans import jobs
    from marketspark.sources import store
    base = store.job_dir(spark, "baseline_model", out_dir)
    train = store.cut_lineage(training_set(spark, folder))
    jobs.write_predictions(learning.baseline_predictions(_scaled(spark, folder, train)),
                           f"{base}/predictions")
    preds = jobs.read_predictions(spark, f"{base}/predictions", model="baseline")
    store.write_stage(learning.comparison_of(preds), f"{base}/comparison")
    store.write_stage(learning.final_models(train, "baseline",
                                            default_params=trees.BASELINE_PARAMS),
                      f"{base}/models")
    return preds.select("model", "ticker", "fold", "date", "actual", "predicted")


def tune_booster(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 30-trial search per ticker for the leaf-wise booster."""
    from marketspark.operators import learning
    return learning.tune_booster(training_set(spark, folder))


def tuned_model_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Tune per ticker, predict walk-forward at the best trial, refit and store."""
    from marketspark.operators import learning
    from marketspark.plans import jobs
    from marketspark.sources import store
    base = store.job_dir(spark, "tuned_model", out_dir)
    train = store.cut_lineage(training_set(spark, folder))
    store.write_stage(learning.tune_booster(train), f"{base}/tuning")
    tuning = spark.read.parquet(f"{base}/tuning")
    jobs.write_predictions(learning.tuned_predictions(_scaled(spark, folder, train), tuning),
                           f"{base}/predictions")
    preds = jobs.read_predictions(spark, f"{base}/predictions", model="tuned")
    store.write_stage(learning.comparison_of(preds), f"{base}/comparison")
    best = tuning.where("is_best").select("ticker", "params")
    store.write_stage(learning.final_models(train, "tuned", best, policy="leafwise"),
                      f"{base}/models")
    return preds.select("model", "ticker", "fold", "date", "actual", "predicted")


def shared_store(spark: SparkSession, train: DataFrame) -> str:
    """The folder of models fitted on exactly these rows, below the session's checkpoint directory.

    Queries that name no store meet here, so the models of one training set are fitted once.
    """
    from marketspark.functions import trees
    from marketspark.operators import learning
    from marketspark.sources import store
    rows = train.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("ticker", "date", "features", "label"))).first()
    settings = trees.BASELINE_PARAMS, trees.MAX_BINS, learning.TUNING_TRIALS, learning.TUNING_FOLDS, learning.EARLY_STOP, learning.SEED
    name = hashlib.sha256(repr((*rows, settings)).encode()).hexdigest()[:32]
    return f"{store.checkpoint_root(spark)}/marketspark/models/{name}"


def fit_absent_models(spark: SparkSession, train: DataFrame, base: str) -> None:
    """Refit both boosters on every labelled row of each ticker, but only those that the store lacks."""
    from marketspark.functions import trees
    from marketspark.operators import learning
    from marketspark.sources import store

    def absent(rows: DataFrame, model: str) -> DataFrame:
        if not store.is_written(spark, f"{base}/models"):
            return rows
        return store.cut_lineage(rows.join(load_models(spark, base, model).select("ticker"), "ticker", "left_anti"))

    def add(models: DataFrame) -> None:
        models.write.mode("append").partitionBy("model").parquet(f"{base}/models")

    new = absent(train, "baseline")
    if not new.isEmpty():
        add(learning.final_models(new, "baseline", default_params=trees.BASELINE_PARAMS))
    long = train.groupBy("ticker").count().where(F.col("count") >= validation.MIN_TRAIN_ROWS)
    new = absent(train.join(long, "ticker", "left_semi"), "tuned")
    if not new.isEmpty():
        best = store.cut_lineage(learning.tune_booster(new).where("is_best").select("ticker", "params"))
        add(learning.final_models(new, "tuned", best, policy="leafwise"))


def fit_model_store(spark: SparkSession, folder: str, out_dir: str | None = None, train: DataFrame | None = None) -> str:
    """A folder with both boosters of every ticker; those that it holds already are not fitted again."""
    from marketspark.sources import store
    train = store.cut_lineage(training_set(spark, folder)) if train is None else train
    base = out_dir or shared_store(spark, train)
    fit_absent_models(spark, train, base)
    return base


def load_models(spark: SparkSession, base: str, model: str | None = None,
                ticker: str | None = None) -> DataFrame:
    """Stored model rows; filters on model prune partitions."""
    df = spark.read.parquet(f"{base}/models")
    if model is not None:
        df = df.where(F.col("model") == model)
    if ticker is not None:
        df = df.where(F.col("ticker") == ticker)
    return df


def model_store(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One stored model row per (model, ticker): features, scaler, size and parameters."""
    base = fit_model_store(spark, folder, out_dir)
    return load_models(spark, base).select(
        "model", "ticker", "features", "means", "scales", "n_rows", "params")


def latest_scoring_job(spark: SparkSession, folder: str, out_dir: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Predict the coming return of every ticker's newest bars with its stored models; a rerun replaces the scores."""
    from marketspark.operators import learning
    from marketspark.sources import store
    base = store.job_dir(spark, "latest_scores", out_dir)
    features = store.cut_lineage(panel.model_columns(spark, folder))
    train = validation.training_set(features)
    store_dir = fit_model_store(spark, folder, store_dir, train)
    scores = learning.latest_scores(load_models(spark, store_dir), train, validation.unlabelled_rows(features))
    store.write_stage(scores, f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")


def pooled_model_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One boosted-tree model for all tickers, validated walk-forward by date.

    Writes the predictions by model and ticker, their metrics per ticker, and the model of all rows.
    """
    from marketspark.operators import learning, pooled
    from marketspark.plans import jobs
    from marketspark.sources import store
    base = store.job_dir(spark, "pooled_model", out_dir)
    train = store.cut_lineage(training_set(spark, folder))
    found, final = pooled.walk_forward_and_refit(train)
    jobs.write_predictions(found, f"{base}/predictions")
    preds = jobs.read_predictions(spark, f"{base}/predictions", model="pooled")
    store.write_stage(learning.comparison_of(preds), f"{base}/comparison")
    if final is not None:
        final.write().overwrite().save(f"{base}/model")
    return preds.select("model", "ticker", "fold", "date", "actual", "predicted")


def _shap(spark: SparkSession, folder: str, store_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Contributions and training rows; models are fitted only if ``store_dir`` does not hold them yet."""
    from marketspark.operators import learning
    from marketspark.sources import store
    train = store.cut_lineage(training_set(spark, folder))
    if store_dir is None or not store.is_written(spark, f"{store_dir}/models"):
        store_dir = fit_model_store(spark, folder, store_dir, train)
    out = store.job_dir(spark, "shap_values")
    store.write_stage(learning.shap_values(load_models(spark, store_dir), train), out)
    return spark.read.parquet(out), train


def shap_values(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Per row and feature, its contribution to each stored model's prediction."""
    return _shap(spark, folder, store_dir)[0]


def shap_importance(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Top 15 features by mean absolute contribution per stored model."""
    from marketspark.operators import learning
    return learning.shap_importance(_shap(spark, folder, store_dir)[0])


def shap_timeline(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Dated contributions of each stored model's three most important features."""
    from marketspark.operators import learning
    shap = _shap(spark, folder, store_dir)[0]
    return learning.shap_timeline(shap, learning.shap_importance(shap))


def shap_dependence(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Unscaled feature values beside their contributions."""
    from marketspark.operators import learning
    shap, train = _shap(spark, folder, store_dir)
    return learning.shap_dependence(shap, train)
