"""Scores of stored out-of-sample predictions, per (model, ticker).

``current_predictions`` selects each (model, ticker)'s newest run with a
window over that key; every metric below groups or windows by the same key,
so the whole evaluation plans one exchange of the prediction table.
Strategy return: ``r = sign(predicted) * actual`` with ``sign(0) = 0``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import nan_to_null, sign_int
from marketspark.operators.macro import checked_broadcast

KEY = ["model", "ticker"]
ANNUALISE = math.sqrt(252 / 5)
TRADE_COST = 0.001
PRED_COLUMNS = ["model", "ticker", "date", "fold", "actual", "predicted", "run_id"]


# Broadcast limit for the table of current runs (one row per model and ticker).
RUN_BROADCAST_ROWS = 1_000_000


def current_predictions(preds: DataFrame) -> DataFrame:
    """Rows of each (model, ticker)'s newest run, exact duplicates once; NaN counts as missing.

    The newest run per (model, ticker) is a partial aggregate, so a ticker
    with many stored rows is reduced map-side; the small table of current
    runs is broadcast under a checked row limit, and duplicates collapse in
    an aggregate keyed by date as well, which spreads a large run.
    """
    runs = (preds.groupBy(*KEY).agg(F.max(F.struct("written_at", "run_id")).alias("_w"))
            .select(*KEY, F.col("_w.run_id").alias("run_id")))
    return (preds.join(checked_broadcast(runs, RUN_BROADCAST_ROWS), [*KEY, "run_id"], "left_semi")
            .dropDuplicates(["model", "ticker", "run_id", "date"])
            .withColumns({c: nan_to_null(c) for c in ("actual", "predicted")})
            .select(*PRED_COLUMNS))


def strategy_return() -> Column:
    return sign_int("predicted") * F.col("actual")


def sharpe_expr(r: Column) -> Column:
    return F.avg(r) / (F.stddev_pop(r) + 1e-9) * ANNUALISE


def hit_expr() -> Column:
    return F.avg((sign_int("predicted") == sign_int("actual")).cast("double"))


def with_ranks(preds: DataFrame, keys=KEY) -> DataFrame:
    """Average ranks (ties share their mean rank) of predicted and actual, among the rows that have both."""
    complete = F.col("predicted").isNotNull() & F.col("actual").isNotNull()
    out = preds
    for c in ["predicted", "actual"]:
        w = Window.partitionBy(*keys, complete).orderBy(c)
        ties = Window.partitionBy(*keys, complete, c)
        out = out.withColumn(f"_rk_{c}", F.when(complete, F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0))
    return out


def spearman_expr(min_rows: int | None) -> Column:
    x, y = F.col("_rk_predicted"), F.col("_rk_actual")
    vx, vy = F.var_pop(x), F.var_pop(y)
    corr = F.when((vx > 0) & (vy > 0), F.covar_pop(x, y) / F.sqrt(vx * vy))
    if min_rows:
        return F.when(F.count(F.lit(1)) < min_rows, F.lit(0.0)).otherwise(corr)
    return corr


def sharpe(cur: DataFrame) -> DataFrame:
    return cur.groupBy(*KEY).agg(sharpe_expr(strategy_return()).alias("sharpe"))


def hit_rate(cur: DataFrame) -> DataFrame:
    return cur.groupBy(*KEY).agg(hit_expr().alias("hit_rate"))


def information_coefficient(cur: DataFrame, min_rows: int | None = 10) -> DataFrame:
    return with_ranks(cur).groupBy(*KEY).agg(spearman_expr(min_rows).alias("ic"))


def fold_ic(cur: DataFrame, min_rows: int | None = 10) -> DataFrame:
    keys = KEY + ["fold"]
    return (with_ranks(cur, keys).groupBy(*keys)
            .agg(spearman_expr(min_rows).alias("ic"), F.count(F.lit(1)).alias("n")))


def with_drawdown(cur: DataFrame) -> DataFrame:
    w = Window.partitionBy(*KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    c = F.sum(strategy_return()).over(w)
    return cur.withColumn("_c", c).withColumn("_dd", F.col("_c") - F.max("_c").over(w))


def max_drawdown(cur: DataFrame) -> DataFrame:
    return with_drawdown(cur).groupBy(*KEY).agg(F.min("_dd").alias("max_dd"))


def forecast_errors(cur: DataFrame) -> DataFrame:
    e = F.col("actual") - F.col("predicted")
    return cur.groupBy(*KEY).agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
                                 hit_expr().alias("hit_rate"), F.count(F.lit(1)).alias("n"))


def model_comparison(cur: DataFrame, digits: int = 4) -> DataFrame:
    """One row per (ticker, model): sharpe, ic (no minimum), hit rate, drawdown, count."""
    scored = with_ranks(with_drawdown(cur))
    r = strategy_return()
    agg = scored.groupBy(*KEY).agg(
        sharpe_expr(r).alias("sharpe"), spearman_expr(None).alias("ic"),
        hit_expr().alias("hit_rate"), F.min("_dd").alias("max_dd"),
        F.count(F.lit(1)).alias("n_preds"))
    return agg.select("ticker", "model",
                      *[F.bround(c, digits).alias(c) for c in ["sharpe", "ic", "hit_rate", "max_dd"]],
                      "n_preds")


def equity_curve(cur: DataFrame) -> DataFrame:
    """Running strategy return per model against buy-and-hold of the first model."""
    w = Window.partitionBy(*KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    curve = cur.select(*KEY, "date", F.sum(strategy_return()).over(w).alias("strategy"),
                       F.sum("actual").over(w).alias("_bh"))
    first = curve.groupBy("ticker").agg(F.min("model").alias("model"))
    bh = curve.join(first, KEY, "left_semi").select("ticker", "date", F.col("_bh").alias("buy_hold"))
    return curve.join(bh, ["ticker", "date"], "left").select(*KEY, "date", "strategy", "buy_hold")


def range_metrics(cur: DataFrame, start, end) -> DataFrame:
    s = cur.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return with_ranks(s).groupBy(*KEY).agg(
        sharpe_expr(strategy_return()).alias("sharpe"), spearman_expr(None).alias("ic"),
        hit_expr().alias("hit_rate"), F.count(F.lit(1)).alias("n"))


def signal_backtest_costs(cur: DataFrame, cost: float = TRADE_COST) -> DataFrame:
    """Sharpe, drawdown and turnover of the sign strategy when it trades a row later and pays for each trade.

    A position follows from the previous row's prediction, so no prediction earns its own row's
    return. Rows without a prediction or a return are dropped first.
    """
    w = Window.partitionBy(*KEY).orderBy("date")
    position, before = (F.coalesce(F.lag(sign_int("predicted"), k).over(w), F.lit(0)) for k in (1, 2))
    traded = F.abs(position - before)
    held = cur.where(F.col("predicted").isNotNull() & F.col("actual").isNotNull()).select(
        *KEY, "date", traded.alias("traded"), (position * F.col("actual") - cost * traded).alias("net"))
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    total = held.withColumn("_c", F.sum("net").over(so_far)).withColumn("_dd", F.col("_c") - F.max("_c").over(so_far))
    return total.groupBy(*KEY).agg(sharpe_expr(F.col("net")).alias("sharpe"), F.min("_dd").alias("max_dd"),
                                   F.sum("traded").cast("double").alias("turnover"), F.count(F.lit(1)).alias("n_preds"))


def best_model(comparison: DataFrame) -> DataFrame:
    return (comparison.orderBy(F.col("sharpe").desc_nulls_last(), "ticker", "model").limit(1)
            .select("ticker", "model", "sharpe", "ic"))


def model_head_to_head(comparison: DataFrame, baseline: str = "baseline") -> DataFrame:
    """Mean Sharpe per model, and the model with the largest; the baseline wins ties."""
    per = comparison.groupBy("model").agg(F.avg("sharpe").alias("mean_sharpe"))
    # one row per model, so a window over the whole table is small
    rank = F.struct("mean_sharpe", F.col("model") == baseline, "model")
    return per.withColumn("winner", F.max_by("model", rank).over(Window.partitionBy()))


def signal_screen(comparison: DataFrame, ic_min: float = 0.05) -> DataFrame:
    return comparison.groupBy("ticker").agg(
        F.coalesce(F.bool_or(F.col("ic") > ic_min), F.lit(False)).alias("has_signal"),
        F.coalesce(F.bool_or(F.col("sharpe") < 0), F.lit(False)).alias("has_loss"))


def performance_grades(comparison: DataFrame) -> DataFrame:
    s, ic, dd = F.col("sharpe"), F.col("ic"), F.col("max_dd")
    sg = F.when(s > 0.3, "good").when(s > 0, "warn").otherwise("bad")
    ig = F.when(ic > 0.05, "good").when(ic > 0, "warn").otherwise("bad")
    dg = F.when(dd < -3, "bad").otherwise("warn")
    sig = (F.when((s > 0.3) & F.coalesce(ic > 0.05, F.lit(False)), "strong signal")
           .when(s > 0, "weak signal").otherwise("no signal"))
    return comparison.select("ticker", "model", sg.alias("sharpe_grade"), ig.alias("ic_grade"),
                             dg.alias("dd_grade"), sig.alias("signal"))


# Reference SQL (DuckDB) over model_predictions.
CURRENT_PREDICTIONS_SQL = """
SELECT DISTINCT p.model, p.ticker, p.date, p.fold, p.actual, p.predicted, p.run_id
FROM model_predictions p
JOIN (SELECT model, ticker, arg_max(run_id, (written_at, run_id)) AS run_id
      FROM model_predictions GROUP BY model, ticker) c USING (model, ticker, run_id)
"""

_R = "CAST(sign(predicted) AS INTEGER) * actual"
_HIT = "avg(CASE WHEN CAST(sign(predicted) AS INTEGER) = CAST(sign(actual) AS INTEGER) THEN 1.0 ELSE 0.0 END)"
_RANKED = f"""
ranked AS (
  SELECT *, rank() OVER (PARTITION BY model, ticker ORDER BY predicted)
              + (count(*) OVER (PARTITION BY model, ticker, predicted) - 1) / 2.0 AS rp,
            rank() OVER (PARTITION BY model, ticker ORDER BY actual)
              + (count(*) OVER (PARTITION BY model, ticker, actual) - 1) / 2.0 AS ra
  FROM cur)"""
_SPEARMAN = ("CASE WHEN var_pop(rp) > 0 AND var_pop(ra) > 0 "
             "THEN covar_pop(rp, ra) / sqrt(var_pop(rp) * var_pop(ra)) END")
_SHARPE = f"avg({_R}) / (stddev_pop({_R}) + 1e-9) * sqrt(252.0 / 5)"

SHARPE_SQL = f"""WITH cur AS ({CURRENT_PREDICTIONS_SQL})
SELECT model, ticker, {_SHARPE} AS sharpe FROM cur GROUP BY model, ticker"""

HIT_RATE_SQL = f"""WITH cur AS ({CURRENT_PREDICTIONS_SQL})
SELECT model, ticker, {_HIT} AS hit_rate FROM cur GROUP BY model, ticker"""

INFORMATION_COEFFICIENT_SQL = f"""WITH cur AS ({CURRENT_PREDICTIONS_SQL}), {_RANKED}
SELECT model, ticker, CASE WHEN count(*) < 10 THEN 0.0 ELSE {_SPEARMAN} END AS ic
FROM ranked GROUP BY model, ticker"""

FOLD_IC_SQL = f"""WITH cur AS ({CURRENT_PREDICTIONS_SQL}),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY model, ticker, fold ORDER BY predicted)
              + (count(*) OVER (PARTITION BY model, ticker, fold, predicted) - 1) / 2.0 AS rp,
            rank() OVER (PARTITION BY model, ticker, fold ORDER BY actual)
              + (count(*) OVER (PARTITION BY model, ticker, fold, actual) - 1) / 2.0 AS ra
  FROM cur)
SELECT model, ticker, fold, CASE WHEN count(*) < 10 THEN 0.0 ELSE {_SPEARMAN} END AS ic,
       count(*) AS n
FROM ranked GROUP BY model, ticker, fold"""

_DD = f"""dd AS (
  SELECT *, c - max(c) OVER (PARTITION BY model, ticker ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d
  FROM (SELECT *, sum({_R}) OVER (PARTITION BY model, ticker ORDER BY date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM cur))"""

MAX_DRAWDOWN_SQL = f"""WITH cur AS ({CURRENT_PREDICTIONS_SQL}), {_DD}
SELECT model, ticker, min(d) AS max_dd FROM dd GROUP BY model, ticker"""

FORECAST_ERRORS_SQL = f"""WITH cur AS ({CURRENT_PREDICTIONS_SQL})
SELECT model, ticker, avg(abs(actual - predicted)) AS mae,
       sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
       {_HIT} AS hit_rate, count(*) AS n
FROM cur GROUP BY model, ticker"""

MODEL_COMPARISON_SQL = f"""WITH cur AS ({CURRENT_PREDICTIONS_SQL}), {_RANKED},
{_DD.replace("FROM cur", "FROM ranked")}
SELECT ticker, model, round_even({_SHARPE}, 4) AS sharpe, round_even({_SPEARMAN}, 4) AS ic,
       round_even({_HIT}, 4) AS hit_rate, round_even(min(d), 4) AS max_dd, count(*) AS n_preds
FROM dd GROUP BY ticker, model"""

RANGE_METRICS_SQL = f"""WITH cur AS (SELECT * FROM ({CURRENT_PREDICTIONS_SQL})
                    WHERE date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'), {_RANKED}
SELECT model, ticker, {_SHARPE} AS sharpe, {_SPEARMAN} AS ic, {_HIT} AS hit_rate, count(*) AS n
FROM ranked GROUP BY model, ticker"""

EQUITY_CURVE_SQL = f"""WITH cur AS ({CURRENT_PREDICTIONS_SQL}),
c AS (SELECT model, ticker, date,
        sum({_R}) OVER w AS strategy, sum(actual) OVER w AS bh
      FROM cur WINDOW w AS (PARTITION BY model, ticker ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
f AS (SELECT ticker, min(model) AS model FROM cur GROUP BY ticker)
SELECT c.model, c.ticker, c.date, c.strategy, b.bh AS buy_hold
FROM c LEFT JOIN (SELECT c.ticker, c.date, c.bh FROM c JOIN f USING (ticker, model)) b
  ON b.ticker = c.ticker AND b.date = c.date"""

BEST_MODEL_SQL = f"""SELECT ticker, model, sharpe, ic FROM ({MODEL_COMPARISON_SQL})
ORDER BY sharpe DESC NULLS LAST, ticker, model LIMIT 1"""

MODEL_HEAD_TO_HEAD_SQL = f"""WITH cmp AS ({MODEL_COMPARISON_SQL}),
per AS (SELECT model, avg(sharpe) AS mean_sharpe FROM cmp GROUP BY model),
b AS (SELECT max(mean_sharpe) FILTER (WHERE model = 'baseline') AS b,
             max(mean_sharpe) FILTER (WHERE model = 'tuned') AS c FROM per)
SELECT model, mean_sharpe, CASE WHEN coalesce(c > b, false) THEN 'tuned' ELSE 'baseline' END AS winner
FROM per, b"""

SIGNAL_SCREEN_SQL = f"""SELECT ticker, coalesce(bool_or(ic > 0.05), false) AS has_signal,
       coalesce(bool_or(sharpe < 0), false) AS has_loss
FROM ({MODEL_COMPARISON_SQL}) GROUP BY ticker"""

PERFORMANCE_GRADES_SQL = f"""SELECT ticker, model,
  CASE WHEN sharpe > 0.3 THEN 'good' WHEN sharpe > 0 THEN 'warn' ELSE 'bad' END AS sharpe_grade,
  CASE WHEN ic > 0.05 THEN 'good' WHEN ic > 0 THEN 'warn' ELSE 'bad' END AS ic_grade,
  CASE WHEN max_dd < -3 THEN 'bad' ELSE 'warn' END AS dd_grade,
  CASE WHEN sharpe > 0.3 AND coalesce(ic > 0.05, false) THEN 'strong signal'
       WHEN sharpe > 0 THEN 'weak signal' ELSE 'no signal' END AS signal
FROM ({MODEL_COMPARISON_SQL})"""

SIGNAL_BACKTEST_COSTS_SQL = f"""
WITH p AS (SELECT model, ticker, date, actual, CAST(sign(predicted) AS INTEGER) AS s FROM ({CURRENT_PREDICTIONS_SQL})
           WHERE NOT isnan(actual) AND NOT isnan(predicted)),
h AS (SELECT *, coalesce(lag(s) OVER w, 0) AS position, coalesce(lag(s, 2) OVER w, 0) AS before
      FROM p WINDOW w AS (PARTITION BY model, ticker ORDER BY date)),
n AS (SELECT *, abs(position - before) AS traded, position * actual - {TRADE_COST} * abs(position - before) AS net FROM h),
c AS (SELECT *, sum(net) OVER (PARTITION BY model, ticker ORDER BY date) AS total FROM n),
d AS (SELECT *, total - max(total) OVER (PARTITION BY model, ticker ORDER BY date) AS dd FROM c)
SELECT model, ticker, avg(net) / (stddev_pop(net) + 1e-9) * sqrt(252 / 5.0) AS sharpe, min(dd) AS max_dd,
       CAST(sum(traded) AS DOUBLE) AS turnover, count(*) AS n_preds
FROM d GROUP BY model, ticker
"""
