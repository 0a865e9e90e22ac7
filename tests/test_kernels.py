"""Known-answer and property checks of the NumPy kernels run inside grouped tasks."""
from __future__ import annotations

import cProfile
import itertools
import math
import pstats

import numpy as np
import pandas as pd

from marketspark.functions import econometrics as ec
from marketspark.functions import forecasting as fc
from marketspark.functions.kernels import isolation_forest_scores


def test_adf_and_kpss_separate_noise_from_random_walk():
    rng = np.random.default_rng(7)
    noise = rng.standard_normal(800)
    walk = np.cumsum(rng.standard_normal(800))
    assert ec.adf_test(noise)[1] < 0.01
    assert ec.adf_test(walk)[1] > 0.05
    assert ec.kpss_test(noise)[1] >= 0.05
    assert ec.kpss_test(walk)[1] <= 0.05


def test_mackinnon_bounds_and_monotone():
    assert ec.mackinnon_p(5.0) == 1.0
    assert ec.mackinnon_p(-30.0) == 0.0
    ps = [ec.mackinnon_p(t) for t in np.linspace(-6, 2, 50)]
    assert all(a <= b + 1e-12 for a, b in zip(ps, ps[1:]))
    assert abs(ec.mackinnon_p(-2.86) - 0.05) < 0.01


def test_granger_finds_planted_lead_in_one_direction():
    rng = np.random.default_rng(3)
    x = rng.standard_normal(600)
    y = np.r_[0.0, 0.8 * x[:-1]] + 0.5 * rng.standard_normal(600)
    assert ec.granger_f(y, x, 1)[1] < 1e-6
    assert ec.granger_f(x, y, 1)[1] > 0.01


def test_var_recovers_coefficients_and_shares_sum_to_one():
    rng = np.random.default_rng(5)
    A = np.array([[0.5, 0.2], [-0.1, 0.3]])
    Y = np.zeros((3000, 2))
    for t in range(1, 3000):
        Y[t] = A @ Y[t - 1] + rng.standard_normal(2)
    fit = ec.var_fit(Y, 1)
    assert np.allclose(fit["A"][0], A, atol=0.05)
    assert ec.var_select_lag(Y, 5) == 1
    phi = ec.var_ma(fit["A"], 2, 3)
    assert np.allclose(phi[1], fit["A"][0]) and np.allclose(phi[0], np.eye(2))
    shares = ec.var_fevd(phi, fit["sigma_ml"], 2)
    assert np.allclose(shares.sum(axis=2), 1.0)


def test_garch_recovers_planted_parameters():
    rng = np.random.default_rng(11)
    n, om, al, be = 3000, 0.05, 0.1, 0.85
    e, s2 = np.zeros(n), np.zeros(n)
    s2[0] = om / (1 - al - be)
    for t in range(n):
        if t:
            s2[t] = om + al * e[t - 1] ** 2 + be * s2[t - 1]
        e[t] = math.sqrt(s2[t]) * rng.standard_normal()
    fit = fc.garch_fit(e)
    assert abs(fit["alpha"] - al) < 0.05 and abs(fit["beta"] - be) < 0.07
    assert fit["alpha"] + fit["beta"] < 1 and fit["omega"] > 0


def test_garch_fit_takes_few_passes_and_ends_at_a_peak(monkeypatch):
    r = np.random.default_rng(4).standard_t(5, 1500)
    looked, variance = [], fc.garch_variance
    monkeypatch.setattr(fc, "garch_variance", lambda *a: looked.append(1) or variance(*a))
    fit = fc.garch_fit(r)
    assert len(looked) < 150

    def loglik(mu, omega, alpha, beta):
        s2 = variance(r - mu, omega, alpha, beta, fit["cond_vol"][0] ** 2)
        return -0.5 * np.sum(np.log(2 * math.pi * s2) + (r - mu) ** 2 / s2)

    best = [fit[k] for k in ("mu", "omega", "alpha", "beta")]
    assert math.isclose(loglik(*best), fit["loglik"], rel_tol=1e-9)
    for i, factor in itertools.product(range(4), (0.98, 1.02)):
        assert loglik(*(v * factor if i == j else v for j, v in enumerate(best))) < fit["loglik"] + 1e-3


def test_garch_variance_matches_recursion():
    e = np.random.default_rng(2).standard_normal(300)
    s2 = fc.garch_variance(e, 0.1, 0.2, 0.7, 1.5)
    ref = [1.5]
    for t in range(1, 300):
        ref.append(0.1 + 0.2 * e[t - 1] ** 2 + 0.7 * ref[-1])
    assert np.allclose(s2, ref)


def test_stl_parts_sum_to_series_and_find_the_season():
    m = np.arange(96)
    season = np.sin(2 * np.pi * m / 12)
    y = 0.03 * m + season + 0.05 * np.random.default_rng(0).standard_normal(96)
    d = fc.stl(y)
    assert np.allclose(d["trend"] + d["seasonal"] + d["resid"], y, rtol=1e-9, atol=1e-12)
    assert np.corrcoef(d["seasonal"], season)[0, 1] > 0.95


def test_sparse_fit_is_the_minimum():
    rng = np.random.default_rng(12)
    for _ in range(40):
        x, y = rng.normal(size=(30, 12)).cumsum(axis=0), rng.normal(size=30)
        penalty = np.r_[0, 0, rng.uniform(0.1, 20, 10)]
        b = fc.sparse_fit(x.T @ x, x.T @ y, penalty)
        slope = x.T @ (y - x @ b)
        assert np.allclose(slope[b != 0], (penalty * np.sign(b))[b != 0], atol=1e-5)
        assert np.all(np.abs(slope) <= penalty + 1e-5)


def test_short_histories_have_all_changepoints():
    for n in (24, 30, 31, 32, 33, 60):
        days = np.arange(n) * 30.4
        out = fc.trend_forecast(days, 5 + days / 100, days[-1] + np.array([30.4]))
        assert out["changepoints"] == 25
        assert np.allclose(out["yhat"], 5 + np.append(days, days[-1] + 30.4) / 100, atol=1e-3)


def test_trend_forecast_interval_contains_forecast():
    days = np.arange(60) * 30.4
    y = 0.01 * days + np.sin(2 * np.pi * days / 365.25)
    out = fc.trend_forecast(days, y, days[-1] + np.array([30.4, 60.8, 91.2]))
    assert np.all(out["lower"] <= out["yhat"]) and np.all(out["yhat"] <= out["upper"])
    assert np.allclose(out["yhat"], out["trend"] + out["yearly"])


def test_isolation_forest_scores_planted_outlier_lowest():
    rng = np.random.default_rng(0)
    X = np.vstack([rng.standard_normal((300, 4)), [[8.0, 8.0, 8.0, 8.0]]])
    s = isolation_forest_scores(X, 100, 256, np.random.default_rng(42))
    assert np.all((s >= -1) & (s < 0))
    assert np.argmin(s) == 300


def calls_of(work) -> int:
    """How many functions ``work`` calls, a measure of its time that no machine changes."""
    profile = cProfile.Profile()
    profile.runcall(work)
    return pstats.Stats(profile).total_calls


def test_isolation_trees_grow_together():
    X = np.random.default_rng(3).normal(size=(1200, 4))
    assert calls_of(lambda: isolation_forest_scores(X, 100, 256, np.random.default_rng(42))) < 5000


def test_scaling_leaves_an_equal_feature_at_zero():
    from marketspark.operators import validation
    X = np.column_stack([np.full(50, 0.1), np.arange(50.0)])
    scaled = validation.standardised(X, np.arange(50) < 30)
    assert not scaled[:, 0].any()
    assert np.allclose(scaled[:, 1], (np.arange(50) - 14.5) / np.arange(30).std())
