"""NumPy kernels for unit-root, causality and vector-autoregression tests.

Each function takes one ordered series (or one basket matrix) as arrays and
returns plain numbers; the Spark operators in
:mod:`marketspark.operators.econometrics` call them once per group inside
``applyInPandas``. No numerical library beyond NumPy is needed.
"""

from __future__ import annotations

import math

import numpy as np

from marketspark.functions.kernels import f_sf, normal_cdf

# MacKinnon (1994) response-surface coefficients for the ADF p-value, one
# series, constant-only regression: bounds, switch point, and the
# polynomials used below and above it.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)

# KPSS level-stationarity critical values and their p-values (Kwiatkowski et al. 1992).
KPSS_CRITICAL = (0.347, 0.463, 0.574, 0.739)
KPSS_PVALUES = (0.10, 0.05, 0.025, 0.01)


def _ols(X: np.ndarray, y: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, float(resid @ resid)


def _aic(ssr: float, nobs: int, n_params: int) -> float:
    llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1.0)
    return -2.0 * llf + 2.0 * n_params


def mackinnon_p(stat: float) -> float:
    """Approximate ADF p-value (constant, one series)."""
    if not np.isfinite(stat):
        return float("nan")
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALL_P if stat <= ADF_TAU_STAR else ADF_LARGE_P
    return normal_cdf(sum(c * stat ** i for i, c in enumerate(coef)))


def _adf_design(y: np.ndarray, lags: int):
    """dy[t] on [y[t-1], dy[t-1..t-lags], 1] over t with all lags present."""
    dy = np.diff(y)
    nobs = len(dy) - lags
    cols = [y[lags:len(y) - 1]]
    for j in range(1, lags + 1):
        cols.append(dy[lags - j:len(dy) - j])
    return np.column_stack(cols + [np.ones(nobs)]), dy[lags:]


def adf_test(y: np.ndarray):
    """(statistic, p-value, used lag): lag by AIC on a common sample, then refit."""
    y = np.asarray(y, dtype="float64")
    n = len(y)
    max_lag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)
    X_all, dy_all = _adf_design(y, max_lag)
    best_aic, best_lag = math.inf, 0
    for k in range(max_lag + 1):
        X = np.column_stack([X_all[:, :1 + k], X_all[:, -1:]])
        _, ssr = _ols(X, dy_all)
        aic = _aic(ssr, len(dy_all), X.shape[1]) if ssr > 0 else -math.inf
        if aic < best_aic:
            best_aic, best_lag = aic, k
    X, dy = _adf_design(y, best_lag)
    beta, ssr = _ols(X, dy)
    dof = len(dy) - X.shape[1]
    if dof <= 0 or ssr <= 0:
        return float("nan"), float("nan"), best_lag
    cov = ssr / dof * np.linalg.pinv(X.T @ X)
    stat = float(beta[0] / math.sqrt(cov[0, 0]))
    return stat, mackinnon_p(stat), best_lag


def kpss_bandwidth(e: np.ndarray) -> int:
    """Hobijn et al. (1998) automatic bandwidth for the Bartlett kernel."""
    n = len(e)
    cov_lags = int(n ** (2.0 / 9.0))
    s0 = float(e @ e) / n
    s1 = 0.0
    for i in range(1, cov_lags + 1):
        prod = float(e[i:] @ e[:n - i]) / (n / 2.0)
        s0 += prod
        s1 += i * prod
    if s0 == 0:
        return 0
    gamma = 1.1447 * ((s1 / s0) ** 2) ** (1.0 / 3.0)
    return min(int(gamma * n ** (1.0 / 3.0)), n - 1)


def kpss_test(y: np.ndarray):
    """(statistic, interpolated p-value, lags) of the level-stationarity test."""
    y = np.asarray(y, dtype="float64")
    n = len(y)
    e = y - y.mean()
    lags = kpss_bandwidth(e)
    s2 = float(e @ e)
    for j in range(1, lags + 1):
        s2 += 2.0 * (1.0 - j / (lags + 1.0)) * float(e[j:] @ e[:n - j])
    s2 /= n
    if s2 <= 0:
        return float("nan"), float("nan"), lags
    stat = float(np.sum(np.cumsum(e) ** 2) / (n * n * s2))
    p = float(np.interp(stat, KPSS_CRITICAL, KPSS_PVALUES))
    return stat, p, lags


def granger_f(y: np.ndarray, x: np.ndarray, lag: int):
    """F statistic and p-value that lags 1..lag of x help predict y (both with a constant)."""
    y = np.asarray(y, dtype="float64")
    x = np.asarray(x, dtype="float64")
    n = len(y) - lag
    dof = n - 2 * lag - 1
    if n <= 0 or dof <= 0:
        return float("nan"), float("nan")
    ylags = np.column_stack([y[lag - j:len(y) - j] for j in range(1, lag + 1)])
    xlags = np.column_stack([x[lag - j:len(x) - j] for j in range(1, lag + 1)])
    target = y[lag:]
    const = np.ones((n, 1))
    _, ssr_r = _ols(np.hstack([ylags, const]), target)
    _, ssr_u = _ols(np.hstack([ylags, xlags, const]), target)
    if ssr_u <= 0:
        return float("nan"), float("nan")
    f = ((ssr_r - ssr_u) / lag) / (ssr_u / dof)
    return float(f), f_sf(f, lag, dof)


# --- vector autoregression ------------------------------------------------------

def var_design(Y: np.ndarray, p: int, offset: int = 0):
    """Regressors [1, Y[t-1], ..., Y[t-p]] and targets Y[t] for t >= offset + p."""
    T = Y.shape[0]
    start = offset + p
    rows = T - start
    blocks = [np.ones((rows, 1))]
    for j in range(1, p + 1):
        blocks.append(Y[start - j:T - j])
    return np.hstack(blocks), Y[start:]


def var_fit(Y: np.ndarray, p: int, offset: int = 0) -> dict:
    """Per-equation least squares with a constant; coefficients, errors and criteria."""
    X, Z = var_design(Y, p, offset)
    T, k = Z.shape
    B, *_ = np.linalg.lstsq(X, Z, rcond=None)
    resid = Z - X @ B
    sigma_ml = resid.T @ resid / T
    dof = T - (k * p + 1)
    sigma_u = resid.T @ resid / dof if dof > 0 else np.full((k, k), np.nan)
    xtx_inv = np.linalg.pinv(X.T @ X)
    se = np.sqrt(np.outer(np.diag(xtx_inv), np.diag(sigma_u)))
    sign, logdet = np.linalg.slogdet(sigma_ml)
    logdet = logdet if sign > 0 else -np.inf
    free = p * k * k + k
    return {
        "coef": B, "se": se, "sigma_ml": sigma_ml, "T": T, "k": k, "p": p,
        "A": [B[1 + (j - 1) * k:1 + j * k].T for j in range(1, p + 1)],
        "aic": logdet + 2.0 * free / T,
        "bic": logdet + math.log(T) * free / T,
        "hqic": logdet + 2.0 * math.log(math.log(T)) * free / T,
    }


def var_select_lag(Y: np.ndarray, max_lags: int = 10) -> int:
    """AIC-best lag in 0..max_lags, every lag fitted on the same sample."""
    k = Y.shape[1]
    best, best_p = math.inf, 0
    for p in range(max_lags + 1):
        X, Z = var_design(Y, p, max_lags - p)
        T = Z.shape[0]
        B, *_ = np.linalg.lstsq(X, Z, rcond=None)
        resid = Z - X @ B
        sign, logdet = np.linalg.slogdet(resid.T @ resid / T)
        aic = (logdet if sign > 0 else -np.inf) + 2.0 * p * k * k / T
        if aic < best:
            best, best_p = aic, p
    return best_p


def var_ma(A: list[np.ndarray], k: int, steps: int) -> np.ndarray:
    """Phi_0..Phi_steps with Phi_0 = I and Phi_h = sum_j Phi_{h-j} A_j."""
    phi = np.zeros((steps + 1, k, k))
    phi[0] = np.eye(k)
    for h in range(1, steps + 1):
        for j in range(1, min(h, len(A)) + 1):
            phi[h] += phi[h - j] @ A[j - 1]
    return phi


def var_fevd(phi: np.ndarray, sigma: np.ndarray, horizons: int) -> np.ndarray:
    """Shares[H-1, i, j] of series i's H-step error variance due to shock j."""
    try:
        P = np.linalg.cholesky(sigma)
    except np.linalg.LinAlgError:  # series that move exactly together have no shares of their own
        return np.full((horizons, len(sigma), len(sigma)), np.nan)
    theta = phi[:horizons] @ P
    cum = np.cumsum(theta ** 2, axis=0)
    return cum / cum.sum(axis=2, keepdims=True)
