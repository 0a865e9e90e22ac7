"""NumPy kernels for volatility, seasonal decomposition and trend forecasts.

One call handles one series. The Spark operators in
:mod:`marketspark.operators.forecasting` run them per ticker, per
(ticker, fold) or per indicator inside ``applyInPandas``.
"""

from __future__ import annotations

import math

import numpy as np

from marketspark.functions.arima import minimise

# --- GARCH(1,1) -------------------------------------------------------------------


def _backcast(e: np.ndarray) -> float:
    """Exponentially weighted start variance from the first residuals."""
    tau = min(75, len(e))
    w = 0.94 ** np.arange(tau)
    return float(np.sum(w * e[:tau] ** 2) / w.sum())


def _decayed_sums(x: np.ndarray, decay: np.ndarray) -> np.ndarray:
    """y[t] = x[t] + decay y[t-1] along the last axis, by doubling the reach of the sums."""
    y, reach = np.array(x, dtype="float64"), 1
    while reach < y.shape[-1] and decay.max() > 1e-20:
        y[..., reach:] += decay * y[..., :-reach]
        decay, reach = decay * decay, 2 * reach
    return y


def garch_variance(e: np.ndarray, omega: float, alpha: float, beta: float,
                   start: float) -> np.ndarray:
    """s2[0] = start; s2[t] = omega + alpha e[t-1]^2 + beta s2[t-1]; parameters may be columns, one row per fit."""
    fresh = omega + alpha * e * e
    fresh[..., 1:] = fresh[..., :-1].copy()
    fresh[..., 0] = start
    return _decayed_sums(fresh, np.asarray(beta))


#: Likelihood a step that a descent must gain to go on while it is compared with others.
ROUGH = 1e-3
#: Starts (alpha, beta) of a fit; omega then gives the series' variance.
GARCH_STARTS = (0.1, 0.85), (0.03, 0.96), (0.15, 0.5)


def _garch_params(u: np.ndarray, mean: float, var: float):
    """Columns mu, omega, alpha, beta of free places ``u``: omega > 0, alpha, beta >= 0 and alpha + beta < 1."""
    u = u.T[:, :, None]
    a, b = np.exp(np.minimum(u[2:], 50.0))
    return mean + u[0] * math.sqrt(var), np.exp(np.clip(u[1], -50.0, 50.0)) * var, a / (1 + a + b), b / (1 + a + b)


def garch_fit(r: np.ndarray) -> dict:
    """Normal GARCH(1,1) with constant mean by maximum likelihood.

    A quasi-Newton descent from a few starts, of which the likeliest goes on to the end. The slope of the
    likelihood needs one more recursion, backwards in time.
    """
    r = np.asarray(r, dtype="float64")
    n = len(r)
    mean, var = float(r.mean()), float(np.var(r)) or 1.0
    start = _backcast(r - mean)

    def look(u, rows):
        mu, omega, alpha, beta = _garch_params(u, mean, var)
        e = r - mu
        s2 = garch_variance(e, omega, alpha, beta, start)
        part = e * e / s2
        cost = 0.5 * np.sum(np.log(2 * math.pi) + np.log(s2) + part, axis=1)
        onward = _decayed_sums(((1 - part) / s2)[:, ::-1] / 2, beta)[:, -2::-1]
        before = e[:, :-1]
        by_omega, by_alpha, by_beta = (np.sum(onward * x, axis=1) for x in (1.0, before * before, s2[:, :-1]))
        by_mu = -np.sum(e / s2, axis=1) - 2 * alpha[:, 0] * np.sum(onward * before, axis=1)
        alpha, beta = alpha[:, 0], beta[:, 0]
        shared = alpha * by_alpha + beta * by_beta
        slope = np.column_stack([by_mu * math.sqrt(var), by_omega * omega[:, 0], alpha * (by_alpha - shared), beta * (by_beta - shared)])
        return np.where(np.isfinite(cost), cost, 1e300) / n, slope / n

    places = np.array([[0.0, math.log(1 - a - b), math.log(a / (1 - a - b)), math.log(b / (1 - a - b))] for a, b in GARCH_STARTS])
    with np.errstate(all="ignore"):
        places, costs, turn = minimise(look, places, None, ROUGH / n)
        likeliest = [int(np.argmin(costs))]
        place, cost, _ = minimise(look, places[likeliest], turn[likeliest], 1e-6 / n)
    mu, omega, alpha, beta = (float(x[0, 0]) for x in _garch_params(place, mean, var))
    s2 = garch_variance(r - mu, omega, alpha, beta, start)
    loglik = -float(cost[0]) * n
    k = 4
    return {"mu": mu, "omega": omega, "alpha": alpha, "beta": beta, "loglik": loglik,
            "aic": 2 * k - 2 * loglik, "bic": k * math.log(n) - 2 * loglik,
            "cond_vol": np.sqrt(s2)}


# --- STL (Cleveland et al. 1990) ------------------------------------------------------

#: Neighbours held at once while smoothing.
SMOOTH_CELLS = 1 << 18


def smooth(y: np.ndarray, w: np.ndarray, span: int, beyond: int = 0) -> np.ndarray:
    """Locally linear fits of evenly spaced values (the last axis), each from its ``span`` nearest neighbours.

    Also ``beyond`` places before the first value and after the last one. Only the neighbours are
    looked at, for blocks of places at once, so long series with a narrow span stay cheap. Where
    every neighbour has weight 0, all count alike.
    """
    n = y.shape[-1]
    q = min(span, n)
    out = np.empty((*y.shape[:-1], n + 2 * beyond))
    places = out.shape[-1]
    step = max(1, SMOOTH_CELLS * n // (q * y.size))
    values, weights = (np.lib.stride_tricks.sliding_window_view(a, q, axis=-1) for a in (y, w))
    for start in range(0, places, step):
        at = np.arange(start, min(start + step, places)) - beyond
        first = np.clip(at - q // 2, 0, n - q)
        x = first[:, None] + np.arange(q) - at[:, None]
        reach = np.maximum(np.abs(x).max(axis=1) + max(span - n, 0) / 2.0, 1e-12)
        near = (1 - np.minimum(np.abs(x) / reach[:, None], 1) ** 3) ** 3
        wt, yw = near * weights[..., first, :], values[..., first, :]
        wt = np.where(wt.sum(axis=-1, keepdims=True) > 0, wt, near + 1e-12)
        total = wt.sum(axis=-1)
        mean_x, mean_y = (wt * x).sum(axis=-1) / total, (wt * yw).sum(axis=-1) / total
        off = x - mean_x[..., None]
        spread = (wt * off * off).sum(axis=-1)
        slope = np.divide((wt * off * (yw - mean_y[..., None])).sum(axis=-1), spread, out=np.zeros(total.shape), where=spread > 1e-12)
        out[..., start:start + len(at)] = mean_y - slope * mean_x
    return out


def _odd(v: float) -> int:
    n = int(math.ceil(v))
    return n if n % 2 else n + 1


def _moving_average(x: np.ndarray, m: int) -> np.ndarray:
    c = np.cumsum(np.r_[0.0, x])
    return (c[m:] - c[:-m]) / m


def stl(y: np.ndarray, period: int = 12, seasonal: int = 7, robust: bool = True,
        inner: int = 2, outer: int = 15) -> dict:
    """Seasonal-trend decomposition by LOESS; trend + seasonal + resid == y."""
    y = np.asarray(y, dtype="float64")
    n = len(y)
    trend_span = _odd(1.5 * period / (1 - 1.5 / seasonal))
    low_span = _odd(period)
    trend, season, rw = np.zeros(n), np.zeros(n), np.ones(n)
    longer = n % period or period
    index = np.arange(period)[:, None] + period * np.arange(-(-n // period))
    for it in range(outer if robust else 1):
        for _ in range(inner):
            detr = y - trend
            cycle = np.zeros(n + 2 * period)
            for rows in (slice(0, longer), slice(longer, period)):  # the same day of every period, by number of periods
                if rows.start < rows.stop:
                    days = index[rows] if rows.stop == longer else index[rows, :-1]
                    places = np.pad(days + period, ((0, 0), (1, 1)), mode="reflect", reflect_type="odd")
                    cycle[places] = smooth(detr[days], rw[days], seasonal, beyond=1)
            low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
            season = cycle[period:period + n] - smooth(low, np.ones(n), low_span)
            trend = smooth(y - season, rw, trend_span)
        if robust:
            resid = y - season - trend
            h = 6.0 * np.median(np.abs(resid))
            if h <= 1e-12 * np.ptp(y):  # an exact fit, up to rounding
                break
            u = np.clip(np.abs(resid) / h, 0, 1)
            rw = (1 - u ** 2) ** 2
        if not robust or it == outer - 1:
            break
    return {"trend": trend, "seasonal": season, "resid": y - trend - season}


# --- piecewise-linear trend with yearly seasonality -------------------------------------


def _fourier(t_days: np.ndarray, order: int, period: float = 365.25) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        a = 2 * math.pi * k * t_days / period
        cols += [np.sin(a), np.cos(a)]
    return np.column_stack(cols)


def sparse_fit(gram: np.ndarray, target: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """The exact minimum of b'Gb/2 - b't + sum(penalty |b|).

    Coefficients with a penalty enter one by one, where the slope exceeds it, with a fixed sign. Each
    solve over those that entered stops where one of them reaches zero, and drops it. The objective
    falls with every step, so no set of signs comes twice and the search ends.
    """
    gram = gram + np.diag(np.full(len(gram), 1e-12 * np.trace(gram)))
    b, sign = np.zeros(len(gram)), np.zeros(len(gram))
    inside = penalty == 0
    while True:
        while True:
            aim = np.zeros(len(gram))
            aim[inside] = np.linalg.solve(gram[np.ix_(inside, inside)], (target - penalty * sign)[inside])
            crossed = inside & (penalty > 0) & (aim * sign <= 0)
            if not crossed.any():
                break
            share = np.where(crossed, b / np.where(crossed, b - aim, 1), np.inf)
            first = int(np.argmin(share))
            b = b + share[first] * (aim - b)
            b[first], sign[first], inside[first] = 0, 0, False
            if share[first] <= 0:  # only rounding let it enter
                return b
        b = aim
        slope = target - gram @ b
        excess = np.where(inside, 0, np.abs(slope) - penalty)
        new = int(np.argmax(excess))
        if excess[new] <= 1e-9 * max(np.abs(target).max(), 1e-300):
            return b
        inside[new], sign[new] = True, np.sign(slope[new])


def trend_forecast(t_days: np.ndarray, y: np.ndarray, future_days: np.ndarray,
                   n_changepoints: int = 25, changepoint_range: float = 0.8,
                   changepoint_scale: float = 0.05, seasonality_scale: float = 10.0,
                   fourier_order: int = 10) -> dict:
    """Piecewise-linear trend plus yearly Fourier terms, fitted as a MAP estimate.

    Rate changes at the candidate changepoints carry a Laplace prior (an L1
    penalty), the seasonal coefficients a Gaussian one (a ridge penalty).
    Changepoints are spread evenly over the first part of the history, between
    observations where it is short. Intervals are analytic: +-1.96 residual
    standard deviations.
    """
    t_days = np.asarray(t_days, dtype="float64")
    y = np.asarray(y, dtype="float64")
    t0, span = t_days[0], max(t_days[-1] - t_days[0], 1.0)
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    hist_n = len(y)
    last = max(math.floor(hist_n * changepoint_range) - 1, 0)
    places = np.linspace(0, last, n_changepoints + 1)[1:]
    cps = (np.interp(places if last < n_changepoints else places.round(), np.arange(hist_n), t_days) - t0) / span

    def design(td):
        s = (td - t0) / span
        A = (s[:, None] > cps[None, :]) * (s[:, None] - cps[None, :])
        return np.column_stack([np.ones(len(td)), s, A, _fourier(td, fourier_order)])

    X = design(t_days)
    n_trend = 2 + len(cps)
    beta, *_ = np.linalg.lstsq(X[:, :2], ys, rcond=None)
    sigma2 = max(float(np.var(ys - X[:, :2] @ beta)), 1e-6)
    lam1 = sigma2 / changepoint_scale
    lam2 = sigma2 / seasonality_scale ** 2
    ridge, sparse = np.zeros(X.shape[1]), np.zeros(X.shape[1])
    ridge[n_trend:], sparse[2:n_trend] = lam2, lam1
    b = sparse_fit(X.T @ X + np.diag(ridge), X.T @ ys, sparse)
    resid = ys - X @ b
    sd = float(np.std(resid)) * scale
    td_all = np.r_[t_days, np.asarray(future_days, dtype="float64")]
    Xa = design(td_all)
    trend = Xa[:, :n_trend] @ b[:n_trend] * scale
    yearly = Xa[:, n_trend:] @ b[n_trend:] * scale
    yhat = trend + yearly
    return {"yhat": yhat, "trend": trend, "yearly": yearly, "lower": yhat - 1.96 * sd,
            "upper": yhat + 1.96 * sd, "changepoints": len(cps)}
