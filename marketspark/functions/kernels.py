"""Small NumPy kernels run inside grouped tasks (one series per call).

They receive one ticker's or one basket's rows, already projected to the
needed columns, and return arrays. Nothing here touches Spark.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np

EULER_GAMMA = 0.5772156649015329


def stable_seed(seed: int, *parts) -> int:
    """A 32-bit seed from (seed, parts) that is the same on every machine."""
    h = hashlib.blake2b(repr((seed,) + tuple(str(p) for p in parts)).encode(), digest_size=4)
    return int.from_bytes(h.digest(), "little")


def average_path(n) -> np.ndarray:
    """c(n): mean unsuccessful-search path length in a binary search tree of n points."""
    n = np.asarray(n, dtype="float64")
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _random_splits(X: np.ndarray, node: np.ndarray, count: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A random feature (-1: none differs) and threshold for each of ``count`` nodes, from the rows that they hold."""
    order = np.argsort(node.astype(np.int16) if count < 2**15 else node, kind="stable")
    size = np.bincount(node, minlength=count)
    held = np.flatnonzero(size)
    starts = (np.cumsum(size) - size)[held]
    low, high = np.zeros((count, X.shape[1])), np.zeros((count, X.shape[1]))
    for j in range(X.shape[1]):
        values = X[:, j].take(order)
        low[held, j], high[held, j] = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
    usable = np.cumsum(high > low, axis=1)
    feature = np.argmax(usable > (rng.random(count) * usable[:, -1])[:, None], axis=1)
    each = np.arange(count)
    threshold = rng.uniform(low[each, feature], high[each, feature])
    return np.where(usable[:, -1] > 0, feature, -1), threshold


def isolation_forest_scores(X: np.ndarray, n_trees: int, sample: int,
                            rng: np.random.Generator) -> np.ndarray:
    """Score -2^(-E[h(x)] / c(psi)) of every row of X (Liu et al. 2008).

    All trees grow together, one depth at a time, and every row moves down with them.
    """
    n = X.shape[0]
    if n == 0:
        return np.zeros(0)
    psi = min(sample, n)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    columns = np.ascontiguousarray(X.T).ravel()
    # The rows that each tree is grown from, and all rows, each with its node.
    grown = np.concatenate([rng.choice(n, size=psi, replace=False) for _ in range(n_trees)])
    grown_node = np.repeat(np.arange(n_trees), psi)
    row, node = np.tile(np.arange(n), n_trees), np.repeat(np.arange(n_trees), n)
    count, total = n_trees, np.zeros(n)

    def descend(row, node, child, place, threshold):
        """The child that each row moves on to."""
        return child.take(node) + (columns.take(place.take(node) + row) >= threshold.take(node))

    for depth in range(max_depth + 1):
        size = np.bincount(grown_node, minlength=count)
        feature, threshold = np.full(count, -1), np.zeros(count)
        if depth < max_depth and len(grown):
            feature, threshold = _random_splits(X.take(grown, axis=0), grown_node, count, rng)
        split = feature >= 0
        open_ = split.take(node)
        done = np.flatnonzero(~open_)
        total += np.bincount(row.take(done), weights=(depth + average_path(size)).take(node.take(done)), minlength=n)
        count = 2 * int(split.sum())
        if not count:
            break
        if len(done):
            going = np.flatnonzero(open_)
            row, node = row.take(going), node.take(going)
            going = np.flatnonzero(split.take(grown_node))
            grown, grown_node = grown.take(going), grown_node.take(going)
        splits = 2 * (np.cumsum(split) - 1), feature * n, threshold
        node, grown_node = descend(row, node, *splits), descend(grown, grown_node, *splits)
    c = float(average_path(np.array([psi]))[0]) or 1.0
    return -np.power(2.0, -(total / n_trees) / c)


# --- least squares and distributions ----------------------------------------

def ols(X: np.ndarray, y: np.ndarray):
    """Least squares: (beta, ssr, XtX^-1 or pseudo-inverse)."""
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    xtx_inv = np.linalg.pinv(X.T @ X)
    return beta, float(resid @ resid), xtx_inv


def normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail P(F > f) of the F(d1, d2) distribution."""
    if not np.isfinite(f):
        return float("nan")
    if f <= 0:
        return 1.0
    return incomplete_beta(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))
