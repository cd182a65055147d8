"""Least-squares fit of Holt's additive-trend exponential smoothing.

Model (Holt 1957)::

    level[t] = alpha * y[t] + (1 - alpha) * (level[t-1] + trend[t-1])
    trend[t] = beta * (level[t] - level[t-1]) + (1 - beta) * trend[t-1]
    prediction of y[t] = level[t-1] + trend[t-1]

The fit minimises the sum of squared one-step errors over ``alpha``,
``beta`` (``0 <= beta <= alpha <= 1``), the starting level and the starting
trend.  For fixed ``alpha`` and ``beta`` the recursion is linear in the
starting state, so the errors are ``r - H @ (level0, trend0)`` and the best
starting state is a 2x2 least-squares solve.  ``alpha`` and ``beta`` are
searched on a grid that is then refined around the best point.  Near-ties
in the error go to the smallest parameters, which keeps exact lines stable.

This module runs inside Spark tasks on Arrow batches; it works on NumPy
arrays of equal-length series at once.
"""

from __future__ import annotations

import numpy as np

COARSE_STEP = 0.025
# (step, half-width in steps) of the local refinements around the best point.
REFINE_STEPS = ((0.005, 5),)
# Pattern-search polish after the grids: first step and number of rounds.
POLISH_STEP = 0.0025
POLISH_ROUNDS = 6
# Elements per temporary array (series x grid points x months): a task's arrays should fit the processor's caches.
CHUNK_ELEMENTS = 200_000


def _grid(step: float) -> np.ndarray:
    ticks = np.round(np.arange(0.0, 1.0 + step / 2, step), 10)
    pairs = [(a, b) for a in ticks for b in ticks if b <= a + 1e-12]
    return np.array(pairs, dtype=float)


COARSE_GRID = _grid(COARSE_STEP)


def _normal_sums(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray):
    """Least-squares sums for every series and parameter pair, (S, G) each.

    Runs the data recursion from a zero state and the two data-free unit
    recursions in error form, accumulating ``sum h1^2, h1 h2, h2^2``,
    ``sum h1 r, h2 r`` and ``sum r^2`` on the fly: nothing of size
    series x grid x months is kept.  Where all series share the parameters
    (``alpha`` of one row), the unit recursions run once for all of them.
    """
    n = y.shape[1]
    shape = np.broadcast_shapes((y.shape[0], 1), alpha.shape)
    a, ab = alpha, alpha * beta
    lz, bz = np.zeros(shape), np.zeros(shape)
    l1, b1 = np.ones(alpha.shape), np.zeros(alpha.shape)
    l2, b2 = np.zeros(alpha.shape), np.ones(alpha.shape)
    sums = {k: np.zeros(alpha.shape) for k in ("a11", "a12", "a22")} | {k: np.zeros(shape) for k in ("c1", "c2", "rr")}
    for t in range(n):
        predicted = lz + bz
        r = y[:, t][:, None] - predicted
        p1 = l1 + b1
        p2 = l2 + b2
        sums["a11"] += p1 * p1
        sums["a12"] += p1 * p2
        sums["a22"] += p2 * p2
        sums["c1"] += p1 * r
        sums["c2"] += p2 * r
        sums["rr"] += r * r
        lz = predicted + a * r
        bz = bz + ab * r
        l1 = p1 - a * p1
        b1 = b1 - ab * p1
        l2 = p2 - a * p2
        b2 = b2 - ab * p2
    return sums


def _from_sums(sums):
    """Best starting state and its error from the normal-equation sums."""
    a11, a12, a22, c1, c2, rr = (sums[k] for k in ("a11", "a12", "a22", "c1", "c2", "rr"))
    det = a11 * a22 - a12 * a12
    regular = np.abs(det) > 1e-10 * np.maximum(a11 * a22, 1e-300)
    safe = np.where(regular, det, 1.0)
    l0 = (a22 * c1 - a12 * c2) / safe
    b0 = (a11 * c2 - a12 * c1) / safe
    if not np.all(regular):
        # rank one: M = trace * v v', pinv(M) c = (v . c / trace) v
        trace = a11 + a22
        use_first = a11 >= a22
        v1 = np.where(use_first, a11, a12)
        v2 = np.where(use_first, a12, a22)
        norm = np.sqrt(v1 * v1 + v2 * v2)
        norm = np.where(norm > 0, norm, 1.0)
        v1, v2 = v1 / norm, v2 / norm
        proj = (v1 * c1 + v2 * c2) / np.where(trace > 0, trace, 1.0)
        proj = np.where(trace > 0, proj, 0.0)
        l0 = np.where(regular, l0, proj * v1)
        b0 = np.where(regular, b0, proj * v2)
    sse = rr - 2 * (l0 * c1 + b0 * c2) + l0 * l0 * a11 + 2 * l0 * b0 * a12 + b0 * b0 * a22
    return l0, b0, np.maximum(sse, 0.0)


def _solve(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray):
    """Best starting state and error for each series and parameter pair."""
    return _from_sums(_normal_sums(y, alpha, beta))


def _pick(sse: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Index of the smallest error per row; near-ties go to the first index."""
    sse = np.where(np.isfinite(sse), sse, np.inf)
    best = sse.min(axis=1)
    tol = 1e-9 * np.maximum(best, 0) + 1e-12 * scale
    within = sse <= (best + tol)[:, None]
    return within.argmax(axis=1)


def _local_grid(center_a: np.ndarray, center_b: np.ndarray, step: float, span: int = 5):
    """Grid of (alpha, beta) around each centre, clipped to 0 <= b <= a <= 1."""
    offs = np.arange(-span, span + 1) * step
    da, db = np.meshgrid(offs, offs, indexing="ij")
    a = np.clip(center_a[:, None] + da.ravel()[None, :], 0.0, 1.0)
    b = np.clip(center_b[:, None] + db.ravel()[None, :], 0.0, 1.0)
    b = np.minimum(b, a)
    return np.round(a, 12), np.round(b, 12)


def _run(y: np.ndarray, alpha, beta, level0, trend0):
    """Run the recursion; return final level, final trend and the error sum."""
    lv = np.array(level0, dtype=float)
    tr = np.array(trend0, dtype=float)
    sse = np.zeros_like(lv)
    for t in range(y.shape[1]):
        yt = y[:, t]
        pred = lv + tr
        sse = sse + (yt - pred) ** 2
        nl = alpha * yt + (1.0 - alpha) * pred
        tr = beta * (nl - lv) + (1.0 - beta) * tr
        lv = nl
    return lv, tr, sse


def _polish(y: np.ndarray, best, scale: np.ndarray):
    """Pattern search around the best grid point, one step size per series.

    Each round tries the four axis neighbours (clipped to 0 <= beta <= alpha
    <= 1); a series moves to a better neighbour or halves its step.
    """
    a, b, l0, b0, sse = (np.array(v, dtype=float) for v in best)
    step = np.full(a.shape, POLISH_STEP)
    take = np.arange(a.shape[0])
    for _ in range(POLISH_ROUNDS):
        ca = np.stack([a + step, a - step, a, a], axis=1)
        cb = np.stack([b, b, b + step, b - step], axis=1)
        ca = np.clip(ca, 0.0, 1.0)
        cb = np.minimum(np.clip(cb, 0.0, 1.0), ca)
        nl0, nb0, nsse = _solve(y, ca, cb)
        nsse = np.where(np.isfinite(nsse), nsse, np.inf)
        k = nsse.argmin(axis=1)
        cand = nsse[take, k]
        better = cand < sse - (1e-12 * np.maximum(sse, 0) + 1e-14 * scale)
        a = np.where(better, ca[take, k], a)
        b = np.where(better, cb[take, k], b)
        l0 = np.where(better, nl0[take, k], l0)
        b0 = np.where(better, nb0[take, k], b0)
        sse = np.where(better, cand, sse)
        step = np.where(better, step, step / 2)
    return a, b, l0, b0, sse


def _chunks(total: int, per_row: int):
    rows = max(1, CHUNK_ELEMENTS // max(1, per_row))
    for lo in range(0, total, rows):
        yield slice(lo, min(total, lo + rows))


def fit_equal_length(y: np.ndarray) -> np.ndarray:
    """Fit every row of ``y`` (S, n), n >= 2.

    Returns an (S, 6) array: alpha, beta, level0, trend0, sse, forecast,
    where forecast is level + trend after the last month, floored at 0.
    Work arrays are bounded by ``CHUNK_ELEMENTS``; each stage picks its own
    chunk size.
    """
    y = np.asarray(y, dtype=float)
    s, n = y.shape
    out = np.full((s, 6), np.nan)
    if s == 0:
        return out
    scale = 1.0 + np.einsum("sn,sn->s", y, y)
    a = np.empty(s)
    b = np.empty(s)
    for part in _chunks(s, 8 * COARSE_GRID.shape[0]):
        _, _, sse = _solve(y[part], COARSE_GRID[None, :, 0], COARSE_GRID[None, :, 1])
        idx = _pick(sse, scale[part])
        a[part] = COARSE_GRID[idx, 0]
        b[part] = COARSE_GRID[idx, 1]
    # exact starting state and error at the coarse choice
    l0, b0, sse = _solve(y, a[:, None], b[:, None])
    best = (a, b, l0[:, 0], b0[:, 0], sse[:, 0])
    for step, span in REFINE_STEPS:
        width = (2 * span + 1) ** 2
        merged = [np.empty(s) for _ in range(5)]
        for part in _chunks(s, 3 * width * n):
            yc, sc = y[part], scale[part]
            ga, gb = _local_grid(best[0][part], best[1][part], step, span)
            l0, b0, sse = _solve(yc, ga, gb)
            idx = _pick(sse, sc)
            take = np.arange(yc.shape[0])
            cand = (ga[take, idx], gb[take, idx], l0[take, idx], b0[take, idx], sse[take, idx])
            prev = tuple(v[part] for v in best)
            better = cand[4] < prev[4] - (1e-9 * np.maximum(prev[4], 0) + 1e-12 * sc)
            for k in range(5):
                merged[k][part] = np.where(better, cand[k], prev[k])
        best = tuple(merged)
    polished = [np.empty(s) for _ in range(5)]
    for part in _chunks(s, 3 * 4 * n):
        for k, v in enumerate(_polish(y[part], tuple(v[part] for v in best), scale[part])):
            polished[k][part] = v
    a, b, lv0, tr0 = polished[0], polished[1], polished[2], polished[3]
    lv, tr, sse = _run(y, a, b, lv0, tr0)
    forecast = lv + tr
    forecast = np.where(np.isnan(forecast), np.nan, np.maximum(forecast, 0.0))
    out[:] = np.column_stack([a, b, lv0, tr0, sse, forecast])
    return out


def fit_many(series_list) -> np.ndarray:
    """Fit a list of series of any lengths; rows shorter than 2 give NaN."""
    out = np.full((len(series_list), 6), np.nan)
    by_len: dict[int, list[int]] = {}
    for i, s in enumerate(series_list):
        if s is None:
            continue
        by_len.setdefault(len(s), []).append(i)
    for n, idx in by_len.items():
        if n < 2:
            continue
        y = np.array([np.asarray(series_list[i], dtype=float) for i in idx])
        ok = np.isfinite(y).all(axis=1)
        if ok.any():
            fitted = fit_equal_length(y[ok])
            out[np.array(idx)[ok]] = fitted
    return out
