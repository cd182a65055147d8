"""Holt forecasts against plain loops and a brute-force parameter search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import forecast
from shelfcast.operators.holt import fit_many


def run_holt(y, alpha, beta, level0, trend0):
    """Plain loop: final level, final trend and squared one-step error."""
    level, trend, sse = level0, trend0, 0.0
    for v in y:
        pred = level + trend
        sse += (v - pred) ** 2
        new_level = alpha * v + (1 - alpha) * pred
        trend = beta * (new_level - level) + (1 - beta) * trend
        level = new_level
    return level, trend, sse


def brute_force_sse(y, step=0.02):
    """Smallest error over a dense parameter grid, starting state by least squares."""
    best = math.inf
    n = len(y)
    for a in np.arange(0, 1 + 1e-9, step):
        for b in np.arange(0, a + 1e-9, step):
            # errors are linear in the starting state: e = r - H s
            _, _, _ = 0, 0, 0
            cols = []
            for s0 in ((0.0, 0.0), (1.0, 0.0), (0.0, 1.0)):
                preds = []
                level, trend = s0
                for v in (y if s0 == (0.0, 0.0) else [0.0] * n):
                    preds.append(level + trend)
                    new_level = a * v + (1 - a) * (level + trend)
                    trend = b * (new_level - level) + (1 - b) * trend
                    level = new_level
                cols.append(np.array(preds))
            r = np.array(y) - cols[0]
            h = np.column_stack([cols[1], cols[2]])
            s, *_ = np.linalg.lstsq(h, r, rcond=None)
            best = min(best, float(np.sum((r - h @ s) ** 2)))
    return best


@pytest.mark.parametrize("series,expected", [
    ([10, 20, 30, 40], 50.0),
    ([50, 30, 10], 0.0),
    ([10, 11, 13, 16, 20, 25, 31, 38], 45.0),
    ([10] * 6 + [30] * 6 + [10] * 4, 10.0),
])
def test_fitted_fixtures(series, expected):
    alpha, beta, l0, b0, sse, fc = fit_many([series])[0]
    assert fc == pytest.approx(expected, abs=1e-6)
    level, trend, check = run_holt(series, alpha, beta, l0, b0)
    assert check == pytest.approx(sse, rel=1e-9, abs=1e-9)
    assert fc == pytest.approx(max(0.0, level + trend), abs=1e-9)


def test_fitted_is_near_the_best_error():
    rng = np.random.default_rng(7)
    series = [list(rng.poisson(15, size=int(rng.integers(3, 14))).astype(float)) for _ in range(12)]
    series.append([5, 9, 4, 12, 3, 15, 2, 18])
    series.append([0, 0, 0, 1, 0, 0])
    for y, (alpha, beta, l0, b0, sse, fc) in zip(series, fit_many(series)):
        assert 0 <= beta <= alpha <= 1
        _, _, check = run_holt(y, alpha, beta, l0, b0)
        assert check == pytest.approx(sse, rel=1e-9, abs=1e-9)
        best = brute_force_sse(y)
        assert sse <= best * 1.01 + 1e-6


def test_fitted_udf_and_fixed_in_spark(spark):
    rows = [("a", [10.0, 20.0, 30.0, 40.0]), ("b", [12.0, 15.0, 14.0, 20.0]), ("c", [1.0, 2.0])]
    df = spark.createDataFrame(rows, "item_id string, series array<double>").withColumn("months", F.size("series"))
    fitted = {r["item_id"]: r for r in forecast.forecast_holt_fitted(df).collect()}
    assert set(fitted) == {"a", "b"}
    assert fitted["a"]["forecast"] == pytest.approx(50.0)
    fixed = {r["item_id"]: r for r in forecast.forecast_holt_fixed(df, 0.5, 0.25).collect()}
    y = [12.0, 15.0, 14.0, 20.0]
    level, trend, _ = run_holt(y, 0.5, 0.25, y[0], y[1] - y[0])
    assert fixed["b"]["level"] == pytest.approx(level)
    assert fixed["b"]["trend"] == pytest.approx(trend)
    assert fixed["b"]["forecast"] == pytest.approx(max(0.0, level + trend))
    # the same recursion started from level 10 and trend 2
    level, trend, _ = run_holt(y, 0.5, 0.25, 10.0, 2.0)
    assert level + trend == pytest.approx(20.712890625)
    line = [10.0, 20.0, 30.0, 40.0]
    level, trend, _ = run_holt(line, 0.5, 0.25, line[0], line[1] - line[0])
    assert fixed["a"]["forecast"] == pytest.approx(max(0.0, level + trend))


def test_holt_backtest_matches_direct_fit(spark, data_root):
    import os

    from shelfcast import jobs

    folder = os.path.join(data_root, "sf0.001")
    got = {r["item_id"]: r for r in jobs.holt_backtest(spark, folder).collect()}
    naive = {r["item_id"]: r for r in jobs.method_backtest(spark, folder).collect()}
    assert set(got) == set(naive) and got
    series = {r["item_id"]: r["series"] for r in jobs.attach_series(spark, folder).collect()}
    items = sorted(got)
    fits = fit_many([series[i][:-1] for i in items])
    for item, fit in zip(items, fits):
        row = got[item]
        assert row["actual"] == series[item][-1]
        assert row["holt_forecast"] == pytest.approx(fit[5], rel=1e-9, abs=1e-9)
        assert row["holt_error"] == pytest.approx(abs(fit[5] - row["actual"]), abs=1e-9)
        assert row["naive_error"] == naive[item]["naive_error"]
