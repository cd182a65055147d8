"""Worked cases of the scenario rules on small tables built here.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.config import ScenarioConfig, service_level_z
from shelfcast.operators import cleaning, demand, forecast, reports, revenue, stock
from shelfcast.plans import scenario

GOLDEN = [
    ("S1", "2024-01-05", 60, 75), ("S1", "2024-01-31", 40, 50), ("S1", "2024-02-29", 100, 125),
    ("S1", "2024-03-01", 100, 125), ("S1", "2024-04-10", 100, 125),
    ("S2", "2024-01-15", 10, 30), ("S2", "2024-02-15", 20, 60), ("S2", "2024-03-15", 30, 90),
    ("S2", "2024-04-15", 40, 120),
    ("S3", "2024-02-10", 8, 30), ("S3", "2024-03-10", 10, 30), ("S3", "2024-04-10", 12, 40),
    ("S4", "2024-04-20", 9, 30), ("S4", "2024-01-20", 6, 20),
    ("S5", "2024-01-12", 20, 15), ("S5", "2024-02-12", 21, 15),
    ("S6", "2024-03-03", 7, 20),
    ("S7", "2024-01-08", 5, 10), ("S7", "2024-02-08", -5, -10),
]

# item: (revenue, cum_share, xyz_cv, category, forecast, safety_stock, total_need)
EXPECTED = {
    "S1": (500, 0.50, 0.0, "AX", 100.00, 0.00, 100.00),
    "S2": (300, 0.80, 0.516398, "AZ", 50.00, 21.30, 71.30),
    "S3": (100, 0.90, 0.2, "BY", 10.00, 3.30, 13.30),
    "S4": (50, 0.95, 1.2, "BZ", 3.00, 7.42, 10.42),
    "S5": (30, 0.98, 0.034493, "CX", 21.00, 1.17, 22.17),
    "S6": (20, 1.00, 1.0, "CZ", 7.00, 0.00, 7.00),
    "S7": (0, 1.00, 1.0, "CZ", -5.00, 11.67, 6.67),
}


def _sales(spark, rows):
    rows = [(s, d, None if q is None else float(q), None if a is None else float(a)) for s, d, q, a in rows]
    df = spark.createDataFrame(rows, "sku string, sold_at string, qty double, amount double")
    return df.withColumn("sold_at", F.to_timestamp_ntz("sold_at"))


@pytest.fixture(scope="module")
def golden(spark):
    config = ScenarioConfig.default()
    tx = cleaning.clean(cleaning.map_columns(_sales(spark, GOLDEN), config.mapping), config.fill_voids)
    frames, result = scenario.run_scenario(tx, config, partitions=3)
    return frames, {r["item_id"]: r for r in result.collect()}


def test_golden_classes_forecasts_and_stock(golden):
    frames, result = golden
    assert set(result) == set(EXPECTED)
    shares = {r["item_id"]: r["cum_share"] for r in frames.abc.collect()}
    for item, (rev, share, cv, cat, fc, ss, need) in EXPECTED.items():
        row = result[item]
        assert row["revenue"] == pytest.approx(rev)
        assert shares[item] == pytest.approx(share, abs=1e-12)
        assert row["xyz_cv"] == pytest.approx(cv, abs=1e-6)
        assert row["final_category"] == cat
        assert row["forecast"] == pytest.approx(fc, abs=1e-9)
        assert row["safety_stock"] == pytest.approx(ss, abs=1e-9)
        assert row["total_need"] == pytest.approx(need, abs=1e-9)


def test_golden_summary_and_matrix(golden):
    frames, _ = golden
    summary = scenario.summary(frames).first()
    assert summary["total_items"] == 7
    assert summary["abc_counts"] == {"A": 2, "B": 2, "C": 3}
    assert summary["xyz_counts"] == {"X": 2, "Y": 1, "Z": 4}
    grid = {r["abc_category"]: (r["X"], r["Y"], r["Z"])
            for r in reports.matrix_pivot(reports.matrix_counts(frames.analysis)).collect()}
    assert grid == {"A": (1, 0, 1), "B": (0, 1, 1), "C": (1, 0, 2)}


def test_golden_series_fill_gaps_and_month_edges(golden):
    frames, _ = golden
    series = {r["item_id"]: r["series"] for r in frames.series.collect()}
    assert series["S1"] == [100.0, 100.0, 100.0, 100.0]
    assert series["S4"] == [6.0, 0.0, 0.0, 9.0]
    assert series["S5"] == [20.0, 21.0]


@pytest.mark.parametrize("revenues,threshold,classes", [
    ([100], 80, ["C"]),
    ([90, 10], 80, ["B", "C"]),
    ([25, 25, 25, 25], 80, ["A", "A", "A", "C"]),
    ([0, 0], 80, ["C", "C"]),
    ([70, 50, -20], 80, ["A", "C", "C"]),
    ([60, 30, 10], 90, ["A", "A", "B"]),
])
def test_abc_edges(spark, revenues, threshold, classes):
    rows = [(f"i{k}", float(v)) for k, v in enumerate(revenues)]
    tx = spark.createDataFrame(rows, "item_id string, revenue double")
    abc = revenue.abc_classes(revenue.cumulative_share(revenue.item_revenue(tx), partitions=2), threshold)
    got = {r["item_id"]: r["abc_category"] for r in abc.collect()}
    assert [got[f"i{k}"] for k in range(len(revenues))] == classes


def _series_frame(spark, series):
    rows = [(f"i{k}", [float(x) for x in s]) for k, s in enumerate(series)]
    df = spark.createDataFrame(rows, "item_id string, series array<double>")
    return df.withColumn("months", F.size("series"))


def test_cv_limits_and_negative_mean(spark):
    df = _series_frame(spark, [[9, 10, 11], [3, 4, 5], [-10, -20, -30]])
    got = {r["item_id"]: r for r in demand.xyz_analysis(demand.demand_stats(df)).collect()}
    assert got["i0"]["xyz_cv"] == pytest.approx(0.1) and got["i0"]["xyz_category"] == "X"
    assert got["i1"]["xyz_cv"] == pytest.approx(0.25) and got["i1"]["xyz_category"] == "Y"
    assert got["i2"]["xyz_cv"] == pytest.approx(-0.5) and got["i2"]["xyz_category"] == "X"


def test_dispatch_fallbacks(spark):
    df = _series_frame(spark, [[4, 8], [1, 2, 9], [-10, -20, -30]]).withColumn(
        "abc_category", F.lit("A"))
    got = {r["item_id"]: r for r in forecast.forecast_dispatch(df, {"A": "ets"}).collect()}
    assert got["i0"]["forecast"] == 8 and got["i0"]["method_used"] == "naive"
    assert got["i1"]["forecast"] == 9
    sma = {r["item_id"]: r for r in forecast.forecast_dispatch(df, {"A": "sma"}).collect()}
    assert sma["i0"]["forecast"] == 8 and sma["i0"]["method_used"] == "naive"
    assert sma["i2"]["forecast"] == pytest.approx(-20)


def test_safety_stock_service_level(spark):
    df = _series_frame(spark, [[8, 10, 12]])
    stats = demand.demand_stats(df)
    got = stock.safety_stock(stats, service_level_z(0.99), 4.0).first()["safety_stock"]
    assert got == pytest.approx(9.32)
    with pytest.raises(ValueError):
        service_level_z(0.97)


def test_round_half_even(spark):
    from shelfcast.functions.columns import round2

    df = spark.createDataFrame([(0.545,), (0.575,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    import numpy as np

    assert got == [float(np.rint(x * 100) / 100) for x in (0.545, 0.575, 2.675)]
    assert got[:2] == [0.55, 0.57]


DIRTY = [("K1", "2024-01-10", 4.0, 40.0), ("K1", "2024-02-10", None, None), ("K1", None, 3.0, 30.0),
         (None, "2024-01-15", 2.0, 20.0), ("K2", None, 1.0, 10.0)]


@pytest.mark.parametrize("mode,revenues,items", [
    ("zeros", {"K1": 70, "0": 20, "K2": 10}, 2),
    ("mean", {"K1": 70, "K2": 10}, 1),
    (None, {"K1": 70, "K2": 10}, 1),
])
def test_dirty_modes(spark, mode, revenues, items):
    config = ScenarioConfig.default()
    tx = cleaning.clean(cleaning.map_columns(_sales(spark, DIRTY), config.mapping), mode)
    got = {r["item_id"]: r["revenue"] for r in revenue.item_revenue(tx).collect()}
    assert got == pytest.approx(revenues)
    frames = scenario.analyse(tx, partitions=2)
    assert frames.analysis.count() == items
    series = {r["item_id"]: r["series"] for r in frames.series.collect()}
    assert series["K1"] == [4.0, 0.0]


def test_config_validation():
    base = {"mapping": {"id": "sku", "date": "sold_at", "volume": "qty", "revenue": "amount"},
            "ss_params": {"lead_time": 1.0}}
    assert ScenarioConfig.from_dict(base).z_score == 1.65
    with pytest.raises(ValueError):
        ScenarioConfig.from_dict({"mapping": {"id": "sku", "date": "d", "volume": "v"}, "ss_params": {"lead_time": 1}})
    with pytest.raises(ValueError):
        ScenarioConfig.from_dict({**base, "ss_params": {"z_score": 1.65}})
    assert ScenarioConfig.default().b_limit == 0.9500000000000001


def test_strict_casts_reject_bad_values(spark):
    from pyspark.errors import PySparkException

    config = ScenarioConfig.default()
    bad = spark.createDataFrame([("K1", "2024-01-10", "abc", "1")], "sku string, sold_at string, qty string, amount string")
    with pytest.raises((PySparkException, Exception)):
        cleaning.map_columns(bad, config.mapping).collect()
    assert dt.datetime  # keeps the import used


def test_sweep_has_every_threshold_without_items(spark):
    empty = spark.createDataFrame([], "item_id string, revenue double")
    shares = revenue.cumulative_share(revenue.item_revenue(empty), partitions=2)
    rows = revenue.abc_threshold_sweep(shares).collect()
    assert sorted(r["threshold"] for r in rows) == list(range(0, 101, 5))
    assert all(r["a_items"] == r["b_items"] == r["c_items"] == 0 for r in rows)


def test_per_dataset_restart_skips_finished(spark, scratch):
    from shelfcast.plans import per_dataset

    rows = [(d, f"i{k}", dt.datetime(2024, 1 + k % 3, 5), float(k), float(k * 10)) for d in (1, 2) for k in range(6)]
    tx = spark.createDataFrame(rows, "dataset_id long, item_id string, ts timestamp_ntz, volume double, revenue double")
    first = per_dataset.run_per_dataset(tx.filter("dataset_id = 1"), scratch)
    assert first.select("dataset_id").distinct().count() == 1
    both = per_dataset.run_per_dataset(tx, scratch)
    assert both.count() == 12
    again = per_dataset.run_per_dataset(tx, scratch)
    assert again.count() == 12
