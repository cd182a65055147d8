"""Choosing forecast methods on held-out months and replaying past months."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast import jobs
from shelfcast.config import ScenarioConfig
from shelfcast.operators import backtest, cleaning
from shelfcast.operators.forecast import holt_fit
from shelfcast.plans import replay, scenario
from shelfcast.sources.tables import read_ledger


def test_errors_over_three_months(spark):
    """Made-up series: a line that Holt continues, a flat one, and one too short to count."""
    rows = [("line", "A", [float(10 * i) for i in range(1, 15)]), ("flat", "C", [5.0] * 12),
            ("short", "C", [1.0, 90.0] * 5), ("jump", "B", [4.0] * 10 + [10.0, 4.0, 10.0])]
    items = spark.createDataFrame(rows, "item_id string, abc_category string, series array<double>").withColumn(
        "months", F.size("series"))
    found = {r["abc_category"]: r for r in backtest.class_errors(items).collect()}
    assert {c: (r["items"], r["best_method"]) for c, r in found.items()} == {
        "A": (1, "holt"), "B": (1, found["B"]["best_method"]), "C": (1, "naive")}
    assert (found["A"]["naive_error"], found["A"]["sma_error"]) == (10.0, 20.0)
    assert found["A"]["holt_error"] == pytest.approx(0, abs=1e-6)
    series = dict((r[0], r[2]) for r in rows)["jump"]
    past = [series[:n] for n in (12, 11, 10)]
    fits = spark.createDataFrame([(p,) for p in past], "s array<double>").select("s", holt_fit("s")["forecast"]).collect()
    holt = {len(r[0]): r[1] for r in fits}
    for name, forecast in (("naive", lambda p: p[-1]), ("sma", lambda p: sum(p[-3:]) / 3), ("holt", lambda p: holt[len(p)])):
        want = sum(abs(forecast(p) - series[len(p)]) for p in past) / 3
        assert found["B"][f"{name}_error"] == pytest.approx(want)


def test_the_choice_is_saved_as_a_config(spark, sf0001):
    errors = jobs.choose_methods(spark, sf0001)
    folder = errors.inputFiles()[0].rsplit("/", 2)[0]
    saved = ScenarioConfig.from_json(spark.read.text(f"{folder}/config").first()[0])
    assert dict(saved.methods) == {"A": "holt", "B": "sma", "C": "naive"} | {
        r["abc_category"]: r["best_method"] for r in errors.collect()}
    assert saved.mapping == jobs.DEFAULT_CONFIG.mapping and saved.lead_time == 1


def test_replays_equal_runs_on_what_was_known(spark, sf0001):
    months = [dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    lines = read_ledger(spark, sf0001, jobs.LEDGER_COLUMNS + ("loaded_at",))
    tx = cleaning.ledger_transactions(lines, "zeros", keep=("loaded_at",))
    found = replay.replay(tx, months, jobs.DEFAULT_CONFIG).collect()
    sold = {(r["item_id"], r["month"]): r["volume"] for r in jobs.monthly_demand(spark, sf0001).collect()}
    for start, end in zip(months, (dt.date(2024, 2, 29), dt.date(2024, 3, 31)), strict=True):
        known = tx.filter(F.col("loaded_at") < F.lit(start).cast("timestamp_ntz"))
        frames, result = scenario.run_scenario(known, jobs.DEFAULT_CONFIG)
        due = frames.series.filter(F.col("last_month") == start - dt.timedelta(days=1)).select("item_id")
        want = {r["item_id"]: (r["final_category"], r["total_need"]) for r in result.join(due, "item_id").collect()}
        got = {r["item_id"]: r for r in found if r["month"] == end}
        assert {i: (r["category"], r["total_need"]) for i, r in got.items()} == want and want
        for i, r in got.items():
            assert r["actual"] == sold.get((i, end), 0.0) and r["covered"] == (r["total_need"] >= r["actual"])


def test_exported_records_are_in_revenue_order(spark, sf0001):
    records = jobs.export_json_records(spark, sf0001)
    parts = sorted(records.inputFiles())
    items = [r["item_id"] for f in parts for r in spark.read.json(f).collect()]
    want = [r["item_id"] for r in jobs.sort_by_revenue(spark, sf0001).orderBy("position").collect()]
    assert items == want
    rows = {r["item_id"]: r.asDict() for r in jobs.analysis_table(spark, sf0001).collect()}
    assert {r["item_id"]: r.asDict() for r in spark.read.json(parts).collect()} == rows
