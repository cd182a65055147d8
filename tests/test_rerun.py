"""Re-running saved configs in one job equals running each config on its own."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfcast.config import ScenarioConfig
from shelfcast.history.queries import config_validation
from shelfcast.operators import cleaning
from shelfcast.plans import rerun, scenario
from shelfcast.sources.tables import read_ledger, read_table

LEDGER_ROLES = {"id": "sku", "date": "sold_at", "volume": "qty", "revenue": "amount"}


def test_rerun_equals_single_runs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    runs = read_table(spark, folder, "scenario_runs")
    ledger = read_ledger(spark, folder, ("dataset_id", "sku", "sold_at", "qty", "amount"))
    together = {(r["run_id"], r["item_id"]): r for r in rerun.rerun(runs, ledger).collect()}
    valid = {r["run_id"] for r in config_validation(runs).filter("valid").collect()}
    checked = 0
    for run in runs.collect():
        if run["run_id"] not in valid:
            assert not any(k[0] == run["run_id"] for k in together)
            continue
        raw = ScenarioConfig.from_json(run["config_json"]).to_dict()
        raw["mapping"] = LEDGER_ROLES
        config = ScenarioConfig.from_dict(raw)
        lines = ledger.filter(F.col("dataset_id") == run["dataset_id"])
        tx = cleaning.clean(cleaning.map_columns(lines, config.mapping), config.fill_voids)
        _, alone = scenario.run_scenario(tx, config, partitions=2)
        for r in alone.collect():
            mine = together[(run["run_id"], r["item_id"])]
            for col in ("abc_category", "xyz_category", "final_category", "safety_stock"):
                assert mine[col] == r[col], (run["run_id"], r["item_id"], col)
            for col in ("revenue", "xyz_cv"):
                assert mine[col] == pytest.approx(r[col], rel=1e-9)
            assert mine["forecast"] == pytest.approx(r["forecast"], rel=0.02, abs=0.011)
            checked += 1
        assert sum(1 for k in together if k[0] == run["run_id"]) == alone.count()
    assert checked > 0


def test_items_are_forecast_before_runs_are_joined(spark, sf0001):
    """Ordering the results by run reads them twice, which must not fit or gather any series again."""
    ledger = read_ledger(spark, sf0001, ("dataset_id", "sku", "sold_at", "qty", "amount"))
    results = rerun.rerun(read_table(spark, sf0001, "scenario_runs"), ledger)
    plan = results._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "collect_list" not in plan
