"""Reports of single datasets against the scenario run on each dataset alone."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from shelfcast import jobs
from shelfcast.operators import cleaning
from shelfcast.plans import datasets, scenario, spellings
from shelfcast.sources import uploads as up
from shelfcast.sources.tables import read_table


def test_reorder_plan_by_hand(spark):
    """Made-up needs and counts."""
    needs = spark.createDataFrame([(1, "a", 10.0), (1, "b", 5.0), (1, "c", 5.0), (2, "a", 3.005)],
                                  "dataset_id bigint, item_id string, total_need double")
    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    counts = spark.createDataFrame(
        [(1, "a", 2.0, day[0]), (1, "a", 4.0, day[1]), (1, "a", 3.0, day[1]), (1, "a", None, day[2]),
         (1, "b", 5.0, day[0]), (2, "a", -1.0, day[0]), (2, "a", -1.0, day[0]), (3, "z", 1.0, day[0])],
        "dataset_id bigint, item_id string, on_hand double, as_of timestamp_ntz")
    got = {(r["dataset_id"], r["item_id"]): (r["on_hand"], r["order_quantity"])
           for r in datasets.reorder_plan(needs, counts).collect()}
    assert got == {(1, "a"): (4.0, 6.0), (1, "c"): (0.0, 5.0), (2, "a"): (-1.0, 4.0)}


def test_reorder_plan_fits_each_series_once(spark, sf0001):
    """The filter on total need must not move below the spreading of the rows, with a fit of its own."""
    plan = jobs.reorder_plan(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("ArrowEvalPython") == 1
    assert "rangepartitioning" not in plan


def test_uploads_are_reported_one_by_one(spark, sf0001):
    got = defaultdict(dict)
    for r in jobs.upload_to_report(spark, sf0001).collect():
        got[r["file_id"]][r["item_id"]] = (r["category"], r["revenue"], r["safety_stock"])
    rows = up.canonical_rows(read_table(spark, sf0001, "upload_files"))
    files = sorted(r[0] for r in rows.select("file_id").distinct().collect())
    assert set(got) <= set(files) and got
    for file_id in files[:2]:
        tx = cleaning.clean(rows.filter(f"file_id = {file_id}").drop("file_id"), "zeros")
        _, alone = scenario.run_scenario(tx, jobs.DEFAULT_CONFIG)
        assert got[file_id] == {r["item_id"]: (r["final_category"], r["revenue"], r["safety_stock"])
                                for r in alone.collect()}


def test_merged_spellings(spark):
    """Made-up codes."""
    day = dt.datetime(2024, 1, 5)
    lines = [("ab1", 10.0), ("AB1 ", 70.0), ("AB1", 5.0), ("é", 50.0), ("É", 1.0), (None, 2.0), ("0", 3.0)]
    tx = spark.createDataFrame([(s or "0", day, 1.0, r) for s, r in lines],
                               "item_id string, ts timestamp_ntz, volume double, revenue double")
    typed = spark.createDataFrame([(s,) for s, _ in lines], "sku string")
    got = {r["sku"]: r for r in spellings.merge_code_spellings(tx, typed).collect()}
    assert set(got) == {"ab1", "AB1 ", "AB1"}
    assert {r["code"] for r in got.values()} == {"AB1"} and {r["merged_revenue"] for r in got.values()} == {85.0}
    assert got["AB1 "]["revenue"] == pytest.approx(70.0) and got["AB1 "]["category"] == "AZ"
    assert got["ab1"]["merged_category"] == "AZ"
