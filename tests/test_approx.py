"""Dashboard shares and counts stay within their stated error."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_folder
from pyspark.sql import functions as F

from shelfcast import jobs
from shelfcast.operators import approx, revenue
from shelfcast.sources.tables import read_ledger


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
def test_pareto_share_within_bound(spark, data_root, folder_name):
    folder = data_folder(data_root, folder_name)
    items = revenue.item_revenue(jobs._tx(spark, folder))
    shares = [r["cum_share"] for r in revenue.cumulative_share(items).collect()]
    exact = sum(1 for s in shares if s is not None and s <= 0.8) / len(shares)
    got = approx.pareto_item_share(items).first()
    assert got["items"] == len(shares)
    assert abs(got["item_share"] - exact) <= 0.005


def test_distinct_items_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    tx = jobs._tx(spark, folder)
    exact = {r["m"]: r["n"] for r in tx.filter(F.col("ts").isNotNull())
             .groupBy(F.last_day("ts").alias("m")).agg(F.count_distinct("item_id").alias("n")).collect()}
    for r in approx.distinct_items_per_month(tx).collect():
        assert abs(r["items"] - exact[r["month"]]) <= 0.05 * exact[r["month"]]
    assert read_ledger(spark, folder).count() > 0


def test_pareto_share_by_hand(spark):
    """Made-up items, one table with more returns than sales."""
    def share(*revenues):
        rows = [(f"i{k}", float(r)) for k, r in enumerate(revenues)]
        return tuple(approx.pareto_item_share(revenue.item_revenue(
            spark.createDataFrame(rows, "item_id string, revenue double"))).first())

    assert share(50, 30, 20) == (2 / 3, 3)
    assert share(10, -30) == (0.5, 2)  # shares -0.5 and 1
    assert share(5, -5) == (0.0, 2)
    assert share() == (0.0, 0)
