"""Properties of the analysis on generated sales lines (all made up by hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfcast.operators import demand, reports
from shelfcast.plans import scenario

line = st.tuples(
    st.sampled_from(["A1", "B2", "C3", "D4", " e5", "Ж6"]),
    st.dates(min_value=dt.date(2022, 1, 1), max_value=dt.date(2024, 12, 31)),
    st.integers(min_value=-5, max_value=40),
    st.integers(min_value=-100, max_value=2000),
)
SCHEMA = "item_id string, ts timestamp_ntz, volume double, revenue double"


def _frame(spark, lines, parts):
    rows = [(i, dt.datetime(d.year, d.month, d.day, 12), float(v), r / 4) for i, d, v, r in lines]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=40), st.integers(min_value=1, max_value=4))
def test_results_do_not_depend_on_partitioning(spark, lines, parts):
    one = scenario.analyse(_frame(spark, lines, 1), partitions=1).analysis_table().collect()
    many = scenario.analyse(_frame(spark, list(reversed(lines)), parts), partitions=parts).analysis_table().collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=40))
def test_gap_filling_keeps_volume_and_matrix_sums(spark, lines):
    tx = _frame(spark, lines, 2)
    monthly = {r["item_id"]: 0.0 for r in demand.monthly_demand(tx).collect()}
    for r in demand.monthly_demand(tx).collect():
        monthly[r["item_id"]] += r["volume"]
    series = demand.item_series(demand.monthly_demand(tx))
    for r in series.collect():
        assert abs(sum(r["series"]) - monthly[r["item_id"]]) < 1e-6
        assert len(r["series"]) == r["months"]
    frames = scenario.analyse(tx, partitions=2)
    total = frames.analysis.count()
    cells = reports.matrix_pivot(reports.matrix_counts(frames.analysis)).collect()
    assert sum(r["X"] + r["Y"] + r["Z"] for r in cells) == total
