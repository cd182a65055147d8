"""Range-partitioned positions and running sums against plain Python."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.ordering import with_positions
from shelfcast.operators.revenue import cumulative_share, item_revenue


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_running_sum_matches_sorted_python(spark, partitions):
    rnd = random.Random(partitions)
    # many ties on the value, including a large block of zeros, and odd ids
    rows = [(f"i{k:04d}", float(rnd.choice([0, 0, 0, 5, 7.5, 100, -3, rnd.randint(1, 50)])))
            for k in range(400)]
    rows += [(" padded ", 5.0), ("lower-case", 5.0), ("Юникод", 5.0)]
    df = spark.createDataFrame(rows, "item_id string, v double").withColumn("v_exact", F.col("v").cast("decimal(28,6)"))
    out = with_positions(df, [F.col("v_exact").desc(), F.col("item_id").asc()], value="v_exact",
                         partitions=partitions).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0].encode("utf-8")))
    running = Decimal(0)
    want = {}
    for pos, (item, v) in enumerate(expected, start=1):
        running += Decimal(str(v))
        want[item] = (pos, running)
    got = {r["item_id"]: (r["position"], r["running"]) for r in out}
    assert got == want


def test_positions_restart_per_key(spark):
    rows = [(d, f"i{k}", float(k % 4)) for d in (1, 2, 3) for k in range(30)]
    df = spark.createDataFrame(rows, "dataset_id long, item_id string, v double")
    out = with_positions(df, [F.col("v").desc(), F.col("item_id").asc()], value="v", partitions=4,
                         keys=("dataset_id",)).collect()
    for d in (1, 2, 3):
        mine = sorted((r for r in out if r["dataset_id"] == d), key=lambda r: r["position"])
        assert [r["position"] for r in mine] == list(range(1, 31))
        assert float(mine[-1]["running"]) == sum(k % 4 for k in range(30))


def test_cumulative_share_independent_of_partitioning(spark):
    rows = [(f"i{k}", float((k * 37) % 11)) for k in range(200)]
    tx = spark.createDataFrame(rows, "item_id string, revenue double")
    shares = [{r["item_id"]: r["cum_share"] for r in cumulative_share(item_revenue(tx.repartition(p)), partitions=p).collect()}
              for p in (1, 5)]
    assert shares[0] == shares[1]
