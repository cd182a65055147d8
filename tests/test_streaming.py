"""Streaming jobs over arrival files written here; they must end equal to the batch jobs.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfcast.operators import cleaning, demand, revenue
from shelfcast.plans import scenario
from shelfcast.streaming import ledger as ledger_stream
from shelfcast.streaming.ledger import LEDGER_SCHEMA


def ledger_rows(n: int = 240):
    rows = []
    for k in range(n):
        sold = dt.datetime(2023, 1 + k % 12, 1 + k % 27, 10)
        late = dt.timedelta(days=700 if k % 17 == 0 else 1)
        sku = None if k % 29 == 0 else ("HX-1" if k % 3 == 0 else f"I{k % 11}")
        rows.append((k, 1, sku, None if k % 31 == 0 else sold, float(k % 5 - 1), float(k % 7) * 3.5,
                     "store", None, sold + late))
    rows.append(rows[5])  # a repeated line
    return rows


def test_streams_end_equal_to_batch(spark, scratch):
    df = spark.createDataFrame(ledger_rows(), LEDGER_SCHEMA)
    source = os.path.join(scratch, "arrivals")
    ordered = df.orderBy("loaded_at").collect()
    chunks = [ordered[i:i + 60] for i in range(0, len(ordered), 60)]
    months_out, months_ckpt = os.path.join(scratch, "m"), os.path.join(scratch, "mc")
    rev_out, rev_ckpt = os.path.join(scratch, "r"), os.path.join(scratch, "rc")
    abc_root, abc_ckpt = os.path.join(scratch, "a"), os.path.join(scratch, "ac")
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if i in (1, len(chunks) - 1):  # a stop and restart in the middle
            ledger_stream.monthly_demand_stream(ledger_stream.read_ledger_stream(spark, source), months_out, months_ckpt)
            ledger_stream.item_revenue_stream(ledger_stream.read_ledger_stream(spark, source), rev_out, rev_ckpt)
            ledger_stream.abc_refresh_stream(ledger_stream.read_ledger_stream(spark, source), abc_root, abc_ckpt)
    tx = cleaning.ledger_transactions(df, "zeros")
    want_months = {(r["item_id"], r["month"]): r["volume"] for r in demand.monthly_demand(tx).collect()}
    got_months = {(r["item_id"], r["month"]): r["volume"]
                  for r in ledger_stream.current_monthly_demand(spark, months_out).collect()}
    assert got_months == want_months
    want_rev = {r["item_id"]: r["revenue"] for r in revenue.item_revenue(tx).collect()}
    got_rev = {r["item_id"]: r["revenue"] for r in ledger_stream.current_item_revenue(spark, rev_out).collect()}
    assert got_rev == want_rev
    want_abc = {r["item_id"]: r.asDict() for r in scenario.analyse(tx, partitions=2).analysis_table().collect()}
    got_abc = {r["item_id"]: r.asDict() for r in ledger_stream.published_analysis(spark, abc_root).collect()}
    assert got_abc == want_abc
    assert df.filter(F.col("sku").isNull()).count() > 0
