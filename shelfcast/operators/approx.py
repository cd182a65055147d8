"""Answers for dashboards over very large ledgers.

* :func:`distinct_items_per_month` -- HyperLogLog++ distinct counts per month
  (``approx_count_distinct``) with exact row counts, one aggregation.
* :func:`pareto_item_share` -- the fraction of items that brings 80 % of
  revenue, counted from the running shares.  Their running sum is spread over
  range partitions, which is faster than estimating it from value buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import month_end
from shelfcast.operators.revenue import cumulative_share


def distinct_items_per_month(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``month, items, row_count`` for dated lines; ``items`` is estimated."""
    return (tx.filter(F.col("ts").isNotNull())
            .groupBy(month_end("ts").alias("month"))
            .agg(F.approx_count_distinct("item_id", rsd).alias("items"),
                 F.count(F.lit(1)).alias("row_count")))


def pareto_item_share(items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``item_share, items``: the share of items with ``cum_share`` up to ``threshold``.

    0 without items or revenue.  ``items`` holds ``item_id, revenue, revenue_exact``.
    """
    counted = cumulative_share(items).agg(F.count_if(F.col("cum_share") <= threshold).alias("n"),
                                          F.count(F.lit(1)).alias("items"))
    return counted.select((F.col("n") / F.greatest("items", F.lit(1))).alias("item_share"), "items")
