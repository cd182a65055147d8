"""Revenue per item, running revenue shares and the ABC classification.

ABC is a Pareto classification: items are ordered by revenue, best seller
first (ties by ``item_id``), and each item's cumulative share of total
revenue -- itself included -- decides its class: A up to the threshold, B
up to 15 points above it, C beyond.  The item that crosses a limit falls in
the lower class, so class A can be empty and a lone item is C.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import EXACT, abc_label
from shelfcast.operators.ordering import with_positions

SWEEP_THRESHOLDS = tuple(range(0, 101, 5))


def item_revenue(tx: DataFrame) -> DataFrame:
    """Exact revenue per item: ``item_id, revenue, revenue_exact``.

    Summed as decimals, so the result does not depend on partitioning;
    map-side partial aggregation keeps a hot item from reaching one reducer
    as raw rows.
    """
    return (tx.groupBy("item_id")
            .agg(F.sum(F.col("revenue").cast(EXACT)).alias("revenue_exact"))
            .withColumn("revenue_exact", F.coalesce("revenue_exact", F.lit(0).cast(EXACT)))
            .select("item_id", F.col("revenue_exact").cast("double").alias("revenue"),
                    "revenue_exact"))


def total_revenue(items: DataFrame) -> DataFrame:
    """One row: ``total_revenue`` over all items and the number of ``items``."""
    return items.agg(
        F.coalesce(F.sum("revenue_exact"), F.lit(0).cast(EXACT)).cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("items"),
    )


def cumulative_share(items: DataFrame, partitions: int | None = None,
                     keys: tuple[str, ...] = ()) -> DataFrame:
    """Running revenue share from the best-selling item down.

    Adds ``position`` (1-based, ties by ``item_id``), ``cum_revenue`` (this
    item and all before it, so tied items differ) and ``cum_share``
    (``cum_revenue`` over the total; null when the total is 0).  Shares
    leave [0, 1] when returns make revenue negative.
    """
    order = [F.col("revenue_exact").desc(), F.col("item_id").asc()]
    out = with_positions(items, order, value="revenue_exact", partitions=partitions,
                         running_col="cum_exact", keys=keys, total_col="_total")
    share = F.when(F.col("_total") == 0, F.lit(None).cast("double")).otherwise(
        F.col("cum_exact").cast("double") / F.col("_total").cast("double"))
    return out.select(
        *keys, "item_id", "revenue", "revenue_exact", "position",
        F.col("cum_exact").cast("double").alias("cum_revenue"),
        share.alias("cum_share"),
    )


def abc_classes(shares: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Add ``abc_category`` to the output of :func:`cumulative_share`."""
    return shares.withColumn("abc_category", abc_label("cum_share", threshold))


def abc_analysis(tx: DataFrame, threshold: float = 80.0, partitions: int | None = None) -> DataFrame:
    """``item_id, revenue, cum_share, abc_category`` (plus ``revenue_exact``)."""
    shares = cumulative_share(item_revenue(tx), partitions=partitions)
    return abc_classes(shares, threshold).select(
        "item_id", "revenue", "cum_share", "abc_category", "revenue_exact")


def abc_threshold_sweep(shares: DataFrame, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Item counts per ABC class for each threshold (percent).

    Each item is paired with the fixed list of thresholds (21 by default)
    and counted in one aggregation with map-side combining.
    """
    t = F.explode(F.array(*[F.lit(int(x)) for x in thresholds])).alias("threshold")
    paired = shares.select("cum_share", t)
    a = F.col("threshold").cast("double") / 100
    b = a + 0.15
    s = F.col("cum_share")
    is_a = s <= a
    is_b = ~is_a & (s <= b)
    counted = paired.groupBy("threshold").agg(
        F.count_if(F.coalesce(is_a, F.lit(False))).alias("a_items"),
        F.count_if(F.coalesce(is_b, F.lit(False))).alias("b_items"),
        F.count(F.lit(1)).alias("_n"),
    )
    # Every threshold gets a row, also when there are no items.
    grid = shares.sparkSession.createDataFrame([(int(x),) for x in thresholds], "threshold int")
    full = grid.join(counted, "threshold", "left").na.fill(0, ["a_items", "b_items", "_n"])
    return full.select(
        F.col("threshold").cast("int"), "a_items", "b_items",
        (F.col("_n") - F.col("a_items") - F.col("b_items")).alias("c_items"),
    )
