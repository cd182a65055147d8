"""Monthly demand series and the XYZ (demand stability) classification.

Each item has its own calendar: its series runs from its first to its last
month with a dated sale; months without sales inside that span count as 0,
nothing is padded before or after, and partial months are not scaled.
Months are labelled by their last day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfcast.functions.columns import EXACT, demand_cv, month_end, xyz_label

# Volumes in millionths, as exact integers, for exact moment sums.
MICRO = DecimalType(38, 0)


def monthly_demand(tx: DataFrame, keep_exact: bool = False) -> DataFrame:
    """Exact volume per item and calendar month of sale; undated lines skipped.

    With ``keep_exact`` the decimal sum is kept as ``volume_exact``.
    """
    out = (tx.filter(F.col("ts").isNotNull())
           .groupBy("item_id", month_end("ts").alias("month"))
           .agg(F.sum(F.col("volume").cast(EXACT)).alias("volume_exact"))
           .withColumn("volume", F.col("volume_exact").cast("double")))
    return out if keep_exact else out.drop("volume_exact")


def item_series(monthly: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per item with its gap-filled monthly series.

    Columns ``item_id, first_month, last_month, months, series``.  Gathering
    is per item and bounded by the item's number of months, not its rows:
    rows are summed per month before they are grouped.  The calendar is
    stepped through month starts (a step from 29 February would skip month
    ends) and labelled with ``last_day`` afterwards.
    """
    exact = F.col("volume_exact") if "volume_exact" in monthly.columns else F.col("volume").cast(EXACT)
    micro = (exact * F.lit(1000000)).cast(MICRO)
    per_item = monthly.groupBy(*keys, "item_id").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.map_from_entries(F.collect_list(F.struct("month", "volume"))).alias("_by_month"),
        F.sum(micro).alias("sum_micro"),
        F.sum(micro * micro).alias("sumsq_micro"),
    )
    months = (F.months_between(F.trunc("last_month", "MM"), F.trunc("first_month", "MM"))
              .cast("int") + 1)
    start = F.trunc(F.col("first_month"), "MM")
    series = F.transform(
        F.sequence(F.lit(0), F.col("months") - 1),
        lambda i: F.coalesce(
            F.element_at(F.col("_by_month"), F.last_day(F.add_months(start, i))),
            F.lit(0.0)),
    )
    return (per_item.withColumn("months", months)
            .withColumn("series", series)
            .select(*keys, "item_id", "first_month", "last_month", "months", "series",
                    "sum_micro", "sumsq_micro"))


def fill_month_gaps(series: DataFrame) -> DataFrame:
    """Long form of :func:`item_series`: one row per item and month of its span."""
    start = F.trunc(F.col("first_month"), "MM")
    return (series.select("item_id", "first_month", F.posexplode("series").alias("_i", "volume"))
            .select("item_id", F.last_day(F.add_months(start, F.col("_i"))).alias("month"),
                    "volume"))


def _moments(months: Column, sum_micro: Column, sumsq_micro: Column) -> tuple[Column, Column]:
    """Mean and sample deviation from exact sums of the series (in millionths).

    ``n * sum(x^2) - sum(x)^2`` is computed exactly in decimals; only the
    final division and square root are floating point, so the result does
    not depend on the order of summation.
    """
    n = months.cast(MICRO)
    mean = sum_micro.cast("double") / months.cast("double") / F.lit(1e6)
    spread = n * sumsq_micro - sum_micro * sum_micro
    var = spread.cast("double") / (months.cast("double") * (months - 1).cast("double")) / F.lit(1e12)
    std = F.when(months > 1, F.sqrt(F.greatest(var, F.lit(0.0))))
    return mean, std


def _with_micro_sums(series: DataFrame) -> DataFrame:
    """Add the exact moment sums from the array when the gathering did not."""
    if "sum_micro" in series.columns:
        return series
    zero = F.lit(0).cast(MICRO)
    micro = F.transform("series", lambda x: F.round(x * F.lit(1e6)).cast(MICRO))
    return (series.withColumn("_micro", micro)
            .withColumn("sum_micro", F.aggregate("_micro", zero, lambda a, x: (a + x).cast(MICRO)))
            .withColumn("sumsq_micro", F.aggregate("_micro", zero, lambda a, x: (a + x * x).cast(MICRO)))
            .drop("_micro"))


def demand_stats(series: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``item_id, months, mean, std``: mean and sample deviation of the series.

    Zero months count.  ``std`` uses divisor ``months - 1`` and is null for
    a one-month series.
    """
    mean, std = _moments(F.col("months"), F.col("sum_micro"), F.col("sumsq_micro"))
    return _with_micro_sums(series).select(*keys, "item_id", "months", mean.alias("mean"), std.alias("std"))


def demand_profile(series: DataFrame) -> DataFrame:
    """The series plus ``mean``, ``std``, ``xyz_cv`` and ``xyz_category``.

    One projection over :func:`item_series`, so the per-item gathering is
    planned once.
    """
    mean, std = _moments(F.col("months"), F.col("sum_micro"), F.col("sumsq_micro"))
    with_stats = _with_micro_sums(series).withColumn("mean", mean).withColumn("std", std)
    with_cv = with_stats.withColumn("xyz_cv", demand_cv("std", "mean"))
    return with_cv.withColumn("xyz_category", xyz_label("xyz_cv"))


def xyz_analysis(stats: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``item_id, xyz_cv, xyz_category`` from :func:`demand_stats`."""
    return (stats.withColumn("xyz_cv", demand_cv("std", "mean"))
            .select(*keys, "item_id", "xyz_cv", xyz_label("xyz_cv").alias("xyz_category")))
