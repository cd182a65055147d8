"""Safety stock and total need.

``safety_stock = round2(z * std * sqrt(lead_time))``, or 0 when the monthly
deviation is missing (one month) or 0.  ``total_need`` is the *unrounded*
forecast plus the *rounded* safety stock, rounded again.  Rounding is half
to even at two places, ``rint(x * 100) / 100``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import SERVICE_LEVEL_Z
from shelfcast.functions.columns import exact, round2

SWEEP_LEAD_TIMES = (0.5, 1.0, 2.0, 3.0)


def safety_stock_value(std: Column | str, z: float, lead_time: float) -> Column:
    s = F.col(std) if isinstance(std, str) else std
    raw = round2(F.lit(float(z)) * s * F.lit(math.sqrt(float(lead_time))))
    return F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise(raw)


def total_need_value(forecast: Column | str, safety: Column | str) -> Column:
    f = F.col(forecast) if isinstance(forecast, str) else forecast
    s = F.col(safety) if isinstance(safety, str) else safety
    return round2(f + s)


def safety_stock(stats: DataFrame, z: float = 1.65, lead_time: float = 1.0) -> DataFrame:
    """``item_id, safety_stock`` from :func:`~shelfcast.operators.demand.demand_stats`."""
    return stats.select("item_id", safety_stock_value("std", z, lead_time).alias("safety_stock"))


def total_need(forecasts: DataFrame, z: float = 1.65, lead_time: float = 1.0) -> DataFrame:
    """``item_id, forecast, safety_stock, total_need`` of items with ``forecast`` and ``std`` (forecast rounded)."""
    safety = safety_stock_value("std", z, lead_time)
    return forecasts.select("item_id", round2("forecast").alias("forecast"), safety.alias("safety_stock"),
                            total_need_value(F.col("forecast"), safety).alias("total_need"))


def service_level_sweep(stats: DataFrame, levels=None, lead_times=SWEEP_LEAD_TIMES) -> DataFrame:
    """Total rounded safety stock for every service level and lead time.

    Each item's deviation is paired with the fixed grid of (level, lead
    time) settings -- 20 by default -- and summed in one aggregation.  The
    per-item stock is rounded before summing; the sum is exact.
    """
    table = SERVICE_LEVEL_Z if levels is None else {lv: SERVICE_LEVEL_Z[lv] for lv in levels}
    settings = F.explode(F.array(*[
        F.struct(F.lit(float(lv)).alias("service_level"), F.lit(float(lt)).alias("lead_time"),
                 F.lit(float(z)).alias("z_score"), F.lit(math.sqrt(float(lt))).alias("_root"))
        for lv, z in table.items() for lt in lead_times
    ])).alias("_set")
    paired = stats.select("std", settings).select("std", "_set.*")
    s = F.col("std")
    stock = F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise(
        round2(F.col("z_score") * s * F.col("_root")))
    return (paired.withColumn("_stock", stock)
            .groupBy("service_level", "lead_time", "z_score")
            .agg(F.sum(F.col("_stock").cast("decimal(28,2)")).cast("double").alias("total_safety_stock"),
                 F.count_if(F.col("_stock") > 0).alias("items_with_stock")))


def reconcile_counts(counts: DataFrame, tx: DataFrame) -> DataFrame:
    """What came in, or was lost, between each two successive stock counts of an item.

    ``counts`` are ``dataset_id, item_id, on_hand, as_of``; counts without a number are
    ignored and of several at one time the largest holds.  ``tx`` are sales lines with
    ``dataset_id``.  ``sold`` is what was sold after the earlier count up to the later
    one, and ``received`` the change in stock plus ``sold``; negative if stock was lost.

    Each sale finds its interval among the few counts of its own item, so there is no
    join by range.
    """
    on = ["dataset_id", "item_id"]
    order = Window.partitionBy(*on).orderBy("as_of")
    spans = (counts.filter(F.col("on_hand").isNotNull()).groupBy(*on, "as_of").agg(F.max("on_hand").alias("on_hand"))
             .withColumns({f"previous_{c}": F.lag(c).over(order) for c in ("as_of", "on_hand")})
             .filter(F.col("previous_as_of").isNotNull()))
    times = spans.groupBy(*on).agg(F.collect_list(F.struct("previous_as_of", "as_of")).alias("_spans"))
    span = F.filter("_spans", lambda s: (F.col("ts") > s["previous_as_of"]) & (F.col("ts") <= s["as_of"]))
    sold = (tx.filter(F.col("ts").isNotNull()).groupBy(*on, "ts").agg(F.sum(exact("volume")).alias("volume"))
            .join(times, on).withColumn("as_of", F.get(span, F.lit(0))["as_of"])
            .groupBy(*on, "as_of").agg(F.sum("volume").cast("double").alias("sold")))
    both = spans.join(sold, [*on, "as_of"], "left").withColumn("sold", F.coalesce("sold", F.lit(0.0)))
    return both.select(*on, "previous_as_of", "as_of", "previous_on_hand", "on_hand", "sold",
                       (F.col("on_hand") - F.col("previous_on_hand") + F.col("sold")).alias("received"))
