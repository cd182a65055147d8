"""Replaying the scenario for past months with what was known when each began.

A sales line counts in a replay if it was loaded before the replayed month.  Lines are
summed once per item, month of sale and the first replay that knows them; only these sums
are repeated for later replays, and all replays are analysed as one job keyed by month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import ScenarioConfig
from shelfcast.functions.columns import EXACT, month_end
from shelfcast.operators import demand
from shelfcast.plans.scenario import analyse_months, item_months, with_forecast
from shelfcast.session import checkpoint_dir


def replay(tx: DataFrame, months: list[dt.date], config: ScenarioConfig) -> DataFrame:
    """How each month's total need would have covered what was then sold.

    ``tx`` are cleaned lines with ``loaded_at``; ``months`` are first days of months in
    order.  Returns ``month`` (its last day), ``item_id, abc_category, category,
    total_need, actual, covered`` for the items whose forecast was for that month,
    that is, whose last known sale lay in the month before.
    """
    checkpoint_dir(tx.sparkSession)
    starts = F.array(*[F.lit(m) for m in months])
    known = F.filter(starts, lambda m: F.col("loaded_at") < m.cast("timestamp_ntz"))
    first = tx.withColumn("known", F.get(known, F.lit(0))).filter(F.col("known").isNotNull())
    sums = item_months(first, ("known",))
    later = F.explode(F.filter(starts, lambda m: m >= F.col("known")))
    each = (sums.withColumn("replayed", later).groupBy("replayed", "item_id", "month")
            .agg(*[F.sum(c).cast(EXACT).alias(c) for c in ("revenue_exact", "volume_exact")]).checkpoint(eager=True))
    analysis = analyse_months(each, config.abc_threshold, keys=("replayed",)).analysis
    due = with_forecast(analysis.filter(F.col("last_month") == F.date_sub("replayed", 1)), config)
    actual = demand.monthly_demand(tx).withColumnRenamed("volume", "actual")
    found = due.withColumn("month", month_end("replayed")).join(actual, ["item_id", "month"], "left")
    found = found.withColumn("actual", F.coalesce("actual", F.lit(0.0)))
    return found.select("month", "item_id", "abc_category", F.col("final_category").alias("category"), "total_need",
                        "actual", (F.col("total_need") >= F.col("actual")).alias("covered"))


def coverage(replayed: DataFrame) -> DataFrame:
    """Share of covered items per month and ABC class."""
    return replayed.groupBy("month", "abc_category").agg(
        F.count(F.lit(1)).alias("items"), F.avg(F.col("covered").cast("double")).alias("covered_share"))
