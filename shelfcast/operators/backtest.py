"""Hold-out checks of the forecast methods.

Each item's last month is held out as ``actual``; the methods forecast it
from the earlier months.  Items need at least four months (three of
history plus the held-out one).  Nothing is rounded.

To choose a method for each ABC class, the last three months are held out in
turn (:func:`class_errors`), which tells more than one month alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.forecast import holt_fit, naive_forecast, sma_forecast, spread
from shelfcast.session import ship_package

MIN_MONTHS = 4
# For the choice of methods: months held out in turn, and the shortest history that counts.
ORIGINS, MIN_CHOICE_MONTHS = 3, 12


def _held_out(analysis: DataFrame, series: DataFrame) -> DataFrame:
    s = series.filter(F.col("months") >= MIN_MONTHS).select(
        "item_id", F.element_at("series", -1).alias("actual"),
        F.slice("series", 1, F.col("months") - 1).alias("history"))
    return analysis.select("item_id", "abc_category").join(s, "item_id", "inner")


def method_backtest(analysis: DataFrame, series: DataFrame) -> DataFrame:
    """Naive and three-month moving-average errors on the held-out month."""
    held = _held_out(analysis, series)
    naive = naive_forecast(F.col("history"))
    sma = sma_forecast(F.col("history"))
    return held.select("item_id", "abc_category", "actual", naive.alias("naive_forecast"),
                       sma.alias("sma_forecast"),
                       F.abs(naive - F.col("actual")).alias("naive_error"),
                       F.abs(sma - F.col("actual")).alias("sma_error"))


def holt_backtest(analysis: DataFrame, series: DataFrame) -> DataFrame:
    """Fitted Holt (floored at 0) against naive on the held-out month."""
    ship_package(analysis.sparkSession)
    held = spread(_held_out(analysis, series), "history")
    holt = holt_fit(F.col("history"))["forecast"]
    naive = naive_forecast(F.col("history"))
    return (held.withColumn("holt_forecast", holt)
            .select("item_id", "actual", "holt_forecast",
                    F.abs(F.col("holt_forecast") - F.col("actual")).alias("holt_error"),
                    F.abs(naive - F.col("actual")).alias("naive_error")))


def class_errors(analysis: DataFrame) -> DataFrame:
    """Mean absolute error of each method per ABC class, and the best method.

    Takes analysed items with their ``months`` and ``series``; those with at least
    twelve months count.  Each of an item's last three months is forecast from all
    months before it, and every such forecast weighs the same.  A failed Holt fit is
    naive, as in the scenario.  Equal errors go to naive, then to the moving average.
    """
    ship_package(analysis.sparkSession)
    long = analysis.filter(F.col("months") >= MIN_CHOICE_MONTHS)
    tries = long.select("item_id", "abc_category", "series", F.explode(F.array(*[
        F.col("months") - back for back in range(ORIGINS)])).alias("_at")).select(
        "item_id", "abc_category", F.element_at("series", F.col("_at")).alias("actual"),
        F.slice("series", F.lit(1), F.col("_at") - 1).alias("history"))
    naive = naive_forecast(F.col("history"))
    holt = holt_fit(F.col("history"))["forecast"]
    found = spread(tries, "history").withColumns({
        "naive": naive, "sma": sma_forecast(F.col("history")), "holt": F.coalesce(F.nanvl(holt, F.lit(None)), naive)})
    errors = found.groupBy("abc_category").agg(
        (F.count(F.lit(1)) / ORIGINS).cast("bigint").alias("items"),
        *[F.avg(F.abs(F.col(m) - F.col("actual"))).alias(f"{m}_error") for m in ("naive", "sma", "holt")])
    best = (F.when(F.col("naive_error") <= F.least("sma_error", "holt_error"), "naive")
            .when(F.col("sma_error") <= F.col("holt_error"), "sma").otherwise("holt"))
    return errors.withColumn("best_method", best)
