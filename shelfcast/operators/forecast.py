"""One-month-ahead demand forecasts from each item's gap-filled series.

Every item is forecast for the month after its own last sale.  Methods:

* ``naive``: the last month's volume;
* ``sma``: the mean of the last three months, zero months included;
* ``holt``: Holt's linear trend, fitted per item by least squares and
  floored at 0 (see :mod:`shelfcast.operators.holt`).

The method comes from the item's ABC class.  Fewer than three months, a
method the scenario does not know, a class missing from the map or a failed
fit all fall back to naive.  Only Holt is floored; naive and SMA may be
negative.
"""

from __future__ import annotations

from typing import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfcast.config import DEFAULT_METHODS, KNOWN_METHODS
from shelfcast.operators.holt import fit_many
from shelfcast.session import ship_package

MIN_HISTORY = 3

HOLT_FIT_TYPE = StructType([
    StructField("alpha", DoubleType()),
    StructField("beta", DoubleType()),
    StructField("level0", DoubleType()),
    StructField("trend0", DoubleType()),
    StructField("sse", DoubleType()),
    StructField("forecast", DoubleType()),
])


def naive_forecast(series: Column | str = "series") -> Column:
    """Last element of the series."""
    s = F.col(series) if isinstance(series, str) else series
    return F.element_at(s, -1)


def sma_forecast(series: Column | str = "series") -> Column:
    """Mean of the last three elements; null for shorter series."""
    s = F.col(series) if isinstance(series, str) else series
    n = F.size(s)
    total = F.element_at(s, -3) + F.element_at(s, -2) + F.element_at(s, -1)
    return F.when(n >= MIN_HISTORY, total / F.lit(3.0))


def holt_fixed_state(series: Column | str, alpha: float, beta: float) -> Column:
    """Final (level, trend) struct of Holt with fixed parameters.

    Starts from level y1 and trend y2 - y1, then runs over every value,
    y1 included, with a higher-order ``aggregate`` in the JVM.
    """
    s = F.col(series) if isinstance(series, str) else series
    start = F.struct(F.element_at(s, 1).alias("level"),
                     (F.element_at(s, 2) - F.element_at(s, 1)).alias("trend"))
    a, b = float(alpha), float(beta)

    def step(acc, y):
        level = F.lit(a) * y + F.lit(1 - a) * (acc["level"] + acc["trend"])
        trend = F.lit(b) * (level - acc["level"]) + F.lit(1 - b) * acc["trend"]
        return F.struct(level.alias("level"), trend.alias("trend"))

    return F.aggregate(s, start, step)


def floor_zero(c: Column) -> Column:
    """max(0, c), with NaN treated as 0 the way Python's ``max`` does."""
    return F.greatest(F.lit(0.0), F.nanvl(c, F.lit(0.0)))


def forecast_holt_fixed(series: DataFrame, alpha: float = 0.5, beta: float = 0.25) -> DataFrame:
    """``item_id, level, trend, forecast`` for items with three or more months."""
    state = holt_fixed_state("series", alpha, beta)
    return (series.filter(F.col("months") >= MIN_HISTORY)
            .select("item_id", state.alias("_s"))
            .select("item_id", F.col("_s.level").alias("level"), F.col("_s.trend").alias("trend"),
                    floor_zero(F.col("_s.level") + F.col("_s.trend")).alias("forecast")))


@F.pandas_udf(HOLT_FIT_TYPE)
def holt_fit(series: pd.Series) -> pd.DataFrame:
    """Fitted Holt parameters and floored forecast per series (null in, null out).

    Arrow-batched: a batch of series is grouped by length and fitted with
    vectorised NumPy, one grid search per length group.
    """
    values = [None if s is None else np.asarray(s, dtype=float) for s in series]
    fitted = fit_many(values)
    frame = pd.DataFrame(fitted, columns=[f.name for f in HOLT_FIT_TYPE.fields])
    return frame.astype("float64")


# A filter on a forecast would otherwise be moved below the spreading of the rows, with a second fit of every series.
holt_fit = holt_fit.asNondeterministic()


def spread(df: DataFrame, series: str = "series") -> DataFrame:
    """Spread rows over all shuffle partitions before the Holt fits.

    Small item tables are otherwise coalesced into one task by adaptive
    execution, which would run every fit on one core (a fixed-number
    repartition is kept as is).  Rows are dealt out by a hash, which unlike
    ranges needs no sample of the rows and so computes them once.  Each task
    sorts its rows by length, because the fit is vectorised per length.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(n, "item_id", series).sortWithinPartitions(F.size(series))


def forecast_holt_fitted(series: DataFrame) -> DataFrame:
    """``item_id, alpha, beta, level0, trend0, sse, forecast`` for items with
    three or more months."""
    ship_package(series.sparkSession)
    return (spread(series.filter(F.col("months") >= MIN_HISTORY))
            .select("item_id", holt_fit(F.col("series")).alias("_f"))
            .select("item_id", "_f.alpha", "_f.beta", "_f.level0", "_f.trend0", "_f.sse",
                    "_f.forecast"))


def method_of(abc: Column | str, methods: Mapping[str, str] | None) -> Column:
    """The method configured for an ABC class; naive for a class the map lacks."""
    methods = DEFAULT_METHODS if methods is None else methods
    c = F.col(abc) if isinstance(abc, str) else abc
    expr = F.lit("naive")
    for cls, method in methods.items():
        expr = F.when(c == F.lit(cls), F.lit(method)).otherwise(expr)
    return expr


def effective_method(method: Column, months: Column) -> Column:
    """Naive under three months or for an unknown method, else the method."""
    return F.when((months < MIN_HISTORY) | ~method.isin(*KNOWN_METHODS), F.lit("naive")).otherwise(method)


def assign_method(analysis: DataFrame, methods: Mapping[str, str] | None = None) -> DataFrame:
    """``item_id, abc_category, months, method, effective_method``."""
    method = method_of("abc_category", methods)
    return analysis.select("item_id", "abc_category", "months", method.alias("method"),
                           effective_method(method, F.col("months")).alias("effective_method"))


def dispatch(rows: DataFrame, method: Column) -> DataFrame:
    """Add ``method_used`` and the unrounded ``forecast`` for an effective-method column.

    The Holt fit receives a series only where Holt applies (others pass
    null), because Spark evaluates a UDF whatever the enclosing condition.
    A failed fit (null or NaN) falls back to naive.
    """
    rows = rows.withColumn("_holt", holt_fit(F.when(method == "holt", F.col("series")))["forecast"])
    used, value = choose(method, F.col("_holt"), sma_forecast("series"), naive_forecast("series"))
    return rows.withColumns({"method_used": used, "forecast": value}).drop("_holt")


def choose(method: Column, holt: Column, sma: Column, naive: Column) -> tuple[Column, Column]:
    """(method used, forecast) of an effective method, given each method's forecast."""
    holt_ok = holt.isNotNull() & ~F.isnan(holt)
    used = (F.when((method == "holt") & holt_ok, F.lit("holt"))
            .when(method == "sma", F.lit("sma"))
            .otherwise(F.lit("naive")))
    return used, F.when(used == "holt", holt).when(used == "sma", sma).otherwise(naive)


def with_forecast(analysis: DataFrame, methods: Mapping[str, str] | None = None) -> DataFrame:
    """Add ``method_used`` and the unrounded ``forecast`` to analysed items.

    Items go through Python only if some class may use the Holt fit.
    """
    chosen = DEFAULT_METHODS if methods is None else methods
    rows = analysis.withColumn("_m", effective_method(method_of("abc_category", chosen), F.col("months")))
    if "holt" in chosen.values():
        ship_package(analysis.sparkSession)
        return dispatch(spread(rows), F.col("_m")).drop("_m")
    used = F.col("_m")
    value = F.when(used == "sma", sma_forecast("series")).otherwise(naive_forecast("series"))
    return rows.withColumns({"method_used": used, "forecast": value}).drop("_m")


def forecast_dispatch(analysis: DataFrame, methods: Mapping[str, str] | None = None) -> DataFrame:
    """``item_id, abc_category, method_used, forecast`` for analysed items."""
    return with_forecast(analysis, methods).select("item_id", "abc_category", "method_used", "forecast")
