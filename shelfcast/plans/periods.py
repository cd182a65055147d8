"""Analyses over date windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import ntz
from shelfcast.plans.scenario import analyse


def window(tx: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Dated lines with ``start <= ts < end``; undated lines are out."""
    return tx.filter((F.col("ts") >= ntz(start)) & (F.col("ts") < ntz(end)))


def period_analysis(tx: DataFrame, start: dt.datetime, end: dt.datetime,
                    threshold: float = 80.0) -> DataFrame:
    """The analysis table computed from one window's lines only."""
    return analyse(window(tx, start, end), threshold).analysis_table()


def class_migration(tx: DataFrame, first: tuple[dt.datetime, dt.datetime],
                    second: tuple[dt.datetime, dt.datetime], threshold: float = 80.0) -> DataFrame:
    """``from_category, to_category, items`` for items present in both windows."""
    a = period_analysis(tx, *first, threshold=threshold).select(
        "item_id", F.col("final_category").alias("from_category"))
    b = period_analysis(tx, *second, threshold=threshold).select(
        "item_id", F.col("final_category").alias("to_category"))
    return (a.join(b, "item_id", "inner")
            .groupBy("from_category", "to_category").agg(F.count(F.lit(1)).alias("items")))
