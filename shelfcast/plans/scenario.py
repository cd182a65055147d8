"""The inventory scenario: raw sales lines to classes, forecasts and stock.

Plan shape:

1. one aggregation of the cleaned lines per item and month (undated lines
   under a null month), with exact decimal sums and map-side combining, so
   a hot item never reaches a reducer as raw rows;
2. item revenue from that table (undated months included) and the ABC
   classes from a range-partitioned running share;
3. each item's gap-filled series and its mean and deviation from the dated
   months, then the XYZ classes;
4. an inner join of both on ``item_id``, the forecast by method and the
   safety stock.

Steps 2 and 3 both read the item-month table, which is checkpointed once
so that the ledger is scanned once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import ScenarioConfig
from shelfcast.functions.columns import EXACT, final_category, month_end, round2
from shelfcast.operators import demand, forecast, reports, revenue, stock
from shelfcast.session import checkpoint_dir


def item_months(tx: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``*keys, item_id, month, revenue_exact, volume_exact`` per item and month.

    Undated lines are kept under a null month: they count for revenue only.
    """
    return (tx.groupBy(*keys, "item_id", month_end("ts").alias("month"))
            .agg(F.coalesce(F.sum(F.col("revenue").cast(EXACT)), F.lit(0).cast(EXACT))
                 .alias("revenue_exact"),
                 F.coalesce(F.sum(F.col("volume").cast(EXACT)), F.lit(0).cast(EXACT))
                 .alias("volume_exact")))


ANALYSIS_COLUMNS = ["item_id", "abc_category", "revenue", "xyz_category", "xyz_cv", "final_category"]


@dataclass
class AnalysisFrames:
    """Item-level frames of one scenario run (all lazy unless noted)."""

    abc: DataFrame        # item_id, revenue, revenue_exact, cum_share, abc_category
    series: DataFrame     # item_id, first_month, last_month, months, series
    profile: DataFrame    # series + mean, std, xyz_cv, xyz_category
    analysis: DataFrame   # item_id, abc_category, revenue, xyz_category, xyz_cv, final_category, ...
    keys: tuple[str, ...] = ()

    def analysis_table(self) -> DataFrame:
        return self.analysis.select(*self.keys, *ANALYSIS_COLUMNS)


def analyse(tx: DataFrame, threshold: float = 80.0, partitions: int | None = None,
            materialize: bool = True, keys: tuple[str, ...] = ()) -> AnalysisFrames:
    """ABC and XYZ classes of cleaned transactions (``item_id, ts, volume, revenue``).

    With ``keys`` (for example ``("dataset_id",)``) every key value is
    analysed on its own rows only: shares, classes and series never mix
    keys.
    """
    months = item_months(tx, keys)
    if materialize:
        checkpoint_dir(tx.sparkSession)
        months = months.checkpoint(eager=True)
    return analyse_months(months, threshold, partitions, keys)


def analyse_months(months: DataFrame, threshold: float = 80.0, partitions: int | None = None,
                   keys: tuple[str, ...] = ()) -> AnalysisFrames:
    """ABC and XYZ classes from per-item, per-month sums (see :func:`item_months`)."""
    on = [*keys, "item_id"]
    items = (months.groupBy(*on).agg(F.sum("revenue_exact").alias("revenue_exact"))
             .select(*on, F.col("revenue_exact").cast("double").alias("revenue"), "revenue_exact"))
    shares = revenue.cumulative_share(items, partitions=partitions, keys=keys)
    abc = revenue.abc_classes(shares, threshold).select(
        *on, "revenue", "revenue_exact", "cum_share", "abc_category")
    monthly = months.filter(F.col("month").isNotNull()).select(
        *on, "month", "volume_exact", F.col("volume_exact").cast("double").alias("volume"))
    series = demand.item_series(monthly, keys)
    profile = demand.demand_profile(series)
    analysis = abc.join(profile, on, "inner").withColumn(
        "final_category", final_category("abc_category", "xyz_category"))
    return AnalysisFrames(abc=abc, series=series, profile=profile, analysis=analysis, keys=keys)


def with_forecast(analysis: DataFrame, config: ScenarioConfig) -> DataFrame:
    """Add ``method_used``, rounded ``forecast``, ``safety_stock`` and ``total_need``."""
    safety = stock.safety_stock_value("std", config.z_score, config.lead_time)
    return (forecast.with_forecast(analysis, config.methods).withColumn("safety_stock", safety)
            .withColumn("total_need", stock.total_need_value("forecast", "safety_stock"))
            .withColumn("forecast", round2("forecast")))


SCENARIO_COLUMNS = ["item_id", "revenue", "abc_category", "xyz_cv", "xyz_category", "final_category",
                    "forecast", "safety_stock", "total_need"]


def run_scenario(tx: DataFrame, config: ScenarioConfig, partitions: int | None = None) -> tuple[
        AnalysisFrames, DataFrame]:
    """Whole scenario over cleaned transactions.

    Returns the analysis frames and the per-item result with
    ``SCENARIO_COLUMNS`` (plus ``revenue_exact`` and ``method_used``).
    """
    frames = analyse(tx, config.abc_threshold, partitions=partitions)
    result = with_forecast(frames.analysis, config)
    return frames, result.select(*SCENARIO_COLUMNS, "revenue_exact", "method_used")


def forecast_report(result: DataFrame) -> DataFrame:
    """``item_id, category, forecast, safety_stock, total_need``."""
    return result.select("item_id", F.col("final_category").alias("category"), "forecast",
                         "safety_stock", "total_need")


def summary_from_results(abc: DataFrame, results: DataFrame) -> DataFrame:
    """The summary row from the ABC frame and per-item results.

    Every item with a dated line also has revenue, so the items of the XYZ
    classification are exactly the analysed items: XYZ and combined counts
    come from ``results``; only ABC counts (which include items with
    undated lines only) need the ABC frame.
    """
    counts = reports.class_counts(abc, results, results)
    return reports.summary_row(counts, reports.total_items(results))


def summary(frames: AnalysisFrames) -> DataFrame:
    """One row: analysed items and the ABC, XYZ and combined class counts."""
    counts = reports.class_counts(frames.abc, frames.profile, frames.analysis)
    return reports.summary_row(counts, reports.total_items(frames.analysis))
