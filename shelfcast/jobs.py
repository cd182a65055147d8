"""Ready-to-run jobs over a folder of landed tables.

Each job takes a session and the folder holding the tables
(``ledger_rows.parquet``, ``scenario_runs.parquet``, ...) and returns a
DataFrame.  Jobs that must write (exports, saved runs, landed uploads) put
their output in a fresh folder under the session's checkpoint folder and
return what they wrote, read back.

The analysis jobs use the scenario's default settings: item ``sku``, date
``sold_at``, volume ``qty``, revenue ``amount``, ``zeros`` cleaning,
threshold 80, methods A holt / B sma / C naive, z 1.65 and a lead time of
one month.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import ScenarioConfig, service_level_z
from shelfcast.functions.columns import ntz
from shelfcast.history import export
from shelfcast.operators import approx, backtest, cleaning, demand, forecast, reports, revenue, stock
from shelfcast.plans import datasets, per_dataset, periods, replay, scenario, spellings, upsert
from shelfcast.session import work_dir
from shelfcast.sources.tables import LEDGER_ANALYSIS_COLUMNS as LEDGER_COLUMNS
from shelfcast.sources.tables import read_ledger, read_table

DEFAULT_CONFIG = ScenarioConfig.default()


def _tx(spark: SparkSession, folder: str, mode: str | None = "zeros") -> DataFrame:
    return cleaning.ledger_transactions(read_ledger(spark, folder), mode)


def _frames(spark: SparkSession, folder: str) -> scenario.AnalysisFrames:
    return scenario.analyse(_tx(spark, folder), DEFAULT_CONFIG.abc_threshold)


def _series(spark: SparkSession, folder: str) -> DataFrame:
    return demand.item_series(demand.monthly_demand(_tx(spark, folder), keep_exact=True))


# --- cleaning -----------------------------------------------------------

def fill_zeros(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines cleaned in ``zeros`` mode."""
    return _tx(spark, folder, "zeros").select("line_id", "item_id", "ts", "volume", "revenue")


def skip_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines cleaned in any other mode: lines without an item dropped."""
    return _tx(spark, folder, "mean").select("line_id", "item_id", "ts", "volume", "revenue")


def sort_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines numbered by date, written as an ordered export and read back."""
    out = work_dir(spark, "exports", "by_date")
    ordered = cleaning.sort_by_date(_tx(spark, folder))
    ordered.write.mode("error").parquet(out)
    return spark.read.parquet(out)


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of dirty ledger lines per check."""
    return cleaning.data_quality_profile(spark.read.parquet(folder.rstrip("/") + "/ledger_rows.parquet"))


# --- revenue and ABC ------------------------------------------------------

def item_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Exact revenue per item over the cleaned ledger."""
    return revenue.item_revenue(_tx(spark, folder)).select("item_id", "revenue")


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Grand total of revenue and the number of items."""
    return revenue.total_revenue(revenue.item_revenue(_tx(spark, folder)))


def cumulative_share(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue share of each item, best seller first."""
    shares = revenue.cumulative_share(revenue.item_revenue(_tx(spark, folder)))
    return shares.select("item_id", "revenue", "position", "cum_revenue", "cum_share")


def abc_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """ABC class of each item at the default threshold of 80 percent."""
    return revenue.abc_analysis(_tx(spark, folder), DEFAULT_CONFIG.abc_threshold).select(
        "item_id", "revenue", "cum_share", "abc_category")


def abc_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Item counts per ABC class for thresholds 0, 5, ..., 100 percent."""
    shares = revenue.cumulative_share(revenue.item_revenue(_tx(spark, folder)))
    return revenue.abc_threshold_sweep(shares)


# --- demand and XYZ -------------------------------------------------------

def monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Exact volume per item and calendar month of sale."""
    return demand.monthly_demand(_tx(spark, folder))


def fill_month_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's months from its first to its last sale, gaps as zero."""
    return demand.fill_month_gaps(_series(spark, folder))


def attach_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's gap-filled monthly volumes as one ordered series."""
    return _series(spark, folder).select("item_id", "first_month", "last_month", "months", "series")


def demand_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation of each item's monthly volume."""
    return demand.demand_stats(_series(spark, folder))


def demand_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient of variation of each item's monthly demand."""
    return demand.xyz_analysis(demand.demand_stats(_series(spark, folder))).select("item_id", "xyz_cv")


def xyz_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """XYZ class of each item by demand stability."""
    return demand.xyz_analysis(demand.demand_stats(_series(spark, folder)))


def analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    """ABC and XYZ classes of every analysed item."""
    return _frames(spark, folder).analysis_table()


def period_analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis table of the first quarter of 2023."""
    return periods.period_analysis(_tx(spark, folder), dt.datetime(2023, 1, 1),
                                   dt.datetime(2023, 4, 1), DEFAULT_CONFIG.abc_threshold)


def class_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between final categories from calendar 2023 to calendar 2024."""
    return periods.class_migration(_tx(spark, folder), (dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)),
                   (dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)), DEFAULT_CONFIG.abc_threshold)


# --- forecasts and stock --------------------------------------------------

def assign_method(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast method of each analysed item, with the short-history fallback."""
    return forecast.assign_method(_frames(spark, folder).analysis, DEFAULT_CONFIG.methods)


def forecast_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Last monthly volume of each item."""
    return _series(spark, folder).select("item_id", forecast.naive_forecast().alias("forecast"))


def forecast_sma(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each item's last three monthly volumes."""
    return (_series(spark, folder).filter(F.col("months") >= forecast.MIN_HISTORY)
            .select("item_id", forecast.sma_forecast().alias("forecast")))


def forecast_holt_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Holt forecast with alpha 0.5 and beta 0.25."""
    return forecast.forecast_holt_fixed(_series(spark, folder), 0.5, 0.25)


def forecast_holt_fitted(spark: SparkSession, folder: str) -> DataFrame:
    """Holt forecast with parameters fitted per item by least squares."""
    return forecast.forecast_holt_fitted(_series(spark, folder))


# A user's method map with an unknown method (ets) and a missing class (C).
DISPATCH_METHODS = {"A": "sma", "B": "ets"}


def forecast_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast by a user's method map with an unknown and a missing class."""
    return forecast.forecast_dispatch(_frames(spark, folder).analysis, DISPATCH_METHODS)


def safety_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Safety stock per item at service level 0.95 and one month of lead time."""
    frames = _frames(spark, folder)
    return stock.safety_stock(frames.analysis, service_level_z(0.95), 1.0)


def total_need(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded forecast, safety stock and total need per item."""
    return stock.total_need(forecast.with_forecast(_frames(spark, folder).analysis, DISPATCH_METHODS), 1.65, 1.0)


def forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """The scenario's forecast report at default settings."""
    _, result = scenario.run_scenario(_tx(spark, folder), DEFAULT_CONFIG)
    return scenario.forecast_report(result)


def service_level_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Total safety stock for every service level and several lead times."""
    return stock.service_level_sweep(_frames(spark, folder).analysis)


# --- summaries ------------------------------------------------------------

def total_items(spark: SparkSession, folder: str) -> DataFrame:
    """Number of analysed items."""
    return reports.total_items(_frames(spark, folder).analysis)


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Item counts per ABC, XYZ and combined class."""
    f = _frames(spark, folder)
    return reports.class_counts(f.abc, f.profile, f.analysis)


def summary_row(spark: SparkSession, folder: str) -> DataFrame:
    """One row: item total and the three class-count maps."""
    return scenario.summary(_frames(spark, folder))


def matrix_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Item counts per ABC and XYZ class pair."""
    return reports.matrix_counts(_frames(spark, folder).analysis)


def matrix_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed three-by-three ABC-XYZ matrix."""
    return reports.matrix_pivot(reports.matrix_counts(_frames(spark, folder).analysis))


def abc_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of analysed items in each ABC class."""
    return reports.abc_distribution(_frames(spark, folder).analysis)


def sort_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Analysed items numbered by revenue, best seller first."""
    return reports.sort_by_revenue(_frames(spark, folder).analysis)


def top_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Safety stock of the top-revenue analysed item."""
    f = _frames(spark, folder)
    return reports.top_recommendation(f.analysis, stock.safety_stock(f.analysis, 1.65, 1.0))


# --- per dataset ------------------------------------------------------------

def scenario_per_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis table of every dataset on its own rows, written per dataset."""
    tx = cleaning.ledger_transactions(read_ledger(spark, folder, ("dataset_id",) + LEDGER_COLUMNS),
                                      "zeros", keep=("dataset_id", "line_id"))
    out = work_dir(spark, "per_dataset")
    written = per_dataset.run_per_dataset(tx, out, DEFAULT_CONFIG.abc_threshold)
    return written.select("dataset_id", "item_id", "abc_category", "revenue", "xyz_category", "xyz_cv",
                          "final_category")


def dataset_matrix_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The ABC-XYZ matrix of every dataset."""
    tx = cleaning.ledger_transactions(read_ledger(spark, folder, ("dataset_id",) + LEDGER_COLUMNS),
                                      "zeros", keep=("dataset_id", "line_id"))
    return per_dataset.matrix_per_dataset(per_dataset.analysis_per_dataset(tx, DEFAULT_CONFIG.abc_threshold))


def reorder_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, the items to reorder and how much of each."""
    tx = cleaning.ledger_transactions(read_ledger(spark, folder, ("dataset_id",) + LEDGER_COLUMNS),
                                      "zeros", keep=("dataset_id", "line_id"))
    return datasets.reorder_plan(datasets.needs(tx, DEFAULT_CONFIG), read_table(spark, folder, "stock_on_hand"))


def reconcile_stock_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stock received or lost between each two successive counts of an item."""
    tx = cleaning.ledger_transactions(read_ledger(spark, folder, ("dataset_id",) + LEDGER_COLUMNS),
                                      "zeros", keep=("dataset_id",))
    return stock.reconcile_counts(read_table(spark, folder, "stock_on_hand"), tx)


def upload_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every upload landed as a dataset and analysed on its own."""
    return datasets.upload_reports(spark, read_table(spark, folder, "upload_files"), work_dir(spark, "landing"),
                                   DEFAULT_CONFIG)


def merge_code_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Item codes that differ only in letter case or outer blanks, and their classes once merged."""
    return spellings.merge_code_spellings(_tx(spark, folder), read_ledger(spark, folder, ("sku",)),
                                          DEFAULT_CONFIG.abc_threshold)


# --- hold-out checks and approximate dashboards ------------------------------

def method_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Naive and moving-average errors on each item's held-out last month."""
    f = _frames(spark, folder)
    return backtest.method_backtest(f.analysis, f.series)


def holt_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted Holt against naive on each item's held-out last month."""
    f = _frames(spark, folder)
    return backtest.holt_backtest(f.analysis, f.series)


def choose_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast errors per ABC class over three held-out months, and the best method.

    The scenario's config with these methods is saved as JSON text, ready for a run.
    """
    out = work_dir(spark, "method_choice")
    backtest.class_errors(_frames(spark, folder).analysis).write.parquet(f"{out}/errors")
    errors = spark.read.parquet(f"{out}/errors")  # one row for each of three classes
    best = {r["abc_category"]: r["best_method"] for r in errors.collect()}
    config = replace(DEFAULT_CONFIG, methods=dict(DEFAULT_CONFIG.methods) | best)
    spark.createDataFrame([(config.to_json(),)], "config string").write.text(f"{out}/config")
    return errors


def replay_scenario(spark: SparkSession, folder: str) -> DataFrame:
    """The scenario replayed for every month of 2024 with what was known then.

    The share of covered items per month and ABC class is written beside the rows.
    """
    out = work_dir(spark, "replay")
    lines = read_ledger(spark, folder, LEDGER_COLUMNS + ("loaded_at",))
    tx = cleaning.ledger_transactions(lines, "zeros", keep=("loaded_at",))
    replay.replay(tx, [dt.date(2024, m, 1) for m in range(1, 13)], DEFAULT_CONFIG).write.parquet(f"{out}/items")
    items = spark.read.parquet(f"{out}/items")
    replay.coverage(items).write.parquet(f"{out}/summary")
    return items.drop("abc_category")


def approx_distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct items and exact lines per month."""
    return approx.distinct_items_per_month(_tx(spark, folder))


def approx_pareto_item_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of items that bring 80 percent of revenue."""
    return approx.pareto_item_share(revenue.item_revenue(_tx(spark, folder)))


def approx_abc_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """ABC classes of very many items.

    The shares are exact: a bounded error would save nothing over the running
    sum by range partitions.
    """
    return revenue.abc_analysis(_tx(spark, folder), DEFAULT_CONFIG.abc_threshold).drop("revenue_exact")


def export_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """The default analysis table written as JSON lines, one object per item, best seller first."""
    out = work_dir(spark, "exports", "analysis_json")
    items = _frames(spark, folder).analysis.orderBy(F.desc("revenue_exact"), "item_id")
    return export.write_json_records(items.select(*scenario.ANALYSIS_COLUMNS), out)


def monthly_demand_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly demand stored from lines loaded before 2024, then merged with the rest."""
    lines = read_ledger(spark, folder, LEDGER_COLUMNS + ("loaded_at",))
    tx = cleaning.ledger_transactions(lines, "zeros", keep=("line_id", "loaded_at"))
    cut = ntz(dt.datetime(2024, 1, 1))
    store = upsert.MonthlyDemandStore(spark, work_dir(spark, "monthly_store"))
    store.build(tx.filter(F.col("loaded_at") < cut))
    newer = tx.filter(F.col("loaded_at") >= cut)
    store.merge(newer, "loaded-from-2024-01-01")
    store.merge(newer, "loaded-from-2024-01-01")  # a rerun is a no-op
    return store.read()
