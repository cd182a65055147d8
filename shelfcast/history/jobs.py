"""Run-history jobs over a folder of landed tables.

Read-only jobs query ``scenario_runs``, ``run_results``, ``projects`` and
``datasets`` directly.  Jobs that change history first load those tables
into a fresh :class:`~shelfcast.history.store.HistoryStore` under the
session's checkpoint folder, apply the change there and return the store's
live rows; the given tables are never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import ScenarioConfig
from shelfcast.history import queries
from shelfcast.history.store import HistoryStore
from shelfcast.operators import cleaning
from shelfcast.plans import rerun, scenario
from shelfcast.session import work_dir
from shelfcast.sources.tables import read_ledger, read_table

# Settings written by the replace-run job and the time it stamps.
REPLACEMENT_CONFIG = ('{"mapping": {"id": "sku", "date": "sold_at", "volume": "qty", "revenue": "amount"}, '
                      '"ss_params": {"z_score": 1.65, "lead_time": 1.0}}')
REPLACEMENT_TIME = dt.datetime(2025, 1, 1)
# The user whose data the owner jobs open or delete.
OWNER = 7
# Tags of the run saved by the save-run and scenario jobs.
SAVE_USER, SAVE_PROJECT, SAVE_DATASET = 7, 1, 1


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _store(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> HistoryStore:
    store = HistoryStore(spark, work_dir(spark, "history"))
    sources = {"runs": "scenario_runs", "saved_results": "run_results", "projects": "projects",
               "datasets": "datasets"}
    for table in tables:
        store.land(table, _t(spark, folder, sources[table]))
    return store


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Saved runs with their settings as columns."""
    return queries.run_history(_t(spark, folder, "scenario_runs"), _t(spark, folder, "run_results"))


def load_saved_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Saved forecast-report elements, one row per item."""
    return queries.load_saved_reports(_t(spark, folder, "run_results"))


def load_saved_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Saved analysis-table elements keyed by each run's own column names."""
    return queries.load_saved_analysis(_t(spark, folder, "run_results"), _t(spark, folder, "scenario_runs"))


def saved_summary_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts read from every saved summary."""
    return queries.saved_summary_counts(_t(spark, folder, "run_results"))


def latest_result_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """The current saved result of each run."""
    return queries.latest_result_per_run(_t(spark, folder, "run_results"))


def incomplete_saves(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose settings were saved without results."""
    return queries.incomplete_saves(_t(spark, folder, "scenario_runs"), _t(spark, folder, "run_results"))


def project_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, results, datasets and last change per project."""
    return queries.project_history_summary(_t(spark, folder, "projects"), _t(spark, folder, "scenario_runs"),
                                           _t(spark, folder, "run_results"))


def saved_result_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose category changed between a run's first and latest result."""
    return queries.saved_result_diff(_t(spark, folder, "run_results"))


def config_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of every saved config before it is re-run."""
    return queries.config_validation(_t(spark, folder, "scenario_runs"))


def owner_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset with its landed lines and distinct items."""
    ledger = read_ledger(spark, folder, ("dataset_id", "sku"))
    return queries.owner_datasets(_t(spark, folder, "datasets"), ledger)


def item_class_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each item's saved final category evolved across a dataset's saved results."""
    return queries.item_class_history(_t(spark, folder, "run_results"), _t(spark, folder, "scenario_runs"))


def dataset_delete_check(spark: SparkSession, folder: str) -> DataFrame:
    """Which datasets may be deleted."""
    return queries.dataset_delete_check(_t(spark, folder, "datasets"), _t(spark, folder, "scenario_runs"))


def load_dataset(spark: SparkSession, folder: str, user_id: int, dataset_id: int | None = None) -> DataFrame:
    """All ledger lines of one user's datasets, or of one dataset of that user.

    A dataset id that does not exist or belongs to someone else is an error.
    """
    datasets = _t(spark, folder, "datasets").filter(F.col("user_id") == user_id).select("dataset_id")
    if dataset_id is not None:
        datasets = datasets.filter(F.col("dataset_id") == dataset_id)
        if datasets.limit(1).count() == 0:
            raise ValueError(f"dataset {dataset_id} not found for user {user_id}")
    return read_ledger(spark, folder, None).join(datasets, "dataset_id", "left_semi")


def load_user_dataset(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["line_id", "dataset_id", "sku", "sold_at", "qty", "amount", "channel", "note", "loaded_at"]
    return load_dataset(spark, folder, OWNER).select(*cols)


def replace_run(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the settings of the smallest run id; return all runs afterwards."""
    store = _store(spark, folder, ("runs",))
    target = store.runs().agg(F.min("run_id")).first()[0]
    if target is not None:
        store.replace_run(target, REPLACEMENT_CONFIG, REPLACEMENT_TIME)
    return store.runs().select("run_id", "user_id", "project_id", "dataset_id", "scenario_id",
                               "config_json", "updated_at")


def prune_project_history(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the project with the most runs (ties: smallest id); return remaining results."""
    store = _store(spark, folder, ("projects", "runs", "saved_results"))
    counts = store.runs().groupBy("project_id").count()
    top = counts.orderBy(F.desc("count"), F.asc("project_id")).select("project_id").first()
    if top is not None:
        store.delete_project(top[0])
    return store.current("saved_results").select("results_id", "run_id", "result_json", "metrics_json",
                                                 "created_at")


def prune_owner_history(spark: SparkSession, folder: str) -> DataFrame:
    """Delete everything one user owns (unless refused); return the remaining runs."""
    store = _store(spark, folder, ("projects", "datasets", "runs", "saved_results"))
    store.delete_owner(OWNER)
    return store.runs().select("run_id", "user_id", "project_id", "dataset_id", "scenario_id",
                               "config_json", "updated_at")


def migrate_saved_results(spark: SparkSession, folder: str) -> DataFrame:
    """Bring all results stored as JSON into the history that newly saved runs use; their items."""
    store = HistoryStore(spark, work_dir(spark, "history"))
    store.migrate(_t(spark, folder, "scenario_runs"), _t(spark, folder, "run_results"))
    return store.run_results("items").select(
        "results_id", "run_id", F.col("position").cast("int").alias("position"), "item_id", "revenue", "abc_category",
        "xyz_category", "xyz_cv", "category", "forecast", "safety_stock", "total_need")


def _default_config() -> ScenarioConfig:
    return ScenarioConfig.from_dict({
        "mapping": {"id": "sku", "date": "sold_at", "volume": "qty", "revenue": "amount"},
        "cleaning": {"fill_voids": "zeros"},
        "abc_threshold": 80,
        "methods": {"A": "holt", "B": "sma", "C": "naive"},
        "ss_params": {"z_score": 1.65, "lead_time": 1.0},
    })


def run_and_save(spark: SparkSession, ledger: DataFrame, config: ScenarioConfig, store: HistoryStore,
                 user_id: int, project_id: int, dataset_id: int) -> int:
    """Run the scenario on raw lines with a validated config and save it as a run."""
    tx = cleaning.clean(cleaning.map_columns(ledger, config.mapping), config.fill_voids)
    frames, result = scenario.run_scenario(tx, config)
    return store.save_run(result, lambda items: scenario.summary_from_results(frames.abc, items),
                          config.to_json(), user_id, project_id, dataset_id)


def inventory_scenario(spark: SparkSession, folder: str) -> DataFrame:
    """The default scenario over the whole ledger, saved as one run; per-item rows."""
    config = _default_config()  # validated before any data is read
    store = HistoryStore(spark, work_dir(spark, "history"))
    run_id = run_and_save(spark, read_ledger(spark, folder), config, store,
                          SAVE_USER, SAVE_PROJECT, SAVE_DATASET)
    items = store.run_results("items").filter(F.col("run_id") == run_id)
    return items.select(*scenario.SCENARIO_COLUMNS)


def save_run(spark: SparkSession, folder: str) -> DataFrame:
    """Save the default scenario's result as a new run; return its stored report."""
    config = _default_config()
    store = HistoryStore(spark, work_dir(spark, "history"))
    run_id = run_and_save(spark, read_ledger(spark, folder), config, store,
                          SAVE_USER, SAVE_PROJECT, SAVE_DATASET)
    report = store.run_results("forecast_report").filter(F.col("run_id") == run_id)
    return report.select("run_id", "item_id", "category", "forecast", "safety_stock", "total_need")


def rerun_saved_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Re-run every valid saved config on its dataset's lines; refreshed per-item results."""
    ledger = read_ledger(spark, folder, ("dataset_id", "sku", "sold_at", "qty", "amount"))
    out = work_dir(spark, "rerun")
    written = rerun.refresh(_t(spark, folder, "scenario_runs"), ledger, out)
    return written.select("run_id", "item_id", "revenue", "abc_category", "xyz_cv", "xyz_category",
                          "final_category", "method_used", "forecast", "safety_stock", "total_need")
