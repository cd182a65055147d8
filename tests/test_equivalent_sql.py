"""Each job against the plain SQL that states its result, on the small tables.

The ``odd`` tables carry nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_folder

from shelfcast import jobs
from shelfcast.history import equivalent_sql as history_sql
from shelfcast.history import jobs as history
from shelfcast.operators import equivalent_sql as ledger_sql
from tests.compare import assert_same, duck

CASES = [
    (jobs.sort_by_date, ledger_sql.SORT_BY_DATE_SQL, ["position"]),
    (jobs.data_quality_profile, ledger_sql.DATA_QUALITY_PROFILE_SQL, ["check_name"]),
    (jobs.item_revenue, ledger_sql.ITEM_REVENUE_SQL, ["item_id"]),
    (jobs.total_revenue, ledger_sql.TOTAL_REVENUE_SQL, ["items"]),
    (jobs.cumulative_share, ledger_sql.CUMULATIVE_SHARE_SQL, ["item_id"]),
    (jobs.abc_analysis, ledger_sql.ABC_ANALYSIS_SQL, ["item_id"]),
    (jobs.abc_threshold_sweep, ledger_sql.ABC_THRESHOLD_SWEEP_SQL, ["threshold"]),
    (jobs.monthly_demand, ledger_sql.MONTHLY_DEMAND_SQL, ["item_id", "month"]),
    (jobs.fill_month_gaps, ledger_sql.FILL_MONTH_GAPS_SQL, ["item_id", "month"]),
    (jobs.demand_stats, ledger_sql.DEMAND_STATS_SQL, ["item_id"]),
    (jobs.xyz_analysis, ledger_sql.XYZ_ANALYSIS_SQL, ["item_id"]),
    (jobs.analysis_table, ledger_sql.ANALYSIS_TABLE_SQL, ["item_id"]),
    (jobs.period_analysis_table, ledger_sql.PERIOD_ANALYSIS_TABLE_SQL, ["item_id"]),
    (jobs.class_migration, ledger_sql.CLASS_MIGRATION_SQL, ["from_category", "to_category"]),
    (jobs.assign_method, ledger_sql.ASSIGN_METHOD_SQL, ["item_id"]),
    (jobs.forecast_naive, ledger_sql.FORECAST_NAIVE_SQL, ["item_id"]),
    (jobs.forecast_sma, ledger_sql.FORECAST_SMA_SQL, ["item_id"]),
    (jobs.forecast_dispatch, ledger_sql.FORECAST_DISPATCH_SQL, ["item_id"]),
    (jobs.total_need, ledger_sql.TOTAL_NEED_SQL, ["item_id"]),
    (jobs.service_level_sweep, ledger_sql.SERVICE_LEVEL_SWEEP_SQL, ["service_level", "lead_time"]),
    (jobs.class_counts, ledger_sql.CLASS_COUNTS_SQL, ["dimension", "category"]),
    (jobs.matrix_pivot, ledger_sql.MATRIX_PIVOT_SQL, ["abc_category"]),
    (jobs.abc_distribution, ledger_sql.ABC_DISTRIBUTION_SQL, ["abc_category"]),
    (jobs.sort_by_revenue, ledger_sql.SORT_BY_REVENUE_SQL, ["item_id"]),
    (jobs.top_recommendation, ledger_sql.TOP_RECOMMENDATION_SQL, ["item_id"]),
    (jobs.scenario_per_dataset, ledger_sql.SCENARIO_PER_DATASET_SQL, ["dataset_id", "item_id"]),
    (jobs.dataset_matrix_counts, ledger_sql.DATASET_MATRIX_COUNTS_SQL, ["dataset_id", "abc_category"]),
    (jobs.method_backtest, ledger_sql.METHOD_BACKTEST_SQL, ["item_id"]),
    (jobs.monthly_demand_upsert, ledger_sql.MONTHLY_DEMAND_SQL, ["item_id", "month"]),
    (jobs.reconcile_stock_counts, ledger_sql.RECONCILE_STOCK_COUNTS_SQL, ["dataset_id", "item_id", "as_of"]),
    (history.migrate_saved_results, history_sql.MIGRATE_SAVED_RESULTS_SQL, ["results_id", "position"]),
    (history.run_history, history_sql.RUN_HISTORY_SQL, ["run_id"]),
    (history.load_saved_reports, history_sql.LOAD_SAVED_REPORTS_SQL, ["results_id", "position"]),
    (history.load_saved_analysis, history_sql.LOAD_SAVED_ANALYSIS_SQL, ["results_id", "position"]),
    (history.saved_summary_counts, history_sql.SAVED_SUMMARY_COUNTS_SQL, ["results_id", "dimension", "category"]),
    (history.latest_result_per_run, history_sql.LATEST_RESULT_PER_RUN_SQL, ["run_id"]),
    (history.incomplete_saves, history_sql.INCOMPLETE_SAVES_SQL, ["run_id"]),
    (history.project_history_summary, history_sql.PROJECT_HISTORY_SUMMARY_SQL, ["project_id"]),
    (history.saved_result_diff, history_sql.SAVED_RESULT_DIFF_SQL, ["run_id", "item_id"]),
    (history.owner_datasets, history_sql.OWNER_DATASETS_SQL, ["dataset_id"]),
    (history.dataset_delete_check, history_sql.DATASET_DELETE_CHECK_SQL, ["dataset_id"]),
    (history.replace_run, history_sql.REPLACE_RUN_SQL, ["run_id"]),
    (history.prune_project_history, history_sql.PRUNE_PROJECT_HISTORY_SQL, ["results_id"]),
    (history.prune_owner_history, history_sql.PRUNE_OWNER_HISTORY_SQL, ["run_id"]),
    (history.item_class_history, history_sql.ITEM_CLASS_HISTORY_SQL, ["dataset_id", "item_id"]),
]


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_root, folder_name, job, sql, keys):
    folder = data_folder(data_root, folder_name)
    assert_same(job(spark, folder), duck(folder, sql), keys)


@pytest.mark.parametrize("job,sql", [
    (jobs.fill_zeros, ledger_sql.FILL_ZEROS_SQL),
    (jobs.skip_missing, ledger_sql.SKIP_MISSING_SQL),
    (history.load_user_dataset, history_sql.LOAD_USER_DATASET_SQL),
], ids=["fill_zeros", "skip_missing", "load_user_dataset"])
def test_row_multisets_equal_sql(spark, data_root, job, sql):
    folder = data_folder(data_root, "odd")
    got = sorted(tuple("None" if v is None else str(v) for v in r) for r in job(spark, folder).collect())
    want = duck(folder, sql)
    want_rows = sorted(tuple("None" if (v is None or v != v) else str(v.to_pydatetime() if hasattr(v, "to_pydatetime") else v)
                             for v in r) for r in want.itertuples(index=False))
    assert len(got) == len(want_rows)
    assert got == want_rows


@pytest.mark.parametrize("job,sql,keys", [
    (jobs.period_analysis_table, ledger_sql.PERIOD_ANALYSIS_TABLE_SQL, ["item_id"]),
    (jobs.monthly_demand_upsert, ledger_sql.MONTHLY_DEMAND_SQL, ["item_id", "month"]),
    (history.replace_run, history_sql.REPLACE_RUN_SQL, ["run_id"]),
], ids=["period_analysis_table", "monthly_demand_upsert", "replace_run"])
def test_results_do_not_depend_on_session_time_zone(spark, data_root, job, sql, keys):
    folder = data_folder(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(job(spark, folder), duck(folder, sql), keys)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_date_export_files_are_in_position_order(spark, data_root):
    import glob

    import pyarrow.parquet as pq

    folder = data_folder(data_root, "sf0.001")
    written = jobs.sort_by_date(spark, folder)
    path = written.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    positions = []
    for part in sorted(glob.glob(path + "/part-*.parquet")):
        positions.extend(pq.read_table(part, columns=["position"]).column("position").to_pylist())
    assert positions == list(range(1, len(positions) + 1))
    assert len(positions) == written.count()
