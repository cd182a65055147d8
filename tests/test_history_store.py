"""Saving, replacing and pruning runs in the history store (rows made up here)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast import jobs
from shelfcast.config import ScenarioConfig
from shelfcast.history import jobs as history_jobs
from shelfcast.history import queries
from shelfcast.history.store import ANALYSIS, REPORT, RESULT_TABLES, HistoryStore
from shelfcast.operators import cleaning
from shelfcast.plans import scenario
from tests.test_scenario_fixtures import GOLDEN, _sales


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("history"))
    store = HistoryStore(spark, root)
    config = ScenarioConfig.default()
    tx = cleaning.clean(cleaning.map_columns(_sales(spark, GOLDEN), config.mapping), config.fill_voids)
    frames, result = scenario.run_scenario(tx, config, partitions=2)
    summary = scenario.summary(frames)
    store.land("projects", spark.createDataFrame(
        [(1, 7, "p1", None, dt.datetime(2024, 1, 1)), (2, 7, "p2", None, dt.datetime(2024, 1, 1))],
        "project_id long, user_id long, title string, description string, created_at timestamp_ntz"))
    store.land("datasets", spark.createDataFrame([(5, 7, "storage/x", "x.csv")],
                                                 "dataset_id long, user_id long, file_path string, file_name string"))
    for run_id, project in ((1, 1), (2, 1), (3, 2)):
        store.save_run(result, summary, config.to_json(), 7, project, 5, run_id=run_id)
    return store


def test_saved_runs_and_reports(store):
    runs = store.runs()
    assert runs.count() == 3
    p1 = runs.filter(F.col("project_id") == 1)
    assert p1.count() == 2
    assert store.run_results("forecast_report", p1).count() == 14
    assert store.run_results("summary").count() == 3
    saved = store.runs().filter("run_id = 1").first()["config_json"]
    assert ScenarioConfig.from_json(saved).abc_threshold == 80


def test_replace_then_prune_and_dataset_refusal(spark, store):
    before = {r["run_id"]: r for r in store.runs().collect()}
    store.replace_run(1, '{"x": 1}', dt.datetime(2025, 1, 1))
    after = {r["run_id"]: r for r in store.runs().collect()}
    assert after[1]["config_json"] == '{"x": 1}' and after[1]["updated_at"] == dt.datetime(2025, 1, 1)
    assert after[2] == before[2] and after[3] == before[3]
    store.replace_run(999, '{"y": 2}', dt.datetime(2025, 1, 1))
    assert store.runs().count() == 3
    with pytest.raises(ValueError):
        store.delete_dataset(5)
    store.delete_project(1)
    assert store.run_results("forecast_report").count() == 7
    assert [r["run_id"] for r in store.runs().collect()] == [3]
    assert store.current("projects").count() == 1
    with pytest.raises(ValueError):
        store.delete_dataset(5)


def test_summary_from_results_equals_full_summary(spark):
    config = ScenarioConfig.default()
    rows = GOLDEN + [("U1", None, 1, 5)]  # made-up item with an undated line only
    tx = cleaning.clean(cleaning.map_columns(_sales(spark, rows), config.mapping), config.fill_voids)
    frames, result = scenario.run_scenario(tx, config, partitions=2)
    full = scenario.summary(frames).first().asDict()
    quick = scenario.summary_from_results(frames.abc, result).first().asDict()
    assert quick == full
    assert full["abc_counts"]["C"] == 4 and full["total_items"] == 7


def test_a_change_is_seen_whole_or_not_at_all(spark, tmp_path, monkeypatch):
    """Made-up rows; the deletion stops before it is committed, then runs again."""
    store = HistoryStore(spark, str(tmp_path))
    store.land("projects", spark.createDataFrame([(1, 7), (2, 8)], "project_id long, user_id long"))
    store.land("runs", spark.createDataFrame([(10, 1), (11, 1), (20, 2)], "run_id long, project_id long"))
    store.land("saved_results", spark.createDataFrame([(100, 10), (200, 20)], "results_id long, run_id long"))

    def live():
        return [sorted(r[0] for r in store.current(t).collect()) for t in ("projects", "runs", "saved_results")]

    with monkeypatch.context() as m:
        m.setattr(store, "_commit", lambda change: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            store.delete_project(1)
    assert live() == [[1, 2], [10, 11, 20], [100, 200]]
    store.delete_project(1)
    assert live() == [[2], [20], [200]]
    files = set(tmp_path.rglob("*.parquet"))
    store.update("runs", spark.createDataFrame([(20,)], "run_id long"), {"project_id": F.lit(5).cast("bigint")})
    assert files < set(tmp_path.rglob("*.parquet"))
    assert [tuple(r) for r in store.runs().collect()] == [(20, 5)]


def _documents(spark):
    """Made-up runs and results stored as JSON: repeated saves, short and missing lists, odd names."""
    config = ('{"mapping": {"id": "Артикул", "date": "d", "volume": "v", "revenue": "Сумма, руб"}, '
              '"ss_params": {"lead_time": 1}}')
    runs = spark.createDataFrame(
        [(r, 7, 1, 5, 2, config, dt.datetime(2024, 1, r)) for r in (1, 2, 3)],
        "run_id long, user_id long, project_id long, dataset_id long, scenario_id long, config_json string, "
        "updated_at timestamp_ntz")
    analysis = ('"analysis_table": [{"Артикул": "a", "Сумма, руб": 5.5, "abc_category": "A", "xyz_category": "X", '
                '"xyz_cv": 0.1, "final_category": "AX"}, {"Артикул": "b", "abc_category": "C"}]')
    report = '"forecast_report": [{"item_id": "a", "category": "%s", "forecast": 1.5, "safety_stock": 0, "total_need": 1.5}]'
    results = spark.createDataFrame(
        [(10, 1, "{%s, %s}" % (analysis, report % "AX"), dt.datetime(2024, 2, 1)),
         (11, 1, "{%s}" % (report % "BX"), dt.datetime(2024, 2, 2)),
         (12, 2, '{"summary": {"total_items": 4, "abc_counts": {"A": 4}}}', dt.datetime(2024, 2, 3)),
         (13, 99, "{%s}" % analysis, dt.datetime(2024, 2, 4))],
        "results_id long, run_id long, result_json string, created_at timestamp_ntz")
    return runs, results


def _items(store):
    return sorted(tuple(r) for r in store.run_results("items").select(
        "results_id", "position", "item_id", "revenue", "abc_category", "category", "total_need").collect())


MIGRATED = [(10, 1, "a", 5.5, "A", "AX", 1.5), (10, 2, "b", None, "C", None, None), (11, 1, "a", None, None, "BX", 1.5)]


def test_migrating_is_whole_and_changes_nothing_the_second_time(spark, tmp_path, monkeypatch):
    runs, results = _documents(spark)
    store = HistoryStore(spark, str(tmp_path))
    with monkeypatch.context() as m:
        m.setattr(store, "_commit", lambda change: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            store.migrate(runs, results)
    store.migrate(runs, results)
    assert _items(store) == MIGRATED
    assert [tuple(r) for r in store.run_results("summary").filter("total_items > 0").select(
        "run_id", "total_items", "abc_counts").collect()] == [(2, 4, {"A": 4})]
    files = set(tmp_path.rglob("*.parquet"))
    store.migrate(runs, results)
    assert files == set(tmp_path.rglob("*.parquet"))
    assert {r["run_id"]: r["updated_at"].day for r in store.runs().collect()} == {1: 1, 2: 2, 3: 3}
    store.delete({"runs": runs.filter("run_id = 1"), "results": results.filter("run_id = 1")})
    store.migrate(runs, results)
    assert _items(store) == []


def test_history_queries_read_migrated_and_new_runs(spark, tmp_path):
    runs, results = _documents(spark)
    store = HistoryStore(spark, str(tmp_path))
    store.migrate(runs, results)
    config = ScenarioConfig.default()
    tx = cleaning.clean(cleaning.map_columns(_sales(spark, GOLDEN), config.mapping), config.fill_voids)
    frames, result = scenario.run_scenario(tx, config, partitions=2)
    store.save_run(result, scenario.summary(frames), config.to_json(), 7, 1, 5, run_id=50)
    saved, items = store.current("results"), store.run_results("items")
    assert {r["run_id"]: r["results"] for r in queries.run_history(store.runs(), saved).collect()} == {
        1: 2, 2: 1, 3: 0, 50: 1}
    assert [r["run_id"] for r in queries.incomplete_saves(store.runs(), saved).collect()] == [3]
    assert {tuple(r) for r in queries.saved_result_diff(saved, items).collect()} == {(1, "a", "AX", "BX")}
    classes = {r["item_id"] for r in queries.item_class_history(saved, store.runs(), items).collect()}
    assert {"a", "b"} < classes and len(classes) == 2 + 7


def test_saved_results_are_in_revenue_order(spark, tmp_path):
    """Made-up sales of 300 items in four partitions: the files in order list the best seller first."""
    store = HistoryStore(spark, str(tmp_path))
    config = ScenarioConfig.default()
    rows = [(f"i{n:03}", dt.datetime(2024, 1, 5), 1.0, float(n % 150)) for n in range(300)]
    tx = spark.createDataFrame(rows, "item_id string, ts timestamp_ntz, volume double, revenue double")
    frames, result = scenario.run_scenario(tx, config)
    store.save_run(result, lambda items: scenario.summary_from_results(frames.abc, items), config.to_json(), 7, 1, 5)
    want = [(n, item) for n, (_, item) in enumerate(sorted((-revenue, item) for item, _, _, revenue in rows), 1)]
    for table in ("items", "analysis_table", "forecast_report"):
        files = sorted((tmp_path / table).rglob("*.parquet"))
        read = [(r["position"], r["item_id"]) for f in files for r in spark.read.parquet(str(f)).collect()]
        assert read == want


def test_saved_scenario_equals_the_analysis(spark, sf0001):
    """The jobs that save a run return what the analysis jobs return."""
    classes = {r["item_id"]: r for r in jobs.analysis_table(spark, sf0001).collect()}
    report = {tuple(r) for r in jobs.forecast_report(spark, sf0001).collect()}
    saved = history_jobs.inventory_scenario(spark, sf0001).collect()
    columns = ("revenue", "abc_category", "xyz_cv", "xyz_category", "final_category")
    assert {r["item_id"]: [r[c] for c in columns] for r in saved} == {
        i: [r[c] for c in columns] for i, r in classes.items()}
    assert {(r["item_id"], r["final_category"], *r[6:]) for r in saved} == report
    stored = history_jobs.save_run(spark, sf0001).collect()
    assert {tuple(r)[1:] for r in stored} == report and len({r["run_id"] for r in stored}) == 1


def test_compacted_history_reads_one_version_of_each_row(spark, tmp_path, monkeypatch):
    """Made-up rows, changed several times."""
    store = HistoryStore(spark, str(tmp_path))
    store.compact()  # nothing yet
    store.land("projects", spark.createDataFrame([(i, "first") for i in range(4)], "project_id long, title string"))
    keys = spark.createDataFrame([(0,), (1,)], "project_id long")
    for title in ("second", "third"):
        store.update("projects", keys, {"title": F.lit(title)})
    store.delete({"projects": keys.filter("project_id = 1")})

    def live():
        return sorted(tuple(r) for r in store.current("projects").collect())

    expected = [(0, "third"), (2, "first"), (3, "first")]
    assert live() == expected and store.raw("projects").count() == 9
    with monkeypatch.context() as m:  # stopped before its commits are written: nothing changes
        m.setattr(store, "raw", lambda table: 1 / 0 if table == "commits" else HistoryStore.raw(store, table))
        m.setattr(store, "_committed", lambda rows: rows)
        with pytest.raises(ZeroDivisionError):
            store.compact()
    assert live() == expected and store.raw("projects").count() == 9

    store.compact()
    assert live() == expected and store.raw("projects").count() == 4
    again = spark.createDataFrame([(1, "first"), (9, "new")], "project_id long, title string")
    assert [r["project_id"] for r in store._new("projects", again).collect()] == [9]
    store.update("projects", keys, {"title": F.lit("fourth")})
    store.append("projects", again.filter("project_id = 9"))
    assert live() == [(0, "fourth"), (2, "first"), (3, "first"), (9, "new")]
    store.compact()
    assert live() == [(0, "fourth"), (2, "first"), (3, "first"), (9, "new")] and store.raw("projects").count() == 5


def test_saved_results_outlast_compaction(spark, tmp_path):
    """Made-up results of two runs, one saved before and one after."""
    store = HistoryStore(spark, str(tmp_path))
    items = spark.createDataFrame([("a", 2.0), ("b", 5.0)], "item_id string, revenue double")
    for column, kind in (ANALYSIS | REPORT).items():
        if column not in (*items.columns, "category"):
            items = items.withColumn(column, F.lit(None).cast(kind))
    summary = spark.range(1).select(*[F.lit(None).cast(kind).alias(c) for c, kind in RESULT_TABLES["summary"].items()])
    for run_id in (1, 2):
        store.save_run(items, summary, "{}", 7, 1, 5, run_id=run_id)
        store.compact()
    found = store.run_results("items").orderBy("run_id", "position").collect()
    assert [(r["run_id"], r["item_id"]) for r in found] == [(1, "b"), (1, "a"), (2, "b"), (2, "a")]


def test_migrated_runs_share_files(spark, tmp_path):
    """Forty made-up runs: a folder for each would take longer to create than its rows to write."""
    runs, results = _documents(spark)
    numbers = spark.range(10, 50)
    runs = runs.filter("run_id = 1").drop("run_id").crossJoin(numbers.selectExpr("id AS run_id")).select(*runs.columns)
    results = results.filter("run_id = 1").drop("run_id", "results_id").limit(1).crossJoin(
        numbers.selectExpr("id AS run_id", "id AS results_id")).select(*results.columns)
    store = HistoryStore(spark, str(tmp_path))
    store.migrate(runs, results)
    items = store.run_results("items")
    assert items.select("run_id").distinct().count() == 40 and len(items.inputFiles()) <= 8
