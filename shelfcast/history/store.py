"""A run-history store on Parquet: saved settings, results and their upkeep.

Layout under the store root::

    runs/ results/ projects/ datasets/ saved_results/   versions of each row
    items/ analysis_table/ forecast_report/ summary/   results of saved runs, one folder per run_id
    migrated/<the same four tables>   results that were stored as JSON, all runs together
    commits/   the changes that are complete
    snapshots/<number>/   versions and commits since the history was last compacted

Nothing is ever rewritten.  A change appends new versions of just the rows it
touches (a deleted row gets a last version marked as such) and then its number to
``commits``.  Readers take the latest committed version of each row, so a change to
several tables shows at once or, if it was stopped halfway, not at all.

:meth:`HistoryStore.compact` copies the latest version of each row to a new snapshot.
From then on versions are read from there and added there, so reading costs what the
rows cost, not what all their changes did.

A run may have several results, each with a row in ``results`` and its items, best
seller first, in ``items``.  They are written before that row and the run's settings, which
show at once, so a reader that lists runs never finds one whose results are missing.
Results that were stored as JSON documents are brought in by :meth:`HistoryStore.migrate`.
They come by the hundred thousand and are small, so they share files, clustered by run;
readers see both kinds as one table.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import ntz
from shelfcast.history.queries import saved_items, saved_summaries
from shelfcast.operators.ordering import with_positions
from shelfcast.session import has_data

CHANGE, DELETED = "_change", "_deleted"
KEYS = {"runs": "run_id", "results": "results_id", "projects": "project_id", "datasets": "dataset_id",
        "saved_results": "results_id"}
# Columns of the result tables; all also have the run, the result and the change that wrote them.
ANALYSIS = {"item_id": "string", "abc_category": "string", "revenue": "double", "xyz_category": "string",
            "xyz_cv": "double", "final_category": "string"}
REPORT = {"item_id": "string", "category": "string", "forecast": "double", "safety_stock": "double",
          "total_need": "double"}
COUNTS = "map<string,bigint>"
RESULT_TABLES = {
    "items": {"position": "bigint"} | ANALYSIS | REPORT,
    "analysis_table": {"position": "bigint"} | ANALYSIS,
    "forecast_report": {"position": "bigint"} | REPORT,
    "summary": {"total_items": "bigint", "abc_counts": COUNTS, "xyz_counts": COUNTS, "final_categories": COUNTS},
}


def new_run_id() -> int:
    """A new positive 63-bit run id."""
    return uuid.uuid4().int >> 65


class HistoryStore:
    """Run history kept as Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths and reading --------------------------------------------------

    def _versions(self) -> str:
        """Folder of the latest complete snapshot; the root before there is one."""
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/snapshots/*/commits/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks) or []
        numbers = [int(mark.getPath().getParent().getParent().getName()) for mark in found]
        return f"{self.root}/snapshots/{max(numbers)}" if numbers else self.root

    def path(self, table: str) -> str:
        return f"{self.root if table in RESULT_TABLES else self._versions()}/{table}"

    def raw(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def _migrated(self, table: str) -> str:
        return f"{self.root}/migrated/{table}"

    def _exists(self, table: str) -> bool:
        return has_data(self.spark, self.path(table))

    def _committed(self, rows: DataFrame) -> DataFrame:
        """Only the rows of complete changes."""
        commits = self.raw("commits") if self._exists("commits") else self.spark.createDataFrame([], f"{CHANGE} bigint")
        return rows.join(commits, CHANGE, "left_semi")

    def _latest(self, table: str) -> DataFrame:
        """The latest committed version of each row, deleted ones included."""
        key = KEYS[table]
        rows = self._committed(self.raw(table))
        last = rows.groupBy(key).agg(F.max(CHANGE).alias("_last"))
        return rows.join(last, key).filter(F.col(CHANGE) == F.col("_last")).select(*rows.columns)

    def current(self, table: str) -> DataFrame:
        """Live rows of a metadata table, without store columns."""
        return self._latest(table).filter(~F.col(DELETED)).drop(CHANGE, DELETED)

    # -- writing ------------------------------------------------------------

    def _append(self, table: str, rows: DataFrame, change: int, deleted: bool = False) -> None:
        (rows.withColumns({CHANGE: F.lit(change).cast("bigint"), DELETED: F.lit(deleted)})
         .write.mode("append").parquet(self.path(table)))

    def _commit(self, change: int) -> None:
        self.spark.range(change, change + 1).select(F.col("id").alias(CHANGE)).write.mode("append").parquet(
            self.path("commits"))

    def land(self, table: str, rows: DataFrame) -> None:
        """Initial load of a metadata table (fails if it already exists)."""
        if self._exists(table) and not self._committed(self.raw(table)).isEmpty():
            raise ValueError(f"{table} is already in the history under {self.root}")
        self.append(table, rows)

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows with new keys."""
        change = time.time_ns()
        self._append(table, rows, change)
        self._commit(change)

    def update(self, table: str, keys: DataFrame, changes: dict[str, Column]) -> None:
        """Set ``changes`` on the live rows whose key is in ``keys``; unknown keys change nothing."""
        change = time.time_ns()
        self._append(table, self._rows(table, keys).withColumns(changes), change)
        self._commit(change)

    def _rows(self, table: str, keys: DataFrame) -> DataFrame:
        return self.current(table).join(keys.select(KEYS[table]), KEYS[table], "left_semi")

    def delete(self, keys: dict[str, DataFrame]) -> None:
        """Delete the live rows with these keys from all given tables at once."""
        change = time.time_ns()
        for table, gone in keys.items():
            self._append(table, self._rows(table, gone), change, deleted=True)
        self._commit(change)

    def compact(self) -> None:
        """Start a snapshot with one version of each row, from which the history is read on.

        Deleted rows keep their last version, so that :meth:`migrate` doesn't bring them back.
        The snapshot counts once its commits, written last, are complete; one that was
        stopped before changes nothing.  No change may be written meanwhile.  Readers that
        began before go on with the old versions, which are left in place.
        """
        if not self._exists("commits"):
            return
        snapshot = f"{self.root}/snapshots/{time.time_ns()}"
        for table in filter(self._exists, KEYS):
            self._latest(table).write.parquet(f"{snapshot}/{table}")
        self.raw("commits").coalesce(1).write.parquet(f"{snapshot}/commits")

    # -- runs and their results ------------------------------------------------

    def _write_results(self, items: DataFrame, summary: Callable[[DataFrame], DataFrame], change: int,
                       run_id: int | None = None) -> None:
        """Write the items, both tables made from them, and the summary.

        ``items`` are written in their given order.  With ``run_id`` they all belong to
        that run and go to its folder, else to the tables of migrated results.
        """
        for table, columns in RESULT_TABLES.items():
            if table == "items":
                rows = items
            elif table == "summary":
                rows = summary(written)
            else:
                rows = written.orderBy("run_id", "results_id", "position")
            rows = rows.select("run_id", "results_id", *columns).withColumn(CHANGE, F.lit(change).cast("bigint"))
            if run_id is None:
                rows.write.mode("append").parquet(self._migrated(table))
            else:
                rows.drop("run_id").write.mode("append").parquet(f"{self.path(table)}/run_id={run_id}")
            if table == "items":
                written = self.spark.read.parquet(self._migrated(table)) if run_id is None else self.raw(table).filter(
                    F.col("run_id") == run_id)
                written = written.filter(F.col(CHANGE) == change)

    def save_run(self, results: DataFrame, summary: DataFrame | Callable[[DataFrame], DataFrame], config_json: str,
                 user_id: int, project_id: int, dataset_id: int, scenario_id: int = 2,
                 run_id: int | None = None, now: dt.datetime | None = None) -> int:
        """Save one run: its results first, best seller first, the settings row last.

        ``results`` holds the per-item result (analysis and report columns).
        ``summary`` is a one-row DataFrame, or a function that builds it from the
        written per-item rows.
        """
        run_id = new_run_id() if run_id is None else int(run_id)
        change, now = time.time_ns(), now or dt.datetime.now()
        tags = {"run_id": F.lit(run_id).cast("bigint"), "results_id": F.lit(new_run_id()).cast("bigint")}
        revenue = "revenue_exact" if "revenue_exact" in results.columns else "revenue"
        items = with_positions(results, [F.desc(revenue), F.asc("item_id")])
        self._write_results(items.withColumns(tags | {"category": F.col("final_category")}),
                            lambda rows: (summary(rows) if callable(summary) else summary).withColumns(tags),
                            change, run_id)
        self._append("results", self.spark.range(1).select(
            *[c.alias(n) for n, c in tags.items()], ntz(now).alias("created_at")), change)
        row = self.spark.createDataFrame(
            [(run_id, int(user_id), int(project_id), int(dataset_id), int(scenario_id), config_json, now)],
            "run_id bigint, user_id bigint, project_id bigint, dataset_id bigint, scenario_id bigint, "
            "config_json string, updated_at timestamp_ntz")
        self._append("runs", row, change)
        self._commit(change)
        return run_id

    def _new(self, table: str, rows: DataFrame) -> DataFrame:
        """The rows whose keys the history has never held, deleted ones included."""
        if not self._exists(table):
            return rows
        known = self._committed(self.raw(table)).select(KEYS[table])
        return rows.join(known, KEYS[table], "left_anti")

    def migrate(self, runs: DataFrame, documents: DataFrame) -> None:
        """Bring runs and their results, stored as JSON documents, into this history.

        Settings and save times are kept, values stay as stored.  Documents of unknown
        runs are left out.  What was brought in before is skipped, so running this
        again, also after a stop, changes nothing and doubles nothing.
        """
        new_runs = self._new("runs", runs)
        documents = self._new("results", documents.join(runs, "run_id", "left_semi"))
        if new_runs.isEmpty() and documents.isEmpty():
            return
        change = time.time_ns()
        self._write_results(saved_items(documents, runs).repartitionByRange("run_id", "results_id", "position")
                            .sortWithinPartitions("run_id", "results_id", "position"),
                            lambda _: saved_summaries(documents), change)
        self._append("results", documents.select("results_id", "run_id", "created_at"), change)
        self._append("runs", new_runs, change)
        self._commit(change)

    def runs(self) -> DataFrame:
        return self.current("runs")

    def run_results(self, table: str, runs: DataFrame | None = None) -> DataFrame:
        """Saved results of the listed (by default: all live) runs, with ``run_id`` and ``results_id``.

        ``position`` is an item's place in its result, best seller first.
        """
        runs = self.runs() if runs is None else runs
        columns = ", ".join(f"{c} {t}" for c, t in (RESULT_TABLES[table] | {
            "results_id": "bigint", CHANGE: "bigint", "run_id": "bigint"}).items())
        paths = [p for p in (self.path(table), self._migrated(table)) if has_data(self.spark, p)] or [self.path(table)]
        rows = [self.spark.read.schema(columns).parquet(p) for p in paths]
        # A result that was being written when its job stopped has rows of a change that was never committed.
        return (self._committed(reduce(DataFrame.unionByName, rows))
                .join(self.current("results").select("results_id"), "results_id", "left_semi")
                .join(runs.select("run_id"), "run_id", "left_semi").drop(CHANGE))

    def replace_run(self, run_id: int, config_json: str, when: dt.datetime) -> None:
        """Replace a run's stored settings and update time; unknown ids change nothing."""
        keys = self.spark.createDataFrame([(int(run_id),)], "run_id bigint")
        self.update("runs", keys, {"config_json": F.lit(config_json),
                                   "updated_at": ntz(when)})

    # -- cascading deletes ------------------------------------------------------

    def _with_results(self, runs: DataFrame) -> dict[str, DataFrame]:
        """The given runs and, by cascade, their saved results."""
        return {"runs": runs} | {table: self.current(table).join(runs, "run_id", "left_semi")
                                 for table in ("results", "saved_results") if self._exists(table)}

    def delete_project(self, project_id: int) -> None:
        """Delete a project, its runs and, by cascade, their results."""
        runs = self.runs().filter(F.col("project_id") == project_id).select("run_id")
        project = self.current("projects").filter(F.col("project_id") == project_id)
        self.delete(self._with_results(runs) | {"projects": project})

    def dataset_in_use(self, dataset_ids: DataFrame, kept_runs: DataFrame | None = None) -> bool:
        runs = self.runs() if kept_runs is None else kept_runs
        return runs.join(dataset_ids, "dataset_id", "left_semi").limit(1).count() > 0

    def delete_dataset(self, dataset_id: int) -> None:
        """Delete a dataset's manifest row; refused while a saved run uses it.

        The check runs before anything is touched, and the user's landed
        files are never removed here.
        """
        keys = self.spark.createDataFrame([(int(dataset_id),)], "dataset_id bigint")
        if self.dataset_in_use(keys):
            raise ValueError(f"dataset {dataset_id} is used by a saved run and cannot be deleted")
        self.delete({"datasets": keys})

    def delete_owner(self, user_id: int) -> bool:
        """Delete everything a user owns; return False (changing nothing) when refused.

        Cascades to the user's projects and datasets, to every run of the
        user or of the user's projects, and to those runs' results.  Runs do
        not cascade to datasets: if a run that would be kept uses one of the
        user's datasets, nothing is deleted.
        """
        projects = self.current("projects").filter(F.col("user_id") == user_id).select("project_id")
        datasets = self.current("datasets").filter(F.col("user_id") == user_id).select("dataset_id")
        runs = self.runs()
        doomed = runs.filter(F.col("user_id") == user_id).select("run_id").unionByName(
            runs.join(projects, "project_id", "left_semi").select("run_id")).distinct()
        kept = runs.join(doomed, "run_id", "left_anti")
        if self.dataset_in_use(datasets, kept):
            return False
        self.delete(self._with_results(doomed) | {"projects": projects, "datasets": datasets})
        return True
