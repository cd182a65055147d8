"""Read-side queries over saved runs, saved results and the dataset manifest.

Saved settings are JSON objects (see :mod:`shelfcast.config`); saved results
are JSON objects ``{analysis_table: [...], forecast_report: [...],
summary: {...}}``.  Analysis records are keyed by the run's own id and
revenue column names, so reading them needs the run's mapping.  All of
this is parsed with ``from_json`` in the JVM and flattened with
``posexplode``; every query is a scan, a join or an aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, MapType, StringType, StructField,
                               StructType)

from shelfcast.config import KNOWN_METHODS

CONFIG_TYPE = StructType([
    StructField("mapping", StructType([StructField(k, StringType()) for k in ("id", "date", "volume", "revenue")])),
    StructField("methods", StructType([StructField(k, StringType()) for k in ("A", "B", "C")])),
    StructField("ss_params", StructType([StructField("z_score", DoubleType()),
                                         StructField("lead_time", DoubleType())])),
    StructField("abc_threshold", DoubleType()),
    StructField("cleaning", StructType([StructField("fill_voids", StringType())])),
])

# The same object with every section kept as a map, to tell absent keys from nulls.
CONFIG_KEYS_TYPE = MapType(StringType(), StringType())

REPORT_TYPE = StructType([StructField("forecast_report", ArrayType(StructType([
    StructField("item_id", StringType()),
    StructField("category", StringType()),
    StructField("forecast", DoubleType()),
    StructField("safety_stock", DoubleType()),
    StructField("total_need", DoubleType()),
])))])

ANALYSIS_TYPE = StructType([StructField("analysis_table", ArrayType(MapType(StringType(), StringType())))])

SUMMARY_TYPE = StructType([StructField("summary", StructType([
    StructField("total_items", LongType()),
    StructField("abc_counts", MapType(StringType(), LongType())),
    StructField("xyz_counts", MapType(StringType(), LongType())),
    StructField("final_categories", MapType(StringType(), LongType())),
]))])


def _result_counts(results: DataFrame) -> DataFrame:
    return results.groupBy("run_id").agg(F.count(F.lit(1)).alias("results"))


def run_history(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Saved runs with their settings parsed into columns, values as stored."""
    cfg = F.from_json("config_json", CONFIG_TYPE)
    parsed = runs.select(
        "run_id", "user_id", "project_id", "dataset_id",
        cfg["mapping"]["id"].alias("id_col"), cfg["mapping"]["date"].alias("date_col"),
        cfg["mapping"]["volume"].alias("volume_col"), cfg["mapping"]["revenue"].alias("revenue_col"),
        cfg["methods"]["A"].alias("method_a"), cfg["methods"]["B"].alias("method_b"),
        cfg["methods"]["C"].alias("method_c"),
        cfg["ss_params"]["z_score"].alias("z_score"), cfg["ss_params"]["lead_time"].alias("lead_time"),
        cfg["abc_threshold"].alias("abc_threshold"), cfg["cleaning"]["fill_voids"].alias("cleaning"),
        "updated_at",
    )
    return (parsed.join(_result_counts(results), "run_id", "left")
            .withColumn("results", F.coalesce("results", F.lit(0)).cast("bigint")))


def load_saved_reports(results: DataFrame) -> DataFrame:
    """One row per stored forecast-report element, with its 1-based position."""
    report = F.from_json("result_json", REPORT_TYPE)["forecast_report"]
    return (results.select("results_id", "run_id", F.posexplode(report).alias("_pos", "_r"))
            .select("results_id", "run_id", (F.col("_pos") + 1).cast("int").alias("position"),
                    "_r.item_id", "_r.category", "_r.forecast", "_r.safety_stock", "_r.total_need"))


def load_saved_analysis(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Stored analysis-table elements, keyed by each run's own column names."""
    mapping = F.from_json("config_json", CONFIG_TYPE)["mapping"]
    names = runs.select("run_id", mapping["id"].alias("_id_key"), mapping["revenue"].alias("_rev_key"))
    table = F.from_json("result_json", ANALYSIS_TYPE)["analysis_table"]
    elements = results.select("results_id", "run_id", F.posexplode(table).alias("_pos", "_e"))
    joined = elements.join(names, "run_id", "inner")
    e = F.col("_e")
    return joined.select(
        "results_id", "run_id", (F.col("_pos") + 1).cast("int").alias("position"),
        F.try_element_at(e, F.col("_id_key")).alias("item_id"),
        F.try_element_at(e, F.col("_rev_key")).cast("double").alias("revenue"),
        e["abc_category"].alias("abc_category"), e["xyz_category"].alias("xyz_category"),
        e["xyz_cv"].cast("double").alias("xyz_cv"), e["final_category"].alias("final_category"),
    )


def saved_items(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Both stored tables side by side: one row per result and 1-based position in its lists.

    The tables list the items in the same order.  Where one is shorter or absent its
    columns are null.  ``item_id`` is the report's, else the analysis table's.
    """
    mapping = F.from_json("config_json", CONFIG_TYPE)["mapping"]
    names = runs.select("run_id", mapping["id"].alias("_id_key"), mapping["revenue"].alias("_rev_key"))
    kind = StructType([*ANALYSIS_TYPE.fields, *REPORT_TYPE.fields])
    lists = [F.coalesce(F.col(f"_r.{c}"), F.array()).alias(c) for c in kind.names]
    rows = (results.select("results_id", "run_id", F.from_json("result_json", kind).alias("_r"))
            .select("results_id", "run_id", F.posexplode(F.arrays_zip(*lists)).alias("_pos", "_e"))
            .join(names, "run_id"))
    a, r = F.col("_e.analysis_table"), F.col("_e.forecast_report")
    return rows.select(
        "results_id", "run_id", (F.col("_pos") + 1).cast("bigint").alias("position"),
        F.coalesce(r["item_id"], F.try_element_at(a, F.col("_id_key"))).alias("item_id"),
        F.try_element_at(a, F.col("_rev_key")).cast("double").alias("revenue"),
        a["abc_category"].alias("abc_category"), a["xyz_category"].alias("xyz_category"),
        a["xyz_cv"].cast("double").alias("xyz_cv"), a["final_category"].alias("final_category"),
        r["category"].alias("category"), r["forecast"].alias("forecast"), r["safety_stock"].alias("safety_stock"),
        r["total_need"].alias("total_need"))


def saved_summaries(results: DataFrame) -> DataFrame:
    """The stored summary of every result."""
    summary = F.from_json("result_json", SUMMARY_TYPE)["summary"]
    return results.select("results_id", "run_id", summary.alias("_s")).select("results_id", "run_id", "_s.*")


def saved_summary_counts(results: DataFrame) -> DataFrame:
    """Class counts of every saved result from its stored summary, plus a total row."""
    summary = F.col("_s")

    def counts(name: str, field: str):
        return F.transform(F.map_entries(summary[field]), lambda e: F.struct(
            F.lit(name).alias("dimension"), e["key"].alias("category"), e["value"].alias("items")))

    total = F.when(summary["total_items"].isNotNull(), F.array(F.struct(
        F.lit("total").alias("dimension"), F.lit("all").alias("category"), summary["total_items"].alias("items"))))
    parts = F.array(counts("abc", "abc_counts"), counts("xyz", "xyz_counts"), counts("final", "final_categories"), total)
    return (results.select("results_id", "run_id", F.from_json("result_json", SUMMARY_TYPE)["summary"].alias("_s"))
            .select("results_id", "run_id", F.explode(F.flatten(F.filter(parts, lambda p: p.isNotNull()))).alias("_c"))
            .select("results_id", "run_id", "_c.*"))


def latest_result_per_run(results: DataFrame) -> DataFrame:
    """The current result of each run: latest ``created_at``, ties to the largest id."""
    latest = F.max(F.struct("created_at", "results_id"))
    return (results.groupBy("run_id")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("saved_count"))
            .select("run_id", F.col("_l.results_id").alias("results_id"),
                    F.col("_l.created_at").alias("created_at"), "saved_count"))


def incomplete_saves(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Runs whose settings were saved but whose results were not."""
    return (runs.join(results.select("run_id"), "run_id", "left_anti")
            .select("run_id", "user_id", "project_id", "dataset_id", "updated_at"))


def project_history_summary(projects: DataFrame, runs: DataFrame, results: DataFrame) -> DataFrame:
    """Per project: runs, saved results, distinct datasets and the last update."""
    per_run = runs.select("run_id", "project_id", "dataset_id", "updated_at").join(
        _result_counts(results), "run_id", "left")
    per_project = per_run.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("results"), F.lit(0)).alias("results"),
        F.count_distinct("dataset_id").alias("datasets"),
        F.max("updated_at").alias("last_update"),
    )
    out = projects.select("project_id", "user_id", "title").join(per_project, "project_id", "left")
    return out.select("project_id", "user_id", "title",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("runs", "results", "datasets")],
                      "last_update")


def saved_result_diff(results: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Items whose category changed between a run's first and latest saved report.

    ``items`` are the saved results' items, if they don't lie in ``results`` as JSON.
    """
    key = F.struct("created_at", "results_id")
    ends = (results.groupBy("run_id")
            .agg(F.min(key).alias("_first"), F.max(key).alias("_last"), F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= 2))
    # Only the two reports of each such run are parsed.
    sides = ends.select(F.explode(F.array(
        F.struct(F.col("_first.results_id").alias("results_id"), F.lit(True).alias("_old")),
        F.struct(F.col("_last.results_id").alias("results_id"), F.lit(False).alias("_old")))).alias("_e")).select("_e.*")
    reports = items if items is not None else load_saved_reports(
        results.join(sides.select("results_id"), "results_id", "left_semi"))
    listed = reports.join(sides, "results_id").groupBy("run_id", "item_id").agg(
        F.max(F.when(F.col("_old"), F.col("category"))).alias("old_category"),
        F.max(F.when(~F.col("_old"), F.col("category"))).alias("new_category"))
    return listed.filter(~F.col("old_category").eqNullSafe(F.col("new_category")))


def config_validation(runs: DataFrame) -> DataFrame:
    """Checks of every saved config before it is re-run."""
    top = F.from_json("config_json", CONFIG_KEYS_TYPE)
    mapping = F.from_json(F.try_element_at(top, F.lit("mapping")), CONFIG_KEYS_TYPE)
    ss = F.from_json(F.try_element_at(top, F.lit("ss_params")), CONFIG_KEYS_TYPE)
    methods = F.from_json(F.try_element_at(top, F.lit("methods")), CONFIG_KEYS_TYPE)
    cleaning = F.from_json(F.try_element_at(top, F.lit("cleaning")), CONFIG_KEYS_TYPE)

    def has(m, k: str):
        return F.coalesce(F.map_contains_key(m, F.lit(k)), F.lit(False))

    valid = has(mapping, "id") & has(mapping, "date") & has(mapping, "volume") & \
        has(mapping, "revenue") & has(ss, "lead_time")
    unknown = F.filter(
        F.array(*[F.when(has(methods, c) & ~F.coalesce(
            F.try_element_at(methods, F.lit(c)).isin(*KNOWN_METHODS), F.lit(False)), F.lit(c))
            for c in ("A", "B", "C")]),
        lambda x: x.isNotNull())
    mean_mode = F.coalesce(F.try_element_at(cleaning, F.lit("fill_voids")) == "mean", F.lit(False))
    return runs.select("run_id", valid.alias("valid"), (~has(ss, "z_score")).alias("z_default"),
                       unknown.alias("unknown_methods"), mean_mode.alias("mean_mode"))


def owner_datasets(datasets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each dataset with its landed line count and distinct non-null item codes."""
    per = ledger.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("lines"),
                                           F.count_distinct("sku").alias("items"))
    out = datasets.select("dataset_id", "user_id", "file_name", "file_path").join(per, "dataset_id", "left")
    return out.select("dataset_id", "user_id", "file_name", "file_path",
                      F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                      F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))


def dataset_delete_check(datasets: DataFrame, runs: DataFrame) -> DataFrame:
    """Which datasets may be deleted: only those no saved run uses."""
    uses = runs.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("using_runs"))
    out = datasets.select("dataset_id").join(uses, "dataset_id", "left")
    n = F.coalesce("using_runs", F.lit(0)).cast("bigint")
    return out.select("dataset_id", n.alias("using_runs"), (n == 0).alias("deletable"))


def item_class_history(results: DataFrame, runs: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Per dataset and item: how its saved final category evolved.

    Saved analysis tables of every run on a dataset are read in save order
    (``created_at``, then ``results_id``).  ``results`` counts the saved
    results listing the item, ``first_category`` and ``latest_category``
    are its category in the earliest and latest of them, and ``changes``
    counts consecutive results whose category differs.  ``items`` are the saved
    results' items, if they don't lie in ``results`` as JSON.
    """
    saved = (load_saved_analysis(results, runs) if items is None else items).select(
        "results_id", "run_id", "item_id", "final_category")
    when = results.select("results_id", "created_at")
    on_dataset = runs.select("run_id", "dataset_id")
    rows = (saved.filter(F.col("item_id").isNotNull())
            .join(when, "results_id", "inner").join(on_dataset, "run_id", "inner"))
    order = Window.partitionBy("dataset_id", "item_id").orderBy("created_at", "results_id")
    flagged = rows.withColumn("_prev", F.lag("final_category").over(order)).withColumn(
        "_changed", (F.col("_prev").isNotNull() & ~F.col("_prev").eqNullSafe(F.col("final_category"))).cast("int"))
    key = F.struct("created_at", "results_id")
    return flagged.groupBy("dataset_id", "item_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.min_by("final_category", key).alias("first_category"),
        F.max_by("final_category", key).alias("latest_category"),
        F.sum("_changed").cast("bigint").alias("changes"),
    )
