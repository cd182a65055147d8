"""Re-running every saved config against its dataset's landed lines.

All runs are computed in one job, without a loop over runs on the driver.
Everything that depends on the data only -- running revenue shares,
gap-filled series, mean, deviation and XYZ class -- depends on a run's
dataset and cleaning mode (its *variant*), not on its threshold, methods or
stock settings.  So:

1. the ledger is summed once per dataset, item code and month, keeping
   lines without an item apart;
2. the analysis runs once per variant (``dataset_id``, ``zero_fill``):
   under ``zeros`` cleaning lines without an item join item ``'0'``,
   otherwise they are dropped;
3. only then are the variant's items joined to the runs that use it, where
   each run's threshold, method map, z-score and lead time apply.  Each
   variant's items are stored with their forecasts first; a fitted Holt
   forecast is computed once per variant series that some run needs.

A dataset used by many runs is therefore analysed once, and the only
per-run rows are the result rows themselves.  Configs that fail validation
(a missing mapping role or lead time) are not run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_Z
from shelfcast.functions.columns import EXACT, abc_label, final_category, month_end, round2
from shelfcast.history.queries import CONFIG_TYPE, config_validation
from shelfcast.operators import forecast
from shelfcast.plans.scenario import analyse_months
from shelfcast.session import checkpoint_dir, ship_package

VARIANT = ("dataset_id", "zero_fill")
METHOD_SETTINGS = ("threshold", "method_a", "method_b", "method_c")


def run_settings(runs: DataFrame) -> DataFrame:
    """Valid runs with their settings as columns, defaults applied."""
    cfg = F.from_json("config_json", CONFIG_TYPE)
    has_methods = F.get_json_object("config_json", "$.methods").isNotNull()
    valid = config_validation(runs).filter("valid").select("run_id")

    def method(cls: str, default: str) -> F.Column:
        given = cfg["methods"][cls]
        return F.when(has_methods, F.coalesce(given, F.lit("naive"))).otherwise(F.lit(default))

    return runs.join(valid, "run_id", "left_semi").select(
        "run_id", "dataset_id",
        F.coalesce(cfg["abc_threshold"], F.lit(80.0)).alias("threshold"),
        method("A", "holt").alias("method_a"), method("B", "sma").alias("method_b"),
        method("C", "naive").alias("method_c"),
        F.coalesce(cfg["ss_params"]["z_score"], F.lit(DEFAULT_Z)).alias("z_score"),
        cfg["ss_params"]["lead_time"].alias("lead_time"),
        (F.coalesce(cfg["cleaning"]["fill_voids"], F.lit("")) == "zeros").alias("zero_fill"),
    )


def dataset_item_months(ledger: DataFrame) -> DataFrame:
    """Sums per dataset, item code and month; lines without an item kept apart."""
    return (ledger.groupBy("dataset_id", F.col("sku").alias("item_id"), month_end("sold_at").alias("month"))
            .agg(F.coalesce(F.sum(F.col("amount").cast(EXACT)), F.lit(0).cast(EXACT)).alias("revenue_exact"),
                 F.coalesce(F.sum(F.col("qty").cast(EXACT)), F.lit(0).cast(EXACT)).alias("volume_exact")))


def _method(threshold: Column, a: Column, b: Column, c: Column) -> Column:
    """The method that a run's settings give an item, by its running share and months."""
    label = abc_label("cum_share", threshold)
    return forecast.effective_method(F.when(label == "A", a).when(label == "B", b).otherwise(c), F.col("months"))


def rerun(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per run and item: classes, forecast, safety stock and total need."""
    ship_package(runs.sparkSession)
    settings = run_settings(runs)
    variants = settings.select("dataset_id", "zero_fill").distinct()
    sums = dataset_item_months(ledger).join(variants, "dataset_id", "inner")
    sums = sums.filter(F.col("item_id").isNotNull() | F.col("zero_fill")).withColumn(
        "item_id", F.coalesce("item_id", F.lit("0")))
    months = (sums.groupBy(*VARIANT, "item_id", "month")
              .agg(F.sum("revenue_exact").alias("revenue_exact"), F.sum("volume_exact").alias("volume_exact")))
    # Shares, series and Holt fits all start from these sums: one scan of the ledger serves them all.
    checkpoint_dir(runs.sparkSession)
    months = months.checkpoint(eager=True)
    on = [*VARIANT, "item_id"]
    # One Holt fit per variant series that at least one run forecasts with Holt.
    asked = settings.groupBy(*VARIANT).agg(F.collect_set(F.struct(*METHOD_SETTINGS)).alias("_asked"))
    items = (analyse_months(months, keys=VARIANT).analysis.join(asked, list(VARIANT))
             .withColumn("_fit", F.exists("_asked", lambda s: _method(*[s[c] for c in METHOD_SETTINGS]) == "holt"))
             .select(*on, "revenue", "cum_share", "months", "series", "std", "xyz_cv", "xyz_category", "_fit"))
    items = (forecast.spread(items)
             .withColumns({"_holt": forecast.holt_fit(F.when(F.col("_fit"), F.col("series")))["forecast"],
                           "_sma": forecast.sma_forecast("series"), "_naive": forecast.naive_forecast("series")})
             .drop("series", "_fit").checkpoint(eager=True))
    per_run = items.join(settings, list(VARIANT), "inner").withColumn(
        "abc_category", abc_label("cum_share", F.col("threshold")))
    used, value = forecast.choose(_method(*[F.col(c) for c in METHOD_SETTINGS]), *[
        F.col(c) for c in ("_holt", "_sma", "_naive")])
    std = F.col("std")
    safety = F.when(std.isNull() | (std == 0), F.lit(0.0)).otherwise(
        round2(F.col("z_score") * std * F.sqrt(F.col("lead_time"))))
    out = per_run.withColumn("method_used", used).withColumn("_f", value).withColumn("safety_stock", safety)
    return out.select(
        "run_id", "item_id", "revenue", "abc_category", "xyz_cv", "xyz_category",
        final_category("abc_category", "xyz_category").alias("final_category"),
        "method_used", round2("_f").alias("forecast"), "safety_stock",
        round2(F.col("_f") + F.col("safety_stock")).alias("total_need"))


def refresh(runs: DataFrame, ledger: DataFrame, out: str) -> DataFrame:
    """Write the refreshed per-item results of every valid run as one new table.

    Rows are range-clustered and sorted by ``run_id``, so reading one run
    skips other files by their Parquet statistics; a folder per run would
    mean one small file per run and task.
    """
    results = rerun(runs, ledger)
    n = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (results.repartitionByRange(n, "run_id").sortWithinPartitions("run_id", "item_id")
     .write.mode("error").parquet(out))
    return runs.sparkSession.read.parquet(out)
