"""Reports of single datasets: stock to reorder, and uploads from landing to report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import ScenarioConfig
from shelfcast.functions.columns import round2
from shelfcast.operators import cleaning
from shelfcast.plans import scenario
from shelfcast.sources import landing

KEYS = ("dataset_id",)


def needs(tx: DataFrame, config: ScenarioConfig) -> DataFrame:
    """The scenario's result for every dataset on its own lines, with its ``dataset_id``."""
    analysis = scenario.analyse(tx, config.abc_threshold, keys=KEYS).analysis
    return scenario.with_forecast(analysis, config)


def stock_on_hand(counts: DataFrame) -> DataFrame:
    """Latest known stock per dataset and item; of counts at one time the largest."""
    latest = F.max(F.struct("as_of", "on_hand"))
    return (counts.filter(F.col("on_hand").isNotNull()).groupBy("dataset_id", "item_id")
            .agg(latest.alias("_c")).select("dataset_id", "item_id", "_c.on_hand"))


def reorder_plan(result: DataFrame, counts: DataFrame) -> DataFrame:
    """Items that need more than their stock, and how much to order; no count means no stock."""
    stock = result.select("dataset_id", "item_id", "total_need").join(
        stock_on_hand(counts), ["dataset_id", "item_id"], "left").fillna(0.0, ["on_hand"])
    return stock.filter(F.col("total_need") > F.col("on_hand")).withColumn(
        "order_quantity", round2(F.col("total_need") - F.col("on_hand")))


def upload_reports(spark: SparkSession, uploads: DataFrame, root: str, config: ScenarioConfig) -> DataFrame:
    """Land uploads as datasets and report on each that can be analysed.

    Files without a report are listed with the reason: datasets in the manifest's
    ``problem``, rejected files in the list of rejections.
    """
    landing.ingest(uploads, root)
    tx = cleaning.clean(landing.open_datasets(spark, root), config.fill_voids)
    files = landing.read_manifest(spark, root).select("dataset_id", "file_id", "user_id")
    return needs(tx, config).join(files, "dataset_id").select(
        "file_id", "user_id", "item_id", F.col("final_category").alias("category"), "revenue", "forecast",
        "safety_stock", "total_need")
