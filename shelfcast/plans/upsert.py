"""A stored monthly-demand table that new ledger lines are merged into.

The table is partitioned by month.  A merge sums the new lines per item and
month, reads only the month partitions they touch, adds the new volumes
(inserting item-months that are new), stages the result and replaces just
those partitions with a dynamic partition overwrite.  Late lines simply
touch old months.

Every row lists the loads merged into it, and a log records finished
loads: merging the same load again changes nothing, even if a previous
attempt stopped after rewriting partitions but before logging the load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import EXACT, month_end
from shelfcast.session import has_data


def _monthly(tx: DataFrame) -> DataFrame:
    return (tx.filter(F.col("ts").isNotNull())
            .groupBy("item_id", month_end("ts").alias("month"))
            .agg(F.sum(F.col("volume").cast(EXACT)).alias("volume_exact")))


class MonthlyDemandStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = self.root + "/monthly"
        self.log = self.root + "/merged_loads"

    def build(self, tx: DataFrame, load_id: str = "initial") -> None:
        """Write the table once from cleaned lines (fails if it exists)."""
        rows = _monthly(tx).withColumn("loads", F.array(F.lit(load_id)))
        rows.write.mode("error").partitionBy("month").parquet(self.table)
        self._log(load_id)

    def _log(self, load_id: str) -> None:
        self.spark.createDataFrame([(load_id,)], "load_id string").write.mode("append").parquet(self.log)

    def merged(self, load_id: str) -> bool:
        if not has_data(self.spark, self.log):
            return False
        return self.spark.read.parquet(self.log).filter(F.col("load_id") == load_id).limit(1).count() > 0

    def merge(self, tx: DataFrame, load_id: str) -> bool:
        """Upsert cleaned lines by item and month; False when the load was merged before."""
        if self.merged(load_id):
            return False
        updates = _monthly(tx).withColumnRenamed("volume_exact", "_add")
        touched = updates.select("month").distinct()
        current = self.spark.read.parquet(self.table).join(touched, "month", "left_semi")
        joined = current.join(updates, ["item_id", "month"], "full_outer")
        seen = F.coalesce(F.array_contains("loads", F.lit(load_id)), F.lit(False))
        volume = F.when(seen | F.col("_add").isNull(), F.col("volume_exact")).otherwise(
            F.coalesce(F.col("volume_exact"), F.lit(0).cast(EXACT)) + F.col("_add"))
        loads = F.when(seen | F.col("_add").isNull(), F.col("loads")).otherwise(
            F.array_union(F.coalesce(F.col("loads"), F.array().cast("array<string>")),
                          F.array(F.lit(load_id))))
        result = joined.select("item_id", "month", volume.cast(EXACT).alias("volume_exact"),
                               loads.alias("loads"))
        staged = f"{self.root}/_staging/{uuid.uuid4().hex[:12]}"
        result.write.mode("error").partitionBy("month").parquet(staged)
        (self.spark.read.parquet(staged).select("item_id", "volume_exact", "loads", "month")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(self.table))
        self._log(load_id)
        return True

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.table).select(
            "item_id", F.col("month").cast("date"), F.col("volume_exact").cast("double").alias("volume"))
