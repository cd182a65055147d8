"""Items that are one but were typed in several ways."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.plans.scenario import analyse_months, item_months
from shelfcast.session import checkpoint_dir


def plain_code(sku: Column) -> Column:
    """A code without blanks around it, a to z in capitals."""
    return F.translate(F.trim(sku), string.ascii_lowercase, string.ascii_uppercase)


def merge_code_spellings(tx: DataFrame, typed: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Codes that share their plain form with another, with their class before and after merging.

    ``tx`` holds cleaned transactions and ``typed`` the ``sku`` column as it was
    typed.  The ledger is summed once; merging adds up those sums.
    """
    checkpoint_dir(tx.sparkSession)
    months = item_months(tx).checkpoint(eager=True)
    merged = (months.groupBy(plain_code(F.col("item_id")).alias("item_id"), "month")
              .agg(F.sum("revenue_exact").alias("revenue_exact"), F.sum("volume_exact").alias("volume_exact")))

    def classes(sums: DataFrame, item: str, prefix: str) -> DataFrame:
        frames = analyse_months(sums, threshold)
        category = frames.analysis.select("item_id", F.col("final_category").alias(prefix + "category"))
        return frames.abc.select("item_id", F.col("revenue").alias(prefix + "revenue")).join(
            category, "item_id", "left").withColumnRenamed("item_id", item)

    codes = typed.select("sku").dropna().distinct().withColumn("code", plain_code(F.col("sku")))
    shared = codes.groupBy("code").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("code")
    return (codes.join(shared, "code").join(classes(months, "sku", ""), "sku")
            .join(classes(merged, "code", "merged_"), "code")
            .select("sku", "code", "revenue", "category", "merged_revenue", "merged_category"))
