"""The analysis table of every dataset, computed in one job that can be resumed.

All aggregations, shares and series are keyed by ``(dataset_id, item_id)``,
so a dataset's result never depends on other datasets, and all datasets
share one scan of the ledger.  Under the output folder lie ``results``,
partitioned by ``dataset_id``, and ``finished``, a log of the datasets that are
complete.

Datasets are analysed in groups.  Each group is written and then entered in the log,
so a job that was stopped redoes only the group it was in and those after it.
Readers see only datasets in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import reports
from shelfcast.plans.scenario import analyse, analyse_months, item_months
from shelfcast.session import checkpoint_dir, has_data

KEYS = ("dataset_id",)
# Item-months that one task holds, and sorts, at a time.
MONTHS_PER_TASK = 200_000
RESULT_SCHEMA = ("item_id string, abc_category string, revenue double, xyz_category string, xyz_cv double, "
                 "final_category string, dataset_id bigint")


def analysis_per_dataset(tx: DataFrame, threshold: float = 80.0) -> DataFrame:
    """``dataset_id, item_id, abc_category, revenue, xyz_category, xyz_cv, final_category``."""
    return analyse(tx, threshold, keys=KEYS).analysis_table()


def finished(spark: SparkSession, out: str) -> DataFrame:
    """The datasets whose results under ``out`` are complete."""
    if not has_data(spark, f"{out}/finished"):
        return spark.createDataFrame([], "dataset_id bigint")
    return spark.read.parquet(f"{out}/finished")


def read_per_dataset(spark: SparkSession, out: str) -> DataFrame:
    """The results of all finished datasets."""
    if not has_data(spark, f"{out}/results"):
        return spark.createDataFrame([], RESULT_SCHEMA)
    # Spark guesses the type of a partition column from its folder names.
    rows = spark.read.schema(RESULT_SCHEMA).parquet(f"{out}/results")
    return rows.join(finished(spark, out), "dataset_id", "left_semi")


def _finish(group: DataFrame, out: str) -> None:
    group.select("dataset_id").distinct().write.mode("append").parquet(f"{out}/finished")


def _tasks(spark: SparkSession, months: int) -> int:
    """Tasks for so many item-months: their number grows with the data, not the memory of each."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), -(-months // MONTHS_PER_TASK))


def run_per_dataset(tx: DataFrame, out: str, threshold: float = 80.0,
                    months_per_group: int = 50_000_000) -> DataFrame:
    """Write the per-dataset analysis under ``out``, skipping finished datasets.

    Groups hold about ``months_per_group`` item-months, so a stop loses no more work
    than that.  Datasets fall into groups by a hash of their id.
    """
    spark, out = tx.sparkSession, out.rstrip("/")
    checkpoint_dir(spark)
    # The log has one row for each dataset; joined by a shuffle, it would have every line sorted.
    todo = tx.join(F.broadcast(finished(spark, out)), "dataset_id", "left_anti")
    months = item_months(todo, KEYS).checkpoint(eager=True)
    count = months.count()
    groups = -(-count // months_per_group)
    tasks = _tasks(spark, -(-count // max(groups, 1)))
    for group in range(groups):
        part = months if groups == 1 else months.filter(F.pmod(F.xxhash64("dataset_id"), F.lit(groups)) == group)
        part = part.repartition(tasks, "dataset_id", "item_id")
        # A large dataset is spread over several tasks and files, small ones share a task.
        (analyse_months(part, threshold, tasks, KEYS).analysis_table().repartitionByRange("dataset_id", "item_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dataset_id").parquet(f"{out}/results"))
        _finish(part, out)
    return read_per_dataset(spark, out)


def matrix_per_dataset(analysis: DataFrame) -> DataFrame:
    """Three rows (A, B, C) per dataset with item counts per XYZ class."""
    counts = analysis.groupBy("dataset_id", "abc_category", "xyz_category").agg(
        F.count(F.lit(1)).alias("items"))
    return reports.matrix_pivot(counts, keys=KEYS)
