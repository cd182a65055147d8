"""Idempotent micro-batch sinks on Parquet.

Every micro-batch writes under its own ``batch_id=<n>`` partition with a
dynamic partition overwrite.  After a stop, Structured Streaming replays
the last uncommitted batch with the same id, which then replaces its own
earlier output instead of adding to it: results are exactly once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current rows of a changelog: for each key, the row of its latest batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    latest = F.max_by(F.struct(*values), F.col(BATCH))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Committed batch ids under ``path``, from the folder listing (no data is read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(BATCH + "="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The rows one batch wrote, read from its own folder only."""
    return spark.read.parquet(f"{path.rstrip('/')}/{BATCH}={int(batch_id)}")


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest batch of a table republished after each batch."""
    ids = batch_ids(spark, path)
    if not ids:
        raise FileNotFoundError(f"nothing published under {path}")
    return read_batch(spark, path, ids[-1])
