"""Reading the landed tables of a deployment.

A deployment keeps each table as Parquet under one folder:
``<folder>/<table>.parquet``.  Readers select only the columns a job needs
so that the scan prunes the rest (the ledger's free-text ``note`` column is
never read by the analysis).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_ANALYSIS_COLUMNS = ("line_id", "sku", "sold_at", "qty", "amount")


def table_path(folder: str, name: str) -> str:
    return folder.rstrip("/") + f"/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_ledger(spark: SparkSession, folder: str, columns=LEDGER_ANALYSIS_COLUMNS) -> DataFrame:
    """The landed sales lines (``ledger_rows``)."""
    return read_table(spark, folder, "ledger_rows", columns)
