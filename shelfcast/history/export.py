"""Serialising result tables as JSON records.

Each row becomes one JSON object keyed by column name; null values are
written as JSON ``null`` rather than dropped, and strings keep Unicode and
surrounding blanks.  The records are written as JSON lines (one object per
line of text) and read back, so the returned rows are exactly what was
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_OPTIONS = {"ignoreNullFields": "false"}


def json_records(df: DataFrame, key: str = "item_id") -> DataFrame:
    """``key, record`` with ``record`` the row as a JSON object."""
    return df.select(F.col(key), F.to_json(F.struct(*df.columns), RECORD_OPTIONS).alias("record"))


def write_json_records(df: DataFrame, path: str, key: str = "item_id") -> DataFrame:
    """Write one JSON object per row as text lines under ``path``; return them read back."""
    json_records(df, key).select("record").write.mode("error").text(path)
    lines = df.sparkSession.read.text(path)
    return lines.select(F.get_json_object("value", f"$.{key}").alias(key), F.col("value").alias("record"))
