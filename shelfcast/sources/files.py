"""Reading sales files from storage paths.

* :func:`read_csv` -- Spark's own CSV source (splittable, parallel per file
  block) with the delimiter sniffed from the first line, doubled quotes as
  the escape, every column read as text and the missing-value tokens turned
  into nulls.
* :func:`read_workbooks` -- the first sheet of every ``.xlsx`` file under a
  path, decoded per file on the executors, as cells.
* :func:`audit_folder` -- the upload checks over a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources import uploads as up


def sniff_delimiter(header_line: str) -> str:
    """The most frequent of comma, tab, semicolon and pipe outside quotes; comma on none."""
    bare, inside = [], False
    for ch in header_line:
        if ch == '"':
            inside = not inside
        elif not inside:
            bare.append(ch)
    text = "".join(bare)
    counts = [(text.count(d), -k, d) for k, d in enumerate(up.DELIMITERS)]
    best = max(counts)
    return best[2] if best[0] > 0 else ","


def read_csv(spark: SparkSession, path: str, sep: str | None = None, multi_line: bool = False) -> DataFrame:
    """CSV files with a header line, every column as text, missing tokens as null.

    Only the first line of the first file reaches the driver (to sniff the
    delimiter).  Quoted newlines need ``multi_line=True``, which stops Spark
    from splitting files.
    """
    if sep is None:
        first = spark.read.text(path).limit(1).collect()
        if not first:
            raise ValueError(f"no data under {path}")
        sep = sniff_delimiter(first[0][0].rstrip("\r"))
    df = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
          .option("encoding", "UTF-8").option("inferSchema", False).option("multiLine", multi_line)
          .csv(path))
    return df.select(*[up.null_token(F.col(f"`{c}`")).alias(c) for c in df.columns])


def _binary_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(path)
    name = F.element_at(F.split("path", "/"), -1)
    return files.select(F.xxhash64("path").alias("file_id"), F.lit(None).cast("bigint").alias("user_id"),
                        name.alias("file_name"), "content", F.col("path"))


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Cells of the first sheet of every workbook under ``path`` (``path`` column added)."""
    files = _binary_files(spark, path)
    cells = up.excel_scan(files.drop("path"))
    return cells.join(files.select("file_id", "path"), "file_id", "inner")


def audit_folder(spark: SparkSession, path: str) -> DataFrame:
    """Accept or reject every file under ``path`` by the upload rules."""
    files = _binary_files(spark, path)
    verdicts = up.validate_files(files.drop("path"))
    return verdicts.join(files.select("file_id", "path"), "file_id", "inner").select(
        "path", "file_name", "ok", "error")
