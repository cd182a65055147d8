"""Helpers shared by the corpus operators.

A *word* is a maximal run of characters other than space, tab, newline,
vertical tab, form feed and carriage return.  Operators keep each input row
whole in a struct column named ``doc``, so columns of the input never clash
with the columns an operator adds.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import work_dir

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def as_rows(df: DataFrame) -> DataFrame:
    """The input as one struct column ``doc``."""
    return df.select(F.struct(*[df[c] for c in df.columns]).alias("doc"))


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    none = F.array_remove(F.array(F.lit("")), "")
    return F.when(trimmed == "", none).otherwise(F.split(trimmed, SPACE_RUN))


#: The list that takes note of the tables written now; each thread has its own.
_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


@contextmanager
def noting_tables(paths: list[str]) -> Iterator[None]:
    """Add the folders of all tables that :func:`stored` writes meanwhile to ``paths``."""
    before = _noted.set(paths)
    try:
        yield
    finally:
        _noted.reset(before)


def remove_noted(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables noted before, once nothing will read them any more."""
    while paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str, row_id: str | None = None) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    ``row_id`` names a column to add with a number for each row.  It is
    written with the row, so it stays the same however often it is read, and
    tells rows apart whose own ids are null or repeated.

    The written table cuts the lineage: a lost executor costs a re-read, not
    a new run of the job.  Tables stay in the folder after the job.
    """
    if row_id is not None:
        df = df.withColumn(row_id, F.monotonically_increasing_id())
    path = work_dir(df.sparkSession, "corpus", name)
    if (noted := _noted.get()) is not None:
        noted.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
