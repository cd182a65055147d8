"""Mixing the sources of a corpus to target weights.

Each source gets a share of the mix by its weight, but no more than a given
number of times its own size; what it can't take goes to the others.  Documents
are then drawn by systematic sampling: within a source every document is
expected equally often, the expectations are summed in order, and a document is
taken once for each whole number that the sum crosses, after a random start.
Documents stand in order of size, so small and large ones are drawn in proportion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import as_rows, stored, words
from shelfcast.operators.ordering import with_positions


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    The targets add up to ``share`` of all sizes, or to ``most`` times all sizes
    if that is less.  The windows run over one row per source.
    """
    limit = most * F.col("source_size")
    tightest = Window.orderBy(F.try_divide(limit, F.col("weight")).asc_nulls_last(), "source_no")
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    rest = tightest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Were all sources before this one at their limit, the others would get so much per weight.  This rises as long
    # as sources do reach their limit and falls afterwards.
    left = F.sum(share * F.col("source_size")).over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = F.try_divide(left, F.sum("weight").over(rest))
    return (sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.coalesce(F.least(limit, F.col("_level") * F.col("weight")), F.lit(0.0)))
            .drop("_level"))


def mix(docs: DataFrame, weights: list[float], share: float, most: float = 2.0, source: str = "source",
        text: str = "text", doc_id: str = "doc_id", seed: int = 7, keep_columns: list[str] | None = None) -> DataFrame:
    """How often the mix takes each document.

    Returns each row as ``doc`` with its ``size`` in words, its source's
    ``source_size`` and ``target``, and ``copies``: the target over the source's
    size, rounded down or up, so never more than ``most`` rounded up.  Sources in
    order of code points, null last, get the ``weights`` in turn.  Null texts have
    no words, and a source without words is never taken.  The same rows are
    always taken alike; repeated rows are drawn one by one.  ``keep_columns``
    limits what ``doc`` carries to the result.
    """
    rows = as_rows(docs).withColumns({
        "size": F.size(words(F.col("doc")[text])).cast("bigint"), "_source": F.col("doc")[source],
        "_tie": F.xxhash64(F.lit(seed), F.col("doc")[doc_id], F.col("doc")[text])})
    if keep_columns is not None:
        rows = rows.withColumn("doc", F.struct(*[F.col("doc")[c].alias(c) for c in keep_columns]))
    rows = stored(rows, "sized", row_id="_row")

    sources = rows.groupBy("_source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last()))
    weight = F.array(*[F.lit(float(w)) for w in weights])[(F.col("source_no") - 1) % len(weights)]
    sources = targets(sources.withColumn("source_no", number).withColumn("weight", weight), share, most)
    start = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 30)) / (1 << 30)
    sources = stored(sources.select(F.col("_source").alias("_name"), "source_no", "source_size", "target",
                                    start.alias("_start")), "sources")

    drawn = rows.select("_row", "_source", "size", "_tie").join(
        sources, F.col("_source").eqNullSafe(F.col("_name"))).drop("_source", "_name")
    drawn = with_positions(drawn, [F.col("size"), F.col("_tie"), F.col("_row")], keys=["source_no"])
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    crossed = F.floor(F.col("_start") + rate * F.col("position")) - F.floor(
        F.col("_start") + rate * (F.col("position") - 1))
    return (rows.select("_row", "doc").join(drawn, "_row")
            .select("doc", "size", "source_size", "target", crossed.cast("bigint").alias("copies")))
