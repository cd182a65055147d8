"""Summary numbers of a scenario result: counts, matrix, distribution, order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ordering import with_positions

ABC_CLASSES = ("A", "B", "C")
XYZ_CLASSES = ("X", "Y", "Z")


def total_items(analysis: DataFrame) -> DataFrame:
    """One row: the number of analysed items."""
    return analysis.agg(F.count(F.lit(1)).alias("total_items"))


def class_counts(abc: DataFrame, xyz: DataFrame, analysis: DataFrame) -> DataFrame:
    """``dimension, category, items`` for abc, xyz and final; empty classes absent.

    ABC and XYZ are counted before their join, so items with only undated
    lines count under abc.
    """
    parts = [
        abc.groupBy(F.col("abc_category").alias("category")).count().withColumn("dimension", F.lit("abc")),
        xyz.groupBy(F.col("xyz_category").alias("category")).count().withColumn("dimension", F.lit("xyz")),
        analysis.groupBy(F.col("final_category").alias("category")).count()
        .withColumn("dimension", F.lit("final")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("dimension", "category", F.col("count").alias("items"))


def summary_row(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """One row: ``total_items`` and the three class-count maps."""
    def as_map(dim: str):
        entry = F.when(F.col("dimension") == dim, F.struct("category", "items"))
        return F.map_from_entries(F.coalesce(F.collect_list(entry), F.array()))

    maps = counts.agg(as_map("abc").alias("abc_counts"), as_map("xyz").alias("xyz_counts"),
                      as_map("final").alias("final_categories"))
    return totals.crossJoin(maps).select("total_items", "abc_counts", "xyz_counts", "final_categories")


def matrix_counts(analysis: DataFrame) -> DataFrame:
    """``abc_category, xyz_category, items`` for pairs with at least one item."""
    return (analysis.groupBy("abc_category", "xyz_category").count()
            .withColumnRenamed("count", "items"))


def matrix_pivot(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Fixed A..C by X..Z grid with zeros in empty cells.

    With ``keys`` (for example ``dataset_id``) one grid is built per key
    value present in ``counts``.
    """
    spark = counts.sparkSession
    classes = spark.createDataFrame([(c,) for c in ABC_CLASSES], "abc_category string")
    pivoted = (counts.groupBy(*keys, "abc_category")
               .pivot("xyz_category", list(XYZ_CLASSES)).agg(F.sum("items")))
    if keys:
        frame = counts.select(*keys).distinct().crossJoin(F.broadcast(classes))
    else:
        frame = classes
    joined = frame.join(pivoted, [*keys, "abc_category"], "left")
    return joined.select(*keys, "abc_category",
                         *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in XYZ_CLASSES])


def abc_distribution(analysis: DataFrame) -> DataFrame:
    """``abc_category, items, share``: share of analysed items, not of revenue."""
    counts = analysis.groupBy("abc_category").agg(F.count(F.lit(1)).alias("items"))
    total = counts.agg(F.sum("items").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("abc_category", "items", (F.col("items") / F.col("_total")).alias("share")))


def sort_by_revenue(analysis: DataFrame, partitions: int | None = None) -> DataFrame:
    """``position, item_id, revenue, final_category``: best seller first."""
    key = "revenue_exact" if "revenue_exact" in analysis.columns else "revenue"
    ranked = with_positions(analysis.select("item_id", "revenue", key, "final_category")
                            if key != "revenue" else
                            analysis.select("item_id", "revenue", "final_category"),
                            [F.col(key).desc(), F.col("item_id").asc()], partitions=partitions)
    return ranked.select("position", "item_id", "revenue", "final_category")


def top_recommendation(analysis: DataFrame, stock: DataFrame) -> DataFrame:
    """Safety stock of the top-revenue analysed item (ties: smallest item_id).

    A top-1 report built from two plain aggregations (the largest revenue,
    then the smallest id among items with it) instead of a global sort.
    """
    key = "revenue_exact" if "revenue_exact" in analysis.columns else "revenue"
    top = analysis.agg(F.max(key).alias("_top"))  # one row
    best = (analysis.join(F.broadcast(top), F.col(key) == F.col("_top"))
            .agg(F.min("item_id").alias("item_id")))
    return best.join(stock, "item_id", "inner").select("item_id", "safety_stock")
