"""Global positions and running sums without a single-partition window.

A window ordered over a whole table runs in one task.  Instead the rows
are range-partitioned on the ordering key (Spark samples the key to pick
balanced bounds, so even a large group of equal leading values is split by
the later keys), each partition is summed, the per-partition offsets -- one
row per partition, a size fixed by the partition count -- are broadcast,
and the window runs inside each partition only.

The range-partitioned rows are checkpointed to the session's checkpoint
folder: partition numbers must be the same for the offsets and for the
rows they are added to, and a recomputed shuffle could place rows
differently.  The checkpoint also cuts lineage, so a lost executor does not
restart the job from the source scan.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import EXACT
from shelfcast.session import checkpoint_dir

_PART = "_range_part"


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _numbered(df: DataFrame, order: Sequence[Column], n: int, keys: Sequence[str], position_col: str) -> DataFrame:
    """Positions without a window: one range shuffle, then a row's place in its sorted partition.

    ``monotonically_increasing_id`` counts the rows of a partition in order;
    the number of rows in earlier partitions is added.  The rows stay where the
    range shuffle put them, so written files are in order too.
    """
    part, row = F.shiftright("_id", 33), F.col("_id")
    ranged = (df.repartitionByRange(n, *[F.col(k) for k in keys], *order)
              .sortWithinPartitions(*[F.col(k) for k in keys], *order)
              .withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True).withColumn(_PART, part))
    sizes = ranged.groupBy(_PART, *keys).agg(F.count(F.lit(1)).alias("_rows"), F.min(row).alias("_from"))
    before = (Window.partitionBy(*keys) if keys else Window).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, *keys, "_from", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows0"))
    if not keys:
        # One row per range partition: a size bound known before the job runs.
        offsets = F.broadcast(offsets)
    return (ranged.join(offsets, [_PART, *keys]).withColumn(position_col, row - F.col("_from") + F.col("_rows0") + 1)
            .drop(_PART, "_id", "_from", "_rows0"))


def with_positions(df: DataFrame, order: Sequence[Column], value: str | None = None,
                   partitions: int | None = None, position_col: str = "position",
                   running_col: str = "running", keys: Sequence[str] = (),
                   materialize: bool = True, total_col: str | None = None) -> DataFrame:
    """Add a 1-based ``position`` in ``order`` and, if ``value`` is given, the
    running exact sum of ``value`` up to and including each row.

    ``total_col`` names an extra column with the sum of ``value`` over all
    rows (of the key), taken from the per-partition sums.

    With ``keys`` positions and sums restart for each key value (for
    example per dataset).  ``order`` must be a total order within a key for
    positions to be deterministic.  ``materialize=False`` skips the
    checkpoint; it is only safe when the input is already materialized
    (range bounds are sampled separately for each use of the input).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = _partition_count(df, partitions)
    if value is None and materialize:
        return _numbered(df, order, n, keys, position_col)
    key_cols = [F.col(k) for k in keys]
    ranged = df.repartitionByRange(n, *key_cols, *order).withColumn(_PART, F.spark_partition_id())
    if materialize:
        ranged = ranged.checkpoint(eager=True)

    aggs = [F.count(F.lit(1)).alias("_rows")]
    if value is not None:
        aggs.append(F.sum(F.col(value).cast(EXACT)).alias("_total"))
    sizes = ranged.groupBy(_PART, *keys).agg(*aggs)
    before = (Window.partitionBy(*keys) if keys else Window).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    offset_cols = [F.col(_PART), *key_cols,
                   F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows0")]
    if value is not None:
        offset_cols.append(F.coalesce(F.sum("_total").over(before), F.lit(0).cast(EXACT))
                           .alias("_total0"))
        if total_col is not None:
            whole = (Window.partitionBy(*keys) if keys else Window).rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing)
            offset_cols.append(F.sum("_total").over(whole).alias(total_col))
    offsets = sizes.select(*offset_cols)
    if not keys:
        # One row per range partition: a size bound known before the job runs.
        offsets = F.broadcast(offsets)

    inside = Window.partitionBy(_PART, *keys).orderBy(*order)
    out = ranged.join(offsets, [_PART, *keys], "inner")
    out = out.withColumn(position_col, (F.row_number().over(inside) + F.col("_rows0")).cast("bigint"))
    if value is not None:
        running = F.sum(F.col(value).cast(EXACT)).over(
            inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumn(running_col, running + F.col("_total0"))
    drop = [_PART, "_rows0"] + (["_total0"] if value is not None else [])
    return out.drop(*drop)
