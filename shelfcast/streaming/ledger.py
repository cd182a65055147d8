"""Keeping demand and classes current while ledger lines arrive.

Lines are read with Structured Streaming from a folder that receives
Parquet files of landed lines.  There is no watermark on purpose: a line
that arrives two years after its sale still updates its own month, so no
row is ever dropped for lateness.  The streaming state is one running sum
per key (item-month or item), the size of the result itself.

* :func:`monthly_demand_stream` / :func:`item_revenue_stream` -- streaming
  aggregations in update mode; each batch's updated keys go to a changelog
  and the current table is the latest value per key.
* :func:`abc_refresh_stream` -- after each batch, the batch's per-item,
  per-month sums are added to the previous snapshot of all sums, and the
  whole analysis table is recomputed from that snapshot (one sale can shift
  every item's share) and published as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.columns import EXACT, month_end
from shelfcast.operators import cleaning
from shelfcast.plans.scenario import analyse_months, item_months
from shelfcast.streaming import sinks

LEDGER_SCHEMA = ("line_id bigint, dataset_id bigint, sku string, sold_at timestamp_ntz, qty double, "
                 "amount double, channel string, note string, loaded_at timestamp_ntz")


def read_ledger_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Arriving ledger lines: Parquet files dropped into ``source``, oldest first."""
    return (spark.readStream.schema(LEDGER_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def _clean(lines: DataFrame) -> DataFrame:
    return cleaning.ledger_transactions(lines, "zeros")


def _run(query_writer, checkpoint: str) -> StreamingQuery:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def monthly_demand_stream(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Run until the arrived lines are processed; updated item-months go to ``out``."""
    sums = (_clean(lines).filter(F.col("ts").isNotNull())
            .groupBy("item_id", month_end("ts").alias("month"))
            .agg(F.sum(F.col("volume").cast(EXACT)).alias("volume_exact")))
    writer = sums.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: sinks.write_batch(df, out, batch_id))
    return _run(writer, checkpoint)


def current_monthly_demand(spark: SparkSession, out: str) -> DataFrame:
    latest = sinks.latest_per_key(spark, out, ["item_id", "month"])
    return latest.select("item_id", "month", F.col("volume_exact").cast("double").alias("volume"))


def item_revenue_stream(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Running revenue per item; updated items go to ``out`` after each batch."""
    sums = (_clean(lines).groupBy("item_id")
            .agg(F.sum(F.col("revenue").cast(EXACT)).alias("revenue_exact")))
    writer = sums.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: sinks.write_batch(df, out, batch_id))
    return _run(writer, checkpoint)


def current_item_revenue(spark: SparkSession, out: str) -> DataFrame:
    latest = sinks.latest_per_key(spark, out, ["item_id"])
    return latest.select("item_id", F.col("revenue_exact").cast("double").alias("revenue"))


def abc_refresh_stream(lines: DataFrame, root: str, checkpoint: str, threshold: float = 80.0) -> StreamingQuery:
    """Republish the whole analysis table after each batch under ``root/published``."""
    snapshots = root.rstrip("/") + "/item_months"
    published = root.rstrip("/") + "/published"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partial = item_months(_clean(batch))
        # The previous snapshot is the newest one below this batch (a replayed
        # batch ignores its own earlier output); only its folder is read.
        older = [b for b in sinks.batch_ids(spark, snapshots) if b < batch_id]
        if older:
            partial = partial.unionByName(sinks.read_batch(spark, snapshots, older[-1]))
        totals = (partial.groupBy("item_id", "month")
                  .agg(F.sum("revenue_exact").alias("revenue_exact"),
                       F.sum("volume_exact").alias("volume_exact")))
        sinks.write_batch(totals, snapshots, batch_id)
        months = sinks.read_batch(spark, snapshots, batch_id)
        table = analyse_months(months, threshold).analysis_table()
        sinks.write_batch(table, published, batch_id)

    writer = lines.writeStream.foreachBatch(refresh)
    return _run(writer, checkpoint)


def published_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The newest published analysis table."""
    return sinks.latest_batch(spark, root.rstrip("/") + "/published")
