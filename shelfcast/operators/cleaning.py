"""Binding raw columns to the scenario's roles and cleaning missing values.

The canonical transactions table has the columns ``item_id, ts, volume,
revenue`` (plus any carried columns such as ``line_id`` or ``dataset_id``).

* ``zeros`` mode: a missing item becomes item ``0`` (the text ``'0'`` for a
  text id, so it merges with a real item ``'0'``), missing volume and
  revenue become 0.  Dates are never filled: an undated line still counts
  for revenue but not for monthly demand.
* any other mode, ``mean`` included: nothing is imputed and lines without an
  item are dropped.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType

from shelfcast.operators.ordering import with_positions

LEDGER_MAPPING = {"id": "sku", "date": "sold_at", "volume": "qty", "revenue": "amount"}


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def map_columns(df: DataFrame, mapping: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Select the four roles under canonical names; a missing column raises.

    One source column may serve two roles.  Column names are quoted, so
    names with dots, spaces or Cyrillic letters work.  Text dates and
    numbers (as read from CSV) are parsed strictly: a bad value fails the
    job at its first action.
    """
    missing = [role for role in ("id", "date", "volume", "revenue") if role not in mapping]
    if missing:
        raise ValueError(f"mapping lacks roles: {', '.join(missing)}")
    absent = [c for c in mapping.values() if c not in df.columns]
    if absent:
        raise ValueError(f"columns not found: {', '.join(absent)}")
    types = dict(df.dtypes)
    ts = _quoted(mapping["date"])
    if types.get(mapping["date"]) not in ("timestamp_ntz", "string"):
        ts = ts.cast(TimestampNTZType())

    def number(role: str) -> Column:
        c = _quoted(mapping[role])
        return c if types.get(mapping[role]) == "string" else c.cast("double")

    out = df.select(
        *[_quoted(k) for k in keep],
        _quoted(mapping["id"]).alias("item_id"),
        ts.alias("ts"),
        number("volume").alias("volume"),
        number("revenue").alias("revenue"),
    )
    if types.get(mapping["date"]) == "string":
        out = parse_dates(out)
    text_numbers = [r for r in ("volume", "revenue") if types.get(mapping[r]) == "string"]
    if text_numbers:
        out = parse_numbers(out, text_numbers)
    return out


def parse_dates(tx: DataFrame, column: str = "ts") -> DataFrame:
    """Strictly parse a text date column (``yyyy-MM-dd`` or ``dd.MM.yyyy``).

    Missing-value tokens become null; any other text that fits neither
    form fails the job at its first action.
    """
    from shelfcast.sources.uploads import null_token, parse_date_text

    text = null_token(F.col(column))
    parsed = parse_date_text(text)
    bad = F.raise_error(F.concat(F.lit("unreadable date: "), text))
    return tx.withColumn(column, F.when(text.isNotNull() & parsed.isNull(), bad.cast("timestamp_ntz"))
                         .otherwise(parsed))


def parse_numbers(tx: DataFrame, columns=("volume", "revenue")) -> DataFrame:
    """Strictly parse text number columns; a decimal comma or other text fails the job."""
    from shelfcast.sources.uploads import null_token, parse_number_text

    out = tx
    for column in columns:
        text = null_token(F.col(column))
        parsed = parse_number_text(text)
        bad = F.raise_error(F.concat(F.lit(f"unreadable {column}: "), text))
        out = out.withColumn(column, F.when(text.isNotNull() & parsed.isNull(), bad.cast("double"))
                             .otherwise(parsed))
    return out


def fill_zeros(tx: DataFrame) -> DataFrame:
    """``zeros`` mode: missing item, volume and revenue become zero values."""
    id_type = tx.schema["item_id"].dataType
    if isinstance(id_type, StringType):
        zero_id = F.lit("0")
    elif isinstance(id_type, NumericType):
        zero_id = F.lit(0).cast(id_type)
    else:
        zero_id = F.lit("0").cast(id_type)
    return tx.withColumns({
        "item_id": F.coalesce(F.col("item_id"), zero_id),
        "volume": F.coalesce(F.col("volume"), F.lit(0.0)),
        "revenue": F.coalesce(F.col("revenue"), F.lit(0.0)),
    })


def skip_missing(tx: DataFrame) -> DataFrame:
    """Any mode but ``zeros``: impute nothing, drop lines without an item."""
    return tx.filter(F.col("item_id").isNotNull())


def clean(tx: DataFrame, fill_voids: str | None) -> DataFrame:
    """Apply the cleaning mode of a config to canonical transactions."""
    return fill_zeros(tx) if fill_voids == "zeros" else skip_missing(tx)


def ledger_transactions(ledger: DataFrame, fill_voids: str | None = "zeros",
                        keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Cleaned transactions of the landed ledger (``sku, sold_at, qty, amount``)."""
    return clean(map_columns(ledger, LEDGER_MAPPING, keep=keep), fill_voids)


def sort_by_date(tx: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number transactions by date for export, undated lines last.

    The order is ``ts`` (nulls last), then ``line_id``, ``volume``,
    ``revenue`` and ``item_id``.  Positions come from a range-partitioned
    prefix count, so no single task sees all rows.
    """
    order = [F.col("ts").asc_nulls_last(), F.col("line_id").asc_nulls_last(),
             F.col("volume").asc_nulls_last(), F.col("revenue").asc_nulls_last(),
             F.col("item_id").asc_nulls_last()]
    ranked = with_positions(tx.select("line_id", "item_id", "ts", "volume", "revenue"),
                            order, partitions=partitions)
    return ranked.select("position", "line_id", "item_id", "ts", "volume", "revenue")


def data_quality_profile(ledger: DataFrame) -> DataFrame:
    """Counts of the dirty ledger lines that change scenario results.

    One scan: lines are grouped by all their columns (the exact
    distinct, with map-side combining), and every check is then a count
    weighted by the number of copies of each distinct line.
    """
    sku = F.col("sku")
    late = F.col("loaded_at") > F.col("sold_at") + F.expr("INTERVAL 30 DAYS")
    copies = ledger.groupBy(*[F.col(f"`{c}`") for c in ledger.columns]).agg(F.count(F.lit(1)).alias("_copies"))

    def weighted(condition):
        return F.sum(F.when(F.coalesce(condition, F.lit(False)), F.col("_copies")).otherwise(0))

    checks = {
        "all_rows": F.sum("_copies"),
        "null_sku": weighted(sku.isNull()),
        "null_sold_at": weighted(F.col("sold_at").isNull()),
        "null_qty": weighted(F.col("qty").isNull()),
        "null_amount": weighted(F.col("amount").isNull()),
        "negative_qty": weighted(F.col("qty") < 0),
        "zero_amount": weighted(F.col("amount") == 0),
        "repeated_rows": F.sum("_copies") - F.count(F.lit(1)),
        "padded_sku": weighted(sku != F.trim(sku)),
        "lower_case_sku": weighted(sku.rlike("[a-z]")),
        "late_rows": weighted(late),
    }
    totals = copies.agg(*[F.coalesce(v, F.lit(0)).cast("bigint").alias(k) for k, v in checks.items()])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(k).alias("check_name"), F.col(k).alias("row_count")) for k in checks
    ]))
    return totals.select(stacked.alias("c")).select("c.check_name", "c.row_count")
