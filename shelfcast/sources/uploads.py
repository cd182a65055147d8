"""Uploaded sales files: validation, CSV and workbook reading, role mapping.

Uploads arrive as rows ``file_id, user_id, file_name, content, received_at``
with the raw bytes in ``content``.  The pipeline:

1. :func:`validate_files` -- accept ``csv`` (non-empty, valid UTF-8),
   ``xlsx``/``xls`` (opens as a workbook whose first sheet reads); reject
   any other extension.
2. :func:`detect_delimiter` / :func:`csv_lines` -- split CSV text into lines
   and fields with JVM string functions: the delimiter is the most frequent
   of comma, tab, semicolon and pipe outside double quotes in the header
   line; quoted fields may hold the delimiter and doubled quotes.
3. :func:`excel_scan` -- decode workbooks on the executors, one file per
   row, into one row per filled cell.
4. :func:`map_columns` -- bind the four analysis roles by exact header name.
5. :func:`typed_files` -- strict dates and numbers; one unreadable value
   rejects its whole file.  Jobs that filter files by it read :func:`stored_files`.

Only workbook decoding runs Python; the rest is built-in functions.  Each file
stays one row until it is judged as a whole.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from shelfcast.session import ship_package, work_dir
from shelfcast.sources.workbook import WorkbookError, plain_number, read_first_sheet

ACCEPTED_EXTENSIONS = ("csv", "xlsx", "xls")
WORKBOOK_EXTENSIONS = ("xlsx", "xls")
# Values read as missing.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "None")
# Candidate separators, in order of preference on ties.
DELIMITERS = (",", "\t", ";", "|")
# Header names accepted for each analysis role, in order of preference.
ROLE_HEADERS = {
    "id": ("sku", "Артикул", "item.code", "code"),
    "date": ("sold_at", "Дата продажи", "doc date", "date"),
    "volume": ("qty", "Кол-во", "units sold", "volume"),
    "revenue": ("amount", "Сумма, руб", "net.revenue", "revenue"),
}
DATE_ISO = r"^\d{4}-\d{2}-\d{2}$"
DATE_DOTTED = r"^\d{2}\.\d{2}\.\d{4}$"
NUMBER = r"^-?\d+(\.\d+)?$"

WORKBOOK_CHECK_TYPE = StructType([
    StructField("ok", BooleanType()),
    StructField("error", StringType()),
    StructField("data_rows", LongType()),
])

CELL_SCHEMA = StructType([
    StructField("file_id", LongType()),
    StructField("line_no", IntegerType()),
    StructField("col_no", IntegerType()),
    StructField("header", StringType()),
    StructField("text_value", StringType()),
    StructField("number_value", DoubleType()),
])


def extension(file_name: Column | str = "file_name") -> Column:
    """Lower-cased text after the last dot; null without a dot."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1)))


@F.pandas_udf(WORKBOOK_CHECK_TYPE)
def workbook_check(content: pd.Series, file_name: pd.Series) -> pd.DataFrame:
    """(ok, error, data rows) of each workbook; null content passes through."""
    ok, errors, rows = [], [], []
    for data, name in zip(content, file_name):
        if data is None:
            ok.append(None), errors.append(None), rows.append(None)
            continue
        try:
            cells = read_first_sheet(bytes(data), name or "")
            ok.append(True), errors.append(None)
            rows.append(len({r for r, _, _, _ in cells if r > 1}))
        except WorkbookError as exc:
            ok.append(False), errors.append(str(exc)), rows.append(None)
    return pd.DataFrame({"ok": ok, "error": errors, "data_rows": pd.array(rows, dtype="Int64")})


def _text_error(ext: Column) -> Column:
    """Why a file is rejected without opening it as a workbook; null if nothing speaks against it."""
    csv = ext == "csv"
    return (F.when(ext.isNull() | ~ext.isin(*ACCEPTED_EXTENSIONS), F.lit("unsupported file type; use csv, xlsx or xls"))
            .when(csv & (F.octet_length("content") == 0), F.lit("empty file"))
            .when(csv & ~F.is_valid_utf8(F.col("content").cast("string")), F.lit("file is not valid UTF-8 text")))


def validate_files(uploads: DataFrame) -> DataFrame:
    """``file_id, file_name, ok, error`` (plus ``ext``, ``data_rows`` for workbooks)."""
    ship_package(uploads.sparkSession)
    ext = extension("file_name")
    is_book = ext.isin(*WORKBOOK_EXTENSIONS)
    book = workbook_check(F.when(is_book, F.col("content")), F.col("file_name"))
    error = F.coalesce(_text_error(ext), F.when(is_book & ~F.col("_book.ok"), F.col("_book.error")))
    return (uploads.withColumn("_book", book)
            .select("file_id", "file_name", error.isNull().alias("ok"), error.alias("error"),
                    ext.alias("ext"), F.col("_book.data_rows").alias("book_rows")))


def accepted_csv(uploads: DataFrame) -> DataFrame:
    """CSV uploads that pass validation: non-empty and valid UTF-8 (JVM checks only)."""
    return uploads.filter((extension("file_name") == "csv") & (F.octet_length("content") > 0)
                          & F.is_valid_utf8(F.col("content").cast("string")))


def _outside_quotes(text: Column) -> Column:
    return F.regexp_replace(text, '"[^"]*"', "")


def _count(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def _split_fields(line: Column, delimiter: Column) -> Column:
    """Fields of a line split at delimiters outside double quotes, unquoted.

    Each field is matched from the delimiter before it, in one pass without
    backtracking, so neither long fields nor many quotes are a problem.
    """
    def split_on(d: str) -> Column:
        field = rf'[{d}]("[^"]*+(?:""[^"]*+)*+"[^{d}]*+|[^{d}]*+)'
        return F.regexp_extract_all(F.concat(F.lit(d), line), F.lit(field), F.lit(1))

    parts = F.when(delimiter == ",", split_on(","))
    for d in DELIMITERS[1:]:
        parts = parts.when(delimiter == d, split_on(d))

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(parts, unquote)


def null_token(value: Column) -> Column:
    """Null for empty values and the missing-value tokens."""
    return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def csv_files(uploads: DataFrame) -> DataFrame:
    """Accepted CSV uploads with ``text``, ``header_line``, ``delimiter`` and ``header``."""
    files = accepted_csv(uploads).select("file_id", "user_id", "file_name",
                                         F.col("content").cast("string").alias("text"))
    header_line = F.regexp_replace(F.substring_index(F.col("text"), "\n", 1), "\r$", "")
    bare = _outside_quotes(F.col("header_line"))
    counts = [_count(bare, d) for d in DELIMITERS]
    best = F.greatest(*counts)
    delimiter = F.lit(",")
    for d, c in reversed(list(zip(DELIMITERS, counts))):
        delimiter = F.when((c == best) & (best > 0), F.lit(d)).otherwise(delimiter)
    return (files.withColumn("header_line", header_line)
            .withColumn("delimiter", delimiter)
            .withColumn("header", _split_fields(F.col("header_line"), F.col("delimiter"))))


def detect_delimiter(uploads: DataFrame) -> DataFrame:
    """``file_id, delimiter, header_fields`` of each accepted CSV upload."""
    return csv_files(uploads).select("file_id", "delimiter", F.size("header").cast("int").alias("header_fields"))


def _data_lines(text: Column) -> Column:
    """The lines below the header; a final line break adds none."""
    lines = F.split(text, "\r?\n", -1)
    last = F.when(F.element_at(lines, -1) == "", 2).otherwise(1)
    return F.slice(lines, 2, F.greatest(F.size(lines) - last, F.lit(0)))


def csv_lines(uploads: DataFrame) -> DataFrame:
    """``file_id, line_no, values`` -- data lines split into null-handled fields.

    Lines are split on line breaks (``\\r\\n`` or ``\\n``); a final line
    break adds no line.
    """
    files = csv_files(uploads)
    exploded = files.select("file_id", "user_id", "file_name", "delimiter", "header",
                            F.posexplode(_data_lines(F.col("text"))).alias("_i", "_line"))
    values = F.transform(_split_fields(F.col("_line"), F.col("delimiter")), null_token)
    return exploded.select("file_id", "user_id", "file_name", "header",
                           (F.col("_i") + 1).cast("int").alias("line_no"), values.alias("values"))


def fields_map(header: Column | str = "header", values: Column | str = "values") -> Column:
    """A line's values keyed by header name.

    Missing values are null, values without a header are dropped, and a
    header name that repeats keeps its first column.
    """
    h = F.col(header) if isinstance(header, str) else header
    pairs = F.zip_with(h, values, lambda k, v: F.struct(k.alias("key"), v.alias("value")))
    first = F.filter(pairs, lambda e, i: e["key"].isNotNull() & (F.array_position(h, e["key"]) == i + 1))
    return F.map_from_entries(first)


def csv_scan(uploads: DataFrame) -> DataFrame:
    """``file_id, line_no, fields``: each data line keyed by its file's header."""
    return csv_lines(uploads).select("file_id", "line_no", fields_map().alias("fields"))


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for file_id, name, data in zip(batch["file_id"], batch["file_name"], batch["content"]):
            try:
                cells = read_first_sheet(bytes(data), name or "")
            except WorkbookError:
                continue
            headers = {col: plain_number(number) if text is None else text
                       for row, col, text, number in cells if row == 1}
            out += [(int(file_id), row - 1, col, headers.get(col), text, number)
                    for row, col, text, number in cells if row > 1]
        yield pd.DataFrame(out, columns=[f.name for f in CELL_SCHEMA.fields])


def excel_scan(uploads: DataFrame) -> DataFrame:
    """One row per filled cell below the header row of accepted workbooks, with its column's header.

    ``line_no`` is the sheet row minus one.  Each file is decoded once, on the
    executors; a file that does not open as a workbook gives no cells, exactly
    as validation rejects it.
    """
    ship_package(uploads.sparkSession)
    books = uploads.filter(extension("file_name").isin(*WORKBOOK_EXTENSIONS)).select(
        "file_id", "file_name", "content")
    return books.mapInPandas(_cells, CELL_SCHEMA)


BOOK_TYPE = StructType([
    StructField("error", StringType()), StructField("header", ArrayType(StringType())),
    StructField("data_rows", LongType()),
    StructField("lines", ArrayType(StructType([
        StructField("line_no", IntegerType()), StructField("values", ArrayType(StringType()))])))])
BOOK_ARROW = pa.struct([
    ("error", pa.string()), ("header", pa.list_(pa.string())), ("data_rows", pa.int64()),
    ("lines", pa.list_(pa.struct([("line_no", pa.int32()), ("values", pa.list_(pa.string()))])))])


@F.arrow_udf(BOOK_TYPE)
def book_content(content: pa.Array, file_name: pa.Array) -> pa.Array:
    """Header and data lines of each workbook, or the reason why it can't be read."""
    found = []
    for data, name in zip(content, file_name):
        try:
            cells = read_first_sheet(data.as_py(), name.as_py() or "")
        except WorkbookError as exc:
            found.append({"error": str(exc)})
            continue
        rows: dict[int, dict[int, str]] = {}
        for row, col, text, number in cells:
            rows.setdefault(row, {})[col] = plain_number(number) if text is None else text
        header = dict(sorted(rows.pop(1, {}).items()))
        lines = [{"line_no": row - 1, "values": [None if (v := line.get(col)) in NULL_TOKENS else v for col in header]}
                 for row, line in sorted(rows.items()) if header]
        found.append({"header": list(header.values()), "data_rows": len(rows), "lines": lines})
    return pa.array(found, BOOK_ARROW)


def upload_files(uploads: DataFrame) -> DataFrame:
    """Every upload decoded once: ``file_id, user_id, file_name, error, header, data_rows, lines``.

    ``error`` says why a file is rejected; then the other columns are null.
    ``lines`` holds ``line_no`` and the values in header order.
    """
    ship_package(uploads.sparkSession)
    who = ["file_id", "user_id", "file_name"]
    ext = F.coalesce(extension("file_name"), F.lit(""))
    csv = csv_files(uploads)
    lines = F.transform(_data_lines(F.col("text")), lambda line, i: F.struct(
        (i + 1).cast("int").alias("line_no"),
        F.transform(_split_fields(line, F.col("delimiter")), null_token).alias("values")))
    csv = csv.select(*who, F.lit(None).cast("string").alias("error"), "header",
                     F.size(_data_lines(F.col("text"))).cast("bigint").alias("data_rows"), lines.alias("lines"))
    books = (uploads.filter(ext.isin(*WORKBOOK_EXTENSIONS)).withColumn("_b", book_content("content", "file_name"))
             .select(*who, "_b.error", "_b.header", "_b.data_rows", "_b.lines"))
    refused = (uploads.withColumn("error", _text_error(ext)).filter(F.col("error").isNotNull())
               .select(*who, "error", *[F.lit(None).cast(t).alias(c) for c, t in csv.dtypes[4:]]))
    return csv.unionByName(books).unionByName(refused)


def upload_lines(uploads: DataFrame) -> DataFrame:
    """``file_id, line_no, header, values`` of every accepted CSV and workbook upload."""
    return _exploded(upload_files(uploads), "header", lines="lines")


def _exploded(files: DataFrame, *keep: str, lines: str) -> DataFrame:
    # The outer form spares a check for empty arrays, which would decode each file twice.
    return (files.select("file_id", *keep, F.explode_outer(lines).alias("_l")).filter(F.col("_l").isNotNull())
            .select("file_id", *keep, "_l.*"))


def _role_column(header: Column, role: str) -> Column:
    candidates = F.array(*[F.lit(h) for h in ROLE_HEADERS[role]])
    return F.try_element_at(F.filter(candidates, lambda c: F.array_contains(header, c)), F.lit(1))


def mapped_files(files: DataFrame) -> DataFrame:
    """Add ``missing_role`` and ``mapped`` to decoded files.

    ``mapped`` holds each line's ``line_no, item_id, date_text, volume_text,
    revenue_text``; it is empty for a file that lacks a role.
    """
    at = {r: F.array_position("header", _role_column(F.col("header"), r)).cast("int") for r in ROLE_HEADERS}
    files = files.withColumns({f"_{r}": place for r, place in at.items()})
    missing = F.greatest(*[F.col(f"_{r}").isNull() for r in ROLE_HEADERS])
    names = {"id": "item_id", "date": "date_text", "volume": "volume_text", "revenue": "revenue_text"}
    lines = F.transform("lines", lambda line: F.struct(line["line_no"].alias("line_no"), *[
        F.try_element_at(line["values"], F.col(f"_{r}")).alias(n) for r, n in names.items()]))
    return (files.withColumn("missing_role", missing)
            .withColumn("mapped", F.when(~F.col("missing_role"), lines)).drop(*[f"_{r}" for r in ROLE_HEADERS]))


def map_columns(uploads: DataFrame) -> DataFrame:
    """``file_id, line_no, item_id, date_text, volume_text, revenue_text``.

    Files lacking a role give no rows; other columns are dropped.
    """
    return _exploded(mapped_files(upload_files(uploads)), lines="mapped")


def parse_date_text(text: Column) -> Column:
    """Midnight of a ``yyyy-MM-dd`` or ``dd.MM.yyyy`` date; null when it fits neither."""
    iso = F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).cast("int"), F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"), F.lit(0), F.lit(0), F.lit(0))
    dotted = F.try_make_timestamp_ntz(
        F.substring(text, 7, 4).cast("int"), F.substring(text, 4, 2).cast("int"),
        F.substring(text, 1, 2).cast("int"), F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(DATE_ISO), iso).when(text.rlike(DATE_DOTTED), dotted)


def parse_number_text(text: Column) -> Column:
    """A plain decimal number (optional minus, digits, optional dot and digits)."""
    return F.when(text.rlike(NUMBER), text.cast("double"))


def typed_files(uploads: DataFrame) -> DataFrame:
    """Decoded files with each line's typed values in ``typed``.

    A file is checked as a whole before its lines are taken apart, so no
    shuffle is needed to reject it for one bad value.
    """
    def line(m: Column) -> Column:
        ts, volume, revenue = (parse_date_text(m["date_text"]), parse_number_text(m["volume_text"]),
                               parse_number_text(m["revenue_text"]))
        bad_number = ((m["volume_text"].isNotNull() & volume.isNull())
                      | (m["revenue_text"].isNotNull() & revenue.isNull()))
        return F.struct(m["line_no"].alias("line_no"), m["item_id"].alias("item_id"), ts.alias("ts"),
                        volume.alias("volume"), revenue.alias("revenue"),
                        (m["date_text"].isNotNull() & ts.isNull()).alias("bad_date"), bad_number.alias("bad_number"))

    return mapped_files(upload_files(uploads)).withColumn("typed", F.transform("mapped", line)).drop("mapped")


def stored_files(uploads: DataFrame) -> DataFrame:
    """:func:`typed_files`, written to the shared work folder and read back.

    A filter on decoded files would be pushed below the decoding, with all its
    expressions, and work the header out again for every line.
    """
    path = work_dir(uploads.sparkSession, "uploads")
    typed_files(uploads).write.parquet(path)
    return uploads.sparkSession.read.parquet(path)


def parse_dates(uploads: DataFrame) -> DataFrame:
    """``file_id, line_no, ts`` of files whose every date text parses."""
    good = stored_files(uploads).filter(~F.exists("typed", lambda t: t["bad_date"]))
    return _exploded(good, lines="typed").select("file_id", "line_no", "ts")


def parse_numbers(uploads: DataFrame) -> DataFrame:
    """``file_id, line_no, volume, revenue`` of files whose every number parses."""
    good = stored_files(uploads).filter(~F.exists("typed", lambda t: t["bad_number"]))
    return _exploded(good, lines="typed").select("file_id", "line_no", "volume", "revenue")


def _bad(line: Column) -> Column:
    return line["bad_date"] | line["bad_number"]


def canonical_rows(uploads: DataFrame) -> DataFrame:
    """Typed ``file_id, line_no, item_id, ts, volume, revenue`` of fully readable files."""
    good = stored_files(uploads).filter(~F.exists("typed", _bad))
    return _exploded(good, lines="typed").select("file_id", "line_no", "item_id", "ts", "volume", "revenue")


def quarantine(uploads: DataFrame) -> DataFrame:
    """Accepted uploads with data lines that cannot be analysed: a missing role or unreadable values."""
    bad = F.filter(F.coalesce("typed", F.array()), _bad)
    files = stored_files(uploads).filter(F.size("lines") > 0)
    return (files.withColumn("_bad", bad).filter(F.col("missing_role") | (F.size("_bad") > 0))
            .select("file_id", "missing_role", F.size("_bad").cast("bigint").alias("bad_lines"),
                    F.array_min(F.transform("_bad", lambda t: t["line_no"])).alias("first_bad_line")))
