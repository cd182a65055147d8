"""Upload jobs over a folder holding the ``upload_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import work_dir
from shelfcast.sources import landing
from shelfcast.sources import uploads as up
from shelfcast.sources.tables import read_table


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_files")


def validate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each upload by extension and a test read."""
    return up.validate_files(_uploads(spark, folder)).select("file_id", "file_name", "ok", "error")


def detect_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    """Separator and header width of each accepted CSV upload."""
    return up.detect_delimiter(_uploads(spark, folder))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of accepted CSV uploads keyed by header name."""
    return up.csv_scan(_uploads(spark, folder))


def excel_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Filled cells below the header row of accepted workbooks."""
    return up.excel_scan(_uploads(spark, folder))


def map_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The four analysis roles of each accepted upload, as raw texts."""
    return up.map_columns(_uploads(spark, folder))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly parsed dates of uploads whose every date reads."""
    return up.parse_dates(_uploads(spark, folder))


def parse_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly parsed volumes and revenues of uploads whose every number reads."""
    return up.parse_numbers(_uploads(spark, folder))


def quarantine_bad_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted uploads that cannot be analysed, and why."""
    return up.quarantine(_uploads(spark, folder))


def ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Land every accepted upload as a dataset; return the manifest rows."""
    root = work_dir(spark, "landing")
    uploads = _uploads(spark, folder)
    landing.ingest(uploads, root)
    return landing.read_manifest(spark, root).select(
        "file_id", "user_id", "file_name", "dataset_id", "file_path", "data_rows", "columns_found")


def canonical_upload_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed four-column rows of fully readable uploads, landed per upload."""
    path = work_dir(spark, "canonical")
    return landing.land_canonical(_uploads(spark, folder), path).select(
        "file_id", "line_no", "item_id", "ts", "volume", "revenue")


def open_upload(spark: SparkSession, folder: str) -> DataFrame:
    """The latest dataset of the first user who has one, opened as a table with all its columns.

    All uploads are landed as datasets of their owners first.
    """
    root = work_dir(spark, "landing")
    uploads = _uploads(spark, folder)
    landing.ingest(uploads, root)
    first = landing.read_manifest(spark, root).agg(F.min("user_id")).first()[0]
    mine = landing.user_datasets(spark, root, first)
    latest = mine.join(uploads.select("file_id", "received_at"), "file_id").agg(
        F.max_by("dataset_id", F.struct("received_at", "file_id"))).first()[0]
    return landing.open_dataset(spark, root, first, latest).select("file_id", "line_no", "fields")
