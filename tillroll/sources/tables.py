"""Parquet tables of a data folder.

Each table lives at ``<data_dir>/<name>.parquet``.  Reads are lazy: Catalyst
prunes the columns an operator never touches and pushes its filters into the
Parquet scan, so a two-column breakdown reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed purchase feed, one row per delivered purchase record."""
    return read_table(spark, data_dir, "purchases")


def read_purchase_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV drop files, one row per text line (file_name, line_no, line)."""
    return read_table(spark, data_dir, "purchase_files")


def read_saved_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved dashboard selections, one row per selected value."""
    return read_table(spark, data_dir, "saved_filters")


def read_page_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved single-value page slices."""
    return read_table(spark, data_dir, "page_slices")


def read_store_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which store rang up each purchase, one row per receipt."""
    return read_table(spark, data_dir, "store_receipts")
