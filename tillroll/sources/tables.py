"""Reading the input tables: one Parquet dataset per table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import RAW_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return os.path.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of ``data_dir``; columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order-line table with its eight columns in their usual order."""
    return read_table(spark, data_dir, "order_lines").select(*RAW_COLUMNS)


def club_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of the reorder club, with the columns of the raw order lines."""
    return read_table(spark, data_dir, "club_lines").select(*RAW_COLUMNS)


def line_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines delivered one at a time by the feed, with event id and arrival time."""
    return read_table(spark, data_dir, "line_events")


def excluded_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-product stock codes."""
    return read_table(spark, data_dir, "excluded_codes")


def segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM segment rules."""
    return read_table(spark, data_dir, "segment_rules")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded CSV files, one row per text line."""
    return read_table(spark, data_dir, "csv_lines")
