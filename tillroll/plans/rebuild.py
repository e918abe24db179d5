"""The whole pipeline from CSV files to segmented customers and dashboard extracts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tillroll import config
from tillroll.operators import reports
from tillroll.plans.exports import export_dashboard_extracts
from tillroll.plans.layers import materialize_layers
from tillroll.schemas import RAW_COLUMNS
from tillroll.sources import csv_upload


def rebuild_from_files(
    spark: SparkSession,
    paths: str | list[str],
    excluded: Iterable[str],
    put: Callable[[DataFrame, str, str], DataFrame],
    export_dir: str,
    as_of: dt.date = config.AS_OF,
) -> DataFrame:
    """Load CSV files, rebuild every layer from them, write the extracts, and return the customers.

    ``put(rows, layer, table)`` replaces a table and returns it as stored. Lines that are no
    valid record go to ``csv_rejects`` with their file and the reason. Neither the order of
    the files nor a cut between two lines of a file changes a table.
    """
    classified = csv_upload.classify_lines(csv_upload.file_lines(spark, paths))
    put(csv_upload.rejected_lines(classified), config.RAW_LAYER, "csv_rejects")
    raw = csv_upload.accepted_records(classified).select(*RAW_COLUMNS)
    stored = materialize_layers(spark, raw, excluded, put, as_of)
    customers = stored["DIM_CUSTOMER"]
    export_dashboard_extracts(spark, customers, reports.export_sales(stored["FACT_SALES"], customers), export_dir)
    return customers
