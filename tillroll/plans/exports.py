"""Publishing the dashboard extracts as CSV datasets.

Three datasets: the customer dimension (largest revenue first), the segment
summary, and the sales with current segments. Each is written whole with a
header and read back with the same schema to report what was written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import reports
from tillroll.sources.csv_files import read_csv, write_csv


def export_dashboard_extracts(
    spark: SparkSession, dim_customer: DataFrame, sales: DataFrame, out_dir: str
) -> DataFrame:
    """Write the extracts under ``out_dir`` and report dataset, rows and columns written."""
    extracts = {
        "dim_customer": reports.export_customers(dim_customer),
        "segment_summary": reports.export_segment_summary(dim_customer),
        "fact_sales": sales,
    }
    report = None
    for name, df in extracts.items():
        path = os.path.join(out_dir, name)
        write_csv(df, path)
        back = read_csv(spark, path, df.schema)
        part = back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"),
            F.col("row_count").cast("bigint"),
            F.lit(len(back.columns)).cast("int").alias("column_count"),
        )
        report = part if report is None else report.unionByName(part)
    return report
