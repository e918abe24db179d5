"""Tables published under the names that users query, and accounts split over several ids."""

from __future__ import annotations

import os

from tests.helpers import spark_rows
from tillroll import jobs


def test_published_tables(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    found = spark_rows(jobs.publish_named_tables(spark, data_dir))
    assert len(found) == 103 and len({r[:3] for r in found}) == 103
    profile = {r[:3]: r[3:] for r in found}
    raw = jobs.raw_quality_profile(spark, data_dir).first()
    lines = spark.read.parquet(f"{data_dir}/order_lines.parquet")
    assert profile["RAW", "RAW_TRANSACTIONS", "customer_id"] == (raw.total, lines.filter("customer_id IS NULL").count())
    assert profile["ANALYTICS", "DIM_DATE", "is_weekend"] == (761, 0)
    sold = spark.sql("SELECT count(*) AS n, count(date_key) AS dated FROM analytics.fact_sales").first()
    assert profile["ANALYTICS", "FACT_SALES", "date_key"] == (sold.n, sold.n - sold.dated)
    assert spark_rows(jobs.publish_named_tables(spark, data_dir)) == found
