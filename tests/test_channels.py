"""Segments over all channels against SQL over the tables of each."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.helpers import normalise, spark_rows
from tillroll import jobs
from tillroll.operators.reference_sql import reference_sql
from tillroll.schemas import RAW_COLUMNS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_channels(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    for table in ("order_lines", "club_lines", "line_events", "excluded_codes"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    con.register("uploaded", jobs.ingest_raw_csv(spark, data_dir).toArrow())
    columns = ", ".join(RAW_COLUMNS)
    events = f"SELECT {', '.join(f'any_value({c}) AS {c}' for c in RAW_COLUMNS)} FROM line_events GROUP BY event_id"
    con.execute(f"CREATE TABLE combined AS SELECT {columns} FROM order_lines UNION ALL SELECT {columns} FROM uploaded UNION ALL SELECT {columns} FROM club_lines UNION ALL {events}")
    everywhere = con.execute(reference_sql("dim_customer").replace("FROM order_lines", "FROM combined")).fetchall()
    orders = con.execute(reference_sql("dim_customer")).fetchall()
    expected = {r[0]: (r[8], r[-1], dict((o[0], o[-1]) for o in orders).get(r[0]), dict((o[0], o[8]) for o in orders).get(r[0], 0)) for r in everywhere}
    found = jobs.all_channel_segments(spark, data_dir).collect()
    assert normalise((r.customer_id, r.total_revenue, r.segment_label, r.orders_segment_label, r.orders_revenue) for r in found) == normalise((c, *v) for c, v in expected.items())
    assert all(r.orders_revenue + r.upload_revenue + r.feed_revenue + r.club_revenue == r.total_revenue for r in found)
    assert all(sum(getattr(r, f"{name}_revenue") for r in found) > 0 for name in ("orders", "upload", "feed", "club"))
    assert len(spark_rows(jobs.all_channel_segments(spark, data_dir))) == len(found)
