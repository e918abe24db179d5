"""Named tables: switched only after a complete write, readable by name."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tillroll import jobs
from tillroll.plans.layers import LAYER_TABLES
from tillroll.storage import publish_table, schema_name, source_tag


def test_layers_are_named_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    counts = {r.table_name: r.row_count for r in jobs.refresh_all_layers(spark, data_dir).collect()}
    for label, layer, table in LAYER_TABLES:
        assert spark.table(f"{schema_name(spark, data_dir, layer)}.{table}").count() == counts[label]


def test_failed_write_leaves_the_table(spark):
    first = publish_table(spark.range(3), "storage_test", "numbers")
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        publish_table(broken, "storage_test", "numbers")
    assert spark.table("storage_test.numbers").count() == 3
    publish_table(spark.range(7), "storage_test", "numbers")
    assert spark.table("storage_test.numbers").count() == 7
    # A frame of the earlier version still reads its own rows.
    assert first.count() == 3


def test_source_tag_of_a_uri_does_not_depend_on_the_working_folder(monkeypatch):
    before = source_tag("hdfs://nodes/shop")
    monkeypatch.chdir(tempfile.gettempdir())
    assert source_tag("hdfs://nodes/shop") == before


def test_csv_files_with_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-csv-")
    # Made-up file: byte-order mark, carriage returns, a quoted comma and a bad quantity.
    text = (
        "\ufeffinvoice,stockcode,description,quantity,invoicedate,price,customer_id,country\r\n"
        '1001,A1,"MUG, RED",2,2011-12-04 09:30:00,1.00,12,France\r\n'
        "1002,A1,MUG,two,2011-12-04 09:30:00,1.00,12,France\r\n"
        "\r\n"
        "1003,A2,,1,,0.5,,\r\n"
    )
    with open(os.path.join(folder, "lines.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    loaded = jobs.load_csv_files(spark, folder, "csv_test")
    assert [(r.invoice, r.description, r.quantity) for r in loaded.orderBy("invoice").collect()] == [
        ("1001", "MUG, RED", 2),
        ("1003", None, 1),
    ]
    assert spark_rows(spark.table("csv_test.raw_transactions")) == spark_rows(loaded)
    rejects = spark.table("csv_test.csv_rejects").collect()
    assert [(r.file_name, r.reason) for r in rejects] == [("lines.csv", "bad_quantity")]
