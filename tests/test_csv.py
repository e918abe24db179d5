"""CSV uploads: parsing rules, rejections, and exact round trips of extracts."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.sources import csv_files, csv_upload
from tillroll.schemas import CSV_LINE_SCHEMA, RAW_SCHEMA

HEADER = "invoice,stockcode,description,quantity,invoicedate,price,customer_id,country"

# Made-up upload lines covering quoting, CR endings, a BOM and bad records.
LINES = [
    ("a.csv", 1, "\ufeff" + HEADER + "\r"),
    ("a.csv", 2, '1001,A1,"MUG, 7"" SIZE",2,2011-12-04 09:30:00,1.00, 123,France\r'),
    ("a.csv", 3, '1002,A1,"",,,,,'),
    ("a.csv", 4, ""),
    ("a.csv", 5, HEADER),
    ("a.csv", 6, "1003,A1,MUG,12x,2011-12-04 09:30:00,1.00,1,UK"),
    ("a.csv", 7, "1004,A1,MUG,1,12/4/2011 9:30,1.00,1,UK"),
    ("a.csv", 8, "1005,A1,MUG,1,2011-12-04 09:30:00,0.001,1,UK"),
    ("a.csv", 9, "1006,A1,MUG,1,2011-12-04 09:30:00,1.00,1"),
    ("a.csv", 10, "1007,A1,MUG,1,2011-02-30 09:30:00,1.00,1,UK"),
    ("a.csv", 11, "1008,A1,MUG,-2,2011-12-04 09:30:00,-1.5,1,UK,extra"),
    ("a.csv", 12, "1009,A1,MUG,-2,2011-12-04 09:30:00,-1.5,1,UK"),
    ("b.csv", 1, "wrong,header"),
    ("b.csv", 2, "1010,A1,MUG,1,2011-12-04 09:30:00,1.00,1,UK"),
]


def test_upload_parsing(spark):
    lines = spark.createDataFrame(LINES, CSV_LINE_SCHEMA)
    classified = csv_upload.classify_lines(lines)
    rows = csv_upload.accepted_records(classified).collect()
    # The first line is the header, also a wrong one; it costs no record after it.
    assert [r.invoice for r in rows if r.file_name == "b.csv"] == ["1010"]
    accepted = {r.line_no: r for r in rows if r.file_name == "a.csv"}
    assert sorted(accepted) == [2, 3, 12]
    r2 = accepted[2]
    assert r2.description == 'MUG, 7" SIZE'
    assert r2.customer_id == " 123" and r2.country == "France"
    assert r2.invoicedate == dt.datetime(2011, 12, 4, 9, 30) and r2.price == Decimal("1.00")
    r3 = accepted[3]
    assert r3.description == "" and r3.quantity is None and r3.customer_id is None
    assert accepted[12].quantity == -2 and accepted[12].price == Decimal("-1.50")
    reasons = {(r.file_name, r.line_no): r.reason for r in csv_upload.rejected_lines(classified).collect()}
    assert reasons == {
        ("a.csv", 6): "bad_quantity",
        ("a.csv", 7): "bad_timestamp",
        ("a.csv", 8): "bad_price",
        ("a.csv", 9): "field_count",
        ("a.csv", 10): "bad_timestamp",
        ("a.csv", 11): "field_count",
    }
    assert [tuple(r) for r in csv_upload.wrong_headers(classified).collect()] == [("b.csv", "wrong,header")]
    summary = {(r.file_name, r.reason): (r.rejected_lines, r.first_line_no) for r in csv_upload.reject_summary(csv_upload.rejected_lines(classified)).collect()}
    assert summary[("a.csv", "bad_timestamp")] == (2, 7)


def _parsed(spark, *lines):
    """Each line's number of fields, fields and reason, as a line in the middle of a file."""
    rows = spark.createDataFrame([("a.csv", i, line) for i, line in enumerate(lines, 2)], CSV_LINE_SCHEMA)
    return [(r.n_fields, r.fields, r.reason) for r in csv_upload.classify_lines(rows).orderBy("line_no").collect()]


def test_very_long_lines_cost_only_themselves(spark):
    """Fields of a megabyte, full of quotes, commas or both (made up)."""
    good = "1,A1,MUG,1,2011-12-04 09:30:00,1.00,1,UK"
    million = 1_000_000
    text = '""' * (million // 2)
    found = _parsed(spark, good, f'1,A1,"{text}",1,2011-12-04 09:30:00,1.00,1,UK', '"' * (million + 1), "," * million, '"a,' * (million // 3), '"",' * (million // 3), good)
    assert found[0] == found[-1] == (8, good.split(","), None)
    assert found[1][0] == 8 and found[1][1][2] == '"' * (million // 2) and found[1][2] is None
    assert [reason for *_, reason in found[2:-1]] == ["field_count"] * 4
    assert found[3][0] == million + 1


def test_quotes_and_line_separators(spark):
    """Quotes enclose a whole field or are plain text; characters that end lines elsewhere end no value here."""
    rest = "1,2011-12-04 09:30:00,1.00,1,UK"
    found = _parsed(spark, f'1,a"b,"x\u2028,\u0085""y""",{rest}', f'1,"a"b,"a" ,{rest}', "1,A,B,1\u2028,2011-12-04 09:30:00,1.00,1,UK", "1,A,B,1,2011-12-04 09:30:00\u0085,1.00,1,UK", "1,A,B,1,2011-12-04 09:30:00,1.00\u2029,1,UK", f'1,"",,{rest}')
    assert found[0][1][1:3] == ['a"b', 'x\u2028,\u0085"y"'] and found[1][1][1:3] == ['"a"b', '"a" ']
    assert [reason for *_, reason in found] == [None, None, "bad_quantity", "bad_timestamp", "bad_price", None]
    assert found[5][1][1:3] == ["", None]


def test_extract_round_trip_keeps_values(spark):
    rows = [
        ("1001", "A1", " RED MUG ", 2, dt.datetime(2011, 12, 4, 9, 30), Decimal("1.00"), "", "France"),
        ("1001", "A1", " RED MUG ", 2, dt.datetime(2011, 12, 4, 9, 30), Decimal("1.00"), "", "France"),
        (None, 'B"2', "MUG, 7\" SIZE", None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    path = tempfile.mkdtemp(prefix="tillroll-csv-") + "/extract"
    csv_files.write_csv(df, path)
    back = csv_files.read_csv(spark, path, RAW_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert back.filter(F.col("customer_id") == "").count() == 2
