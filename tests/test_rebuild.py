"""From CSV files to customers: bad lines cost only themselves, and how lines lie in files doesn't matter."""

from __future__ import annotations

import uuid

from tillroll import config, jobs
from tillroll.operators import rfm, staging
from tillroll.schemas import RAW_SCHEMA
from tillroll.sources.csv_upload import HEADER
from tillroll.storage import warehouse_root

GOOD = [f"i{n},p{n % 3},\"MUG, {n}\",{n % 4 + 1},2011-0{n % 9 + 1}-05 10:00:00,{n % 7 + 1}.50,c{n % 8},France" for n in range(60)]
# Made-up bad lines: too short, another date format, and one of a megabyte.
BAD = {"i1,p1": "field_count", "i2,p1,MUG,1,1/5/2011 9:00,1.00,c1,France": "bad_timestamp", "x" * 1_000_000: "field_count"}


def _rebuild(spark, tmp_path, files):
    folder = tmp_path / uuid.uuid4().hex
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_bytes("".join(line + "\n" for line in lines).encode())
    prefix = f"t{uuid.uuid4().hex}"
    customers = jobs.rebuild_from_csv_files(spark, str(folder), config.EXCLUDED_CODES, prefix)
    return sorted(map(tuple, customers.collect())), prefix


def test_files_to_customers(spark, tmp_path):
    bad = list(BAD)
    whole = {"a.csv": ["\ufeff" + HEADER, *GOOD[:30], *bad, ""], "b.csv": [f"{HEADER}\r", *[f"{line}\r" for line in GOOD[30:]], HEADER]}
    # A file that begins with a record, one that ends in the middle, and a header with a mark inside.
    cut = {"z.csv": GOOD[:11], "y.csv": [*bad[:1], *GOOD[11:40]], "x.csv": [*GOOD[40:], *bad[1:], "\ufeff" + HEADER]}
    customers, prefix = _rebuild(spark, tmp_path, whole)
    again, _ = _rebuild(spark, tmp_path, cut)
    assert customers == again and len(customers) == 8

    rejects = {r.line: (r.file_name, r.reason) for r in spark.table(f"{prefix}_raw.csv_rejects").collect()}
    assert rejects == {line: ("a.csv", reason) for line, reason in BAD.items()}
    raw = spark.table(f"{prefix}_raw.raw_transactions")
    assert raw.count() == len(GOOD) and raw.schema.simpleString() == RAW_SCHEMA.simpleString()
    purchases = staging.stg_purchases(staging.stg_transactions(raw, config.EXCLUDED_CODES))
    assert customers == sorted(map(tuple, rfm.dim_customer(purchases).collect()))
    extract = spark.read.option("header", True).csv(f"{warehouse_root(spark)}/{prefix}_exports/dashboard/fact_sales")
    assert extract.count() == len(GOOD) and extract.columns[0] == "invoice_id"
