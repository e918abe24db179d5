"""Comparison helpers: results as sorted lists of normalised tuples."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list[tuple]:
    return normalise(tuple(r) for r in df.collect())


def duckdb_rows(sql: str, data_dir: str, tables=("order_lines", "excluded_codes", "line_events", "csv_lines", "segment_rules", "club_lines")) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return normalise(con.execute(sql).fetchall())
