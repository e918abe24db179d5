"""Each query with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from tests.helpers import duckdb_rows, spark_rows
from tillroll import jobs
from tillroll.operators.reference_sql import available, reference_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    want = duckdb_rows(reference_sql(name), data_dir)
    assert len(got) == len(want)
    assert got == want
