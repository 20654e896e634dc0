"""Each query with reference SQL equals that SQL run by DuckDB over the same tables."""

import os

import pytest

from wakewatch.plans import catalog
from compare import duckdb_rows, same_rows
from wakewatch.plans.reference_sql import REFERENCE_SQL

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_equals_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    cols, ref = duckdb_rows(REFERENCE_SQL[name], path)
    got = [tuple(r) for r in getattr(catalog, name)(spark, path).select(*cols).collect()]
    ok, extra, missing = same_rows(got, ref)
    assert ok, f"only in Spark: {extra}; only in reference: {missing}"
