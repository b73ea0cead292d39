"""Each query with a DuckDB statement of its result returns the same rows on the test tables."""

import pytest

from compare import duckdb_rows, spark_rows, table_paths
from conftest import data_dir
from epistle.operators import expected_sql, expected_sql_names
from epistle.plans import jobs

NAMES = expected_sql_names()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    want = duckdb_rows(expected_sql(name), table_paths(root), df.columns)
    got = spark_rows(df)
    assert len(got) == len(want)
    assert got == want
