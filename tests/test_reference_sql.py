"""Reports compared with their DuckDB reference SQL over the sf0.01 tables."""

import glob
import os

import duckdb
import pytest

from martforge.plans import catalog, sql
from tests.compare import assert_same


@pytest.fixture(scope="module")
def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sql.names())
def test_report_matches_reference_sql(spark, root, duck, name):
    df = catalog.report(name)(spark, root)
    assert_same(df, duck, sql.text(name))
