"""A failed build or write leaves an outside database as it was."""

import pytest

from martforge.plans.star_schema import Mart, Target, build_star_schema
from martforge.sinks.warehouse import connection, overwrite_table, rename_statements
from martforge.sources.warehouse import read_table
from tests.test_configured_mart import OPTIONS, database

BROKEN = "SELECT CAST(raise_error('stop') AS BIGINT) AS id FROM NEW_DIM"


def tables(spark, url):
    with connection(spark, url, OPTIONS) as found:
        rows, names = found.getMetaData().getTables(None, "M", None, None), []
        while rows.next():
            names.append(rows.getString("TABLE_NAME").lower())
        return sorted(names)


def test_a_failed_write_keeps_the_old_rows(spark):
    url = database(spark, "kept", "m")
    overwrite_table(spark.range(3), "m.things", jdbc_url=url, options=OPTIONS)
    broken = spark.range(9).selectExpr("IF(id = 8, CAST(raise_error('stop') AS BIGINT), id) AS id")
    with pytest.raises(Exception, match="stop"):
        overwrite_table(broken, "m.things", jdbc_url=url, options=OPTIONS)
    assert read_table(spark, "m.things", url, OPTIONS).count() == 3
    overwrite_table(spark.range(5), "m.things", jdbc_url=url, options=OPTIONS)
    assert read_table(spark, "m.things", url, OPTIONS).count() == 5


def test_tables_of_a_build_appear_together_or_not_at_all(spark, tmp_path):
    url = database(spark, "together", "m")
    n = {"rows": 2}
    mart = Mart(str(tmp_path), "m", jdbc_url=url, jdbc_options=OPTIONS, views={"FEED": lambda: spark.range(n["rows"])})

    def build(fact_sql):
        targets = [Target("NEW_DIM", 1, ["FEED"], "m.new_dim", "SELECT id FROM FEED"), Target("NEW_FCT", 2, ["NEW_DIM"], "m.new_fct", fact_sql)]
        return [r.status for r in build_star_schema(spark, targets, mart, "2024-02-01").collect()]

    def stored():
        return [read_table(spark, f"m.{name}", url, OPTIONS).count() for name in ("new_dim", "new_fct")]

    assert build("SELECT id FROM NEW_DIM") == ["Succeed", "Succeed"] and stored() == [2, 2]
    n["rows"] = 7
    assert build(BROKEN) == ["Succeed", "Failed"] and stored() == [2, 2]
    assert build("SELECT id FROM NEW_DIM") == ["Succeed", "Succeed"] and stored() == [7, 7]
    assert tables(spark, url) == ["new_dim", "new_fct"]


def test_renames_are_written_for_each_database():
    renames = [("m.a", "m.a_old"), ("m.a_new", "m.a")]
    assert rename_statements("jdbc:mysql://host/db", renames) == ["RENAME TABLE m.a TO m.a_old, m.a_new TO m.a"]
    assert rename_statements("jdbc:redshift://host/db", renames) == ["ALTER TABLE m.a RENAME TO a_old", "ALTER TABLE m.a_new RENAME TO a"]
