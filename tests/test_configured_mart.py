"""Configured sources in files and a database, built into a warehouse outside the session."""

import datetime as dt
from decimal import Decimal

import pytest

from martforge.operators import online_feed
from martforge.plans import mart_jobs, staging
from martforge.plans.star_schema import Mart, configured_targets, described_transactions
from martforge.sinks.audit_log import AuditLog
from martforge.sources.drop_folder import read_pipe_csv
from martforge.sources.pipe_text import parse_lines
from martforge.tables import Tables

OPTIONS = {"user": "clerk", "password": "made-up", "pushDownPredicate": "false"}


def database(spark, name, schema):
    url = f"jdbc:derby:memory:{name};create=true"
    connection = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url, "clerk", "made-up")
    connection.createStatement().execute(f"CREATE SCHEMA {schema}")
    connection.close()
    return url


def test_files_and_a_database_become_a_mart_in_another_database(spark, tmp_path):
    for folder in ("landing", "drop"):
        (tmp_path / folder).mkdir()
    (tmp_path / "landing" / "consumers_20240107.csv").write_text(
        "consumer_id|consumer_name|segment|email|city|registered_on|child_id|child_name|child_birth_date\n"
        '1|"Ann ""A"" Lee"|gold||"Cork"|2024-01-02|11|Bo|2020-02-02\n'
    )
    (tmp_path / "drop" / "OL_TXN_20240107.psv").write_text("5;1;2024-01-06;1,50;EUR;;\n6;;2024-01-06;2.00;EUR;;\n")
    shop = database(spark, "shop", "retail")
    when = dt.datetime(2024, 1, 5, 12)
    spark.createDataFrame(
        [(7, 1, "S1", when, Decimal("3.25"), "COMPLETED")],
        "app_transaction_id long, consumer_id long, store_code string, txn_ts timestamp, amount decimal(12,2), txn_status string",
    ).write.jdbc(shop, "retail.store_txn", properties=OPTIONS)
    sources = spark.createDataFrame(
        [
            ("OL", 1, "remote_csv", f"{tmp_path}/drop", "OL_TXN_*.psv", ";", False, True),
            ("SB", 2, "jdbc", shop, "retail.store_txn", "", False, True),
            ("GONE", 3, "jdbc", "jdbc:derby:memory:gone", "x.y", "", False, True),
            ("1CP", 4, "object_csv", f"{tmp_path}/landing", "consumers_*.csv", "|", True, True),
        ],
        "source_name string, list_pos int, kind string, location string, object_name string, delimiter string, "
        "has_header boolean, enabled boolean",
    )
    targets = spark.createDataFrame(
        [("REGIS_DIM", 1, ["1CP"], "m.regis_dim"), ("CHILD_DIM", 2, ["1CP"], "m.child_dim"),
         ("RTL_TXN_FCT", 3, ["OL", "SB", "REGIS_DIM", "child_dim"], "m.rtl_txn_fct")],
        "target_name string, list_pos int, inputs array<string>, table_name string",
    )
    audit = AuditLog(spark, f"{tmp_path}/audit")
    mart = Mart(f"{tmp_path}/staging", "m", audit, jdbc_url=database(spark, "warehouse", "m"), jdbc_options=OPTIONS)
    staged, built = mart_jobs.build_configured_mart(
        spark, sources, targets, mart, jdbc_options={"SB": OPTIONS, "GONE": OPTIONS}
    )
    assert [r.status for r in staged.collect()] == ["Succeed", "Succeed", "Failed", "Succeed"]
    assert [(r.status, r.n_records) for r in built.collect()] == [("Succeed", 1), ("Succeed", 1), ("Succeed", 3)]
    got = described_transactions(mart.table(spark, "RTL_TXN_FCT"), mart.table(spark, "REGIS_DIM")).collect()
    assert {(r.channel, r.txn_id, r.segment, r.city, r.amount_cents, r.n_children) for r in got} == {
        ("OL", 5, "GOLD", "Cork", 150, 1), ("OL", 6, None, None, 200, 0), ("SB", 7, "GOLD", "Cork", 325, 1),
    }
    assert audit.events().where("error LIKE '%made-up%'").count() == 0


def test_a_target_is_built_from_configuration_alone(spark, small_root):
    got = mart_jobs.add_target_by_config_from_tables(spark, small_root).collect()
    t = Tables(spark, small_root)
    current = {r.txn_id: r for r in online_feed.dedupe(online_feed.validate_parsed(
        parse_lines(t.online_txn_lines, keep_raw=True), ["promo_code"]), ["promo_code"]).collect()}
    segments = {r.consumer_id: r.segment for r in spark.table("datamart.regis_dim").collect()}
    want = {}
    for r in current.values():
        promo = (r.promo_code or "").strip(" ").upper() or None
        group = want.setdefault((promo, segments.get(r.consumer_id) or "UNKNOWN", r.currency), [0, set(), 0])
        group[0] += 1
        group[1] |= {r.consumer_id} - {None}
        group[2] += r.amount_cents
    assert {(r.promo_code, r.segment, r.currency): (r.n_txn, r.n_consumers, r.amount_cents) for r in got} == {
        key: (n, len(consumers), cents) for key, (n, consumers, cents) in want.items()
    }
    assert any(promo for promo, _, _ in want)
    other = mart_jobs.add_target_by_config_from_tables(spark, small_root, sql="SELECT count(*) AS n FROM OL_TXN")
    assert other.first().n == len(current)


def test_a_target_needs_a_text(spark):
    rows = spark.createDataFrame([("NEW_FCT", 1, ["OL"], "m.new")], "target_name string, list_pos int, inputs array<string>, table_name string")
    with pytest.raises(ValueError, match="NEW_FCT"):
        configured_targets(rows)
    assert configured_targets(rows, {"new_fct": "SELECT 1 AS x"})[0].sql == "SELECT 1 AS x"


def test_quoted_values_arrive_unchanged_and_empty_ones_as_null(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'x|y\n" a|b ""c""\r\nd\\"|""\n|"e"\n')
    rows = read_pipe_csv(spark, f"{tmp_path}/a.csv").collect()
    assert [(r.x, r.y) for r in rows] == [(' a|b "c"\r\nd\\', None), (None, "e")]
    assert rows[0].feed_file.endswith("/a.csv")


def test_errors_do_not_repeat_a_login():
    error = staging.error_text(ValueError("no entry for clerk:made-up@host in clerks"), OPTIONS)
    assert error == "ValueError: no entry for ***:***@host in clerks"
