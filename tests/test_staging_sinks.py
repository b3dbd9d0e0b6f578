import tempfile

import pytest
from pyspark.sql import functions as F

from martforge.sinks.staged import write_dynamic, write_snapshot
from martforge.sources.staged import read_folder, read_snapshot
from martforge.functions.stamps import stamp_load_date


def rows(spark, n=3):
    return spark.createDataFrame([(str(i), f"n{i}") for i in range(n)] + [("0", "n0")], "id string, name string")


def test_snapshot_replaces_previous_date(spark):
    root = tempfile.mkdtemp()
    assert write_snapshot(rows(spark), root, "1CP", "2024-01-30").n_records == 4
    write_snapshot(rows(spark), root, "1CP", "2024-01-31")
    back = read_snapshot(spark, root, "1CP")
    assert back.count() == 4
    assert {str(r.ins_ts) for r in back.select("ins_ts").distinct().collect()} == {"2024-01-31"}


def test_failed_load_keeps_previous_snapshot(spark):
    root = tempfile.mkdtemp()
    write_snapshot(rows(spark), root, "SB", "2024-01-30")
    broken = rows(spark).withColumn("name", F.when(F.col("id") == "2", F.raise_error(F.lit("disk full"))).otherwise(F.col("name")))
    with pytest.raises(Exception):
        write_snapshot(broken, root, "SB", "2024-01-31")
    back = read_snapshot(spark, root, "SB")
    assert back.count() == 4 and back.where(F.col("ins_ts") == F.lit("2024-01-30").cast("date")).count() == 4


def test_empty_source_leaves_readable_empty_partition(spark):
    root = tempfile.mkdtemp()
    res = write_snapshot(rows(spark).limit(0), root, "OL", "2024-01-31")
    assert res.n_records == 0
    back = read_snapshot(spark, root, "OL")
    assert back.count() == 0 and back.columns == ["id", "name", "ins_ts"]


def test_dynamic_overwrite_keeps_other_dates(spark):
    folder = tempfile.mkdtemp() + "/1CP"
    write_dynamic(rows(spark), folder, "2024-01-30")
    write_dynamic(rows(spark), folder, "2024-01-31")
    write_dynamic(rows(spark), folder, "2024-01-31")
    counts = {str(r.ins_ts): r["count"] for r in read_folder(spark, folder).groupBy("ins_ts").count().collect()}
    assert counts == {"2024-01-30": 4, "2024-01-31": 4}


def test_stamp_replaces_any_case_and_reads_mixed_case_folders(spark):
    df = rows(spark).withColumn("Ins_Ts", F.lit("old"))
    stamped = stamp_load_date(df, "2024-01-31")
    assert [c for c in stamped.columns if c.lower() == "ins_ts"] == ["ins_ts"]
    folder = tempfile.mkdtemp() + "/x"
    rows(spark).withColumn("Ins_Ts", F.lit("2024-01-31")).write.partitionBy("Ins_Ts").parquet(folder)
    back = read_folder(spark, folder)
    assert "ins_ts" in back.columns and dict(back.dtypes)["ins_ts"] == "date"


def test_an_empty_reload_replaces_its_own_date_only(spark, tmp_path):
    from martforge.sinks.staged import write_dynamic

    folder = str(tmp_path / "history")
    rows = spark.createDataFrame([(1,), (2,)], "id int")
    write_dynamic(rows, folder, "2024-01-01")
    write_dynamic(rows, folder, "2024-01-02")
    assert write_dynamic(rows.limit(0), folder, "2024-01-02").n_records == 0
    assert [str(row[0]) for row in spark.read.parquet(folder).select("ins_ts").collect()] == ["2024-01-01"] * 2


def test_an_unknown_kind_fails_its_source_alone(spark, tmp_path):
    from martforge.plans.staging import FeedSource, stage_sources
    from martforge.sinks.audit_log import AuditLog

    fields = {"location": "", "object_name": "x", "delimiter": "", "has_header": True, "enabled": True}
    names = FeedSource.__dataclass_fields__
    make = lambda name, pos, kind: FeedSource(**{k: v for k, v in {"name": name, "list_pos": pos, "kind": kind, **fields}.items() if k in names})
    good = lambda: spark.createDataFrame([(1,)], "id int")
    sources = [make("ODD", 1, "carrier_pigeon"), make("SB", 2, "jdbc")]
    rows = stage_sources(spark, sources, {"SB": good}, str(tmp_path / "staging"), AuditLog(spark, str(tmp_path / "audit")), "2024-01-01")
    assert [row[1] for row in rows.collect()] == ["Failed", "Succeed"]


def test_configured_names_are_not_left_in_the_session(spark, root):
    from martforge.plans import mart_jobs

    mart_jobs.register_input_views_from_tables(spark, root).count()
    mart_jobs.run_configured_sql_from_tables(spark, root).count()
    assert not {"1CP", "SB"} & {table.name for table in spark.catalog.listTables()}
