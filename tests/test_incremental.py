import tempfile

from pyspark.sql import functions as F

from martforge.plans.incremental import read_watermark_us, run_extract
from martforge.sinks.staged import write_snapshot
from martforge.sources.staged import read_snapshot


def test_rerun_extracts_nothing_new_and_stages_every_row_once(spark, root):
    store = spark.read.parquet(f"{root}/store_txn.parquet")
    work = tempfile.mkdtemp()
    first = run_extract(spark, store, f"{work}/staging", f"{work}/wm", "2024-07-01")
    n = first.count()
    assert n > 0
    w = read_watermark_us(spark, f"{work}/wm", None)
    assert w == store.selectExpr("max(unix_micros(updated_at))").first()[0]
    assert run_extract(spark, store, f"{work}/staging", f"{work}/wm", "2024-07-02").count() == 0
    staged = read_snapshot(spark, f"{work}/staging", "SB")
    assert staged.count() == store.count() == staged.select("app_transaction_id").distinct().count()


def test_the_watermark_reaches_the_scan(spark, root):
    from martforge.plans.incremental import extract_changes
    from martforge.tables import read_table

    plan = extract_changes(read_table(spark, root, "store_txn"), 1_719_705_600_000_000)._jdf.queryExecution().toString()
    assert "GreaterThan(updated_at" in plan.split("PushedFilters:")[1]


def test_changed_rows_replace_their_staged_versions(spark, small_root, tmp_path):
    store = spark.read.parquet(f"{small_root}/store_txn.parquet")
    staging, columns = str(tmp_path / "staging"), store.columns
    write_snapshot(store.withColumn("payment_type", F.lit("OLD")), staging, "SB", "2024-06-30")
    changed = run_extract(spark, store, staging, str(tmp_path / "wm"), "2024-07-01")
    staged = read_snapshot(spark, staging, "SB").select(columns)
    assert staged.count() == store.count()
    assert changed.exceptAll(staged).count() == 0
    assert staged.where("payment_type = 'OLD'").count() == store.count() - changed.count()
