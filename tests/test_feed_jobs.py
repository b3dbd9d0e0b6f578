"""Jobs that leave something behind: what they wrote is read back."""

import os

from pyspark.sql import functions as F

from martforge.functions.text import date_in_name
from martforge.operators import registrations
from martforge.plans import audit_reports, feeds, staging
from martforge.sinks.audit_log import AuditLog
from martforge.sources.staged import read_snapshot


def test_failing_online_lines_go_to_quarantine_and_valid_rows_to_staging(spark, small_root, tmp_path):
    lines = spark.read.parquet(f"{small_root}/online_txn_lines.parquet")
    checked = feeds.stage_valid_online_rows(lines, f"{tmp_path}/staging", f"{tmp_path}/quarantine", "2024-01-31")
    held = spark.read.parquet(f"{tmp_path}/quarantine")
    staged = read_snapshot(spark, f"{tmp_path}/staging", "OL_VALID")
    assert held.count() == checked.where("reason IS NOT NULL").count() > 0
    assert staged.count() == checked.where("reason IS NULL").count() > 0
    assert held.where("line IS NULL OR reason IS NULL").count() == 0


def test_failing_registrations_are_kept_as_they_came(spark, small_root, tmp_path):
    feed = spark.read.parquet(f"{small_root}/consumer_feed.parquet")
    counts = feeds.quarantine_registrations(feed, f"{tmp_path}/quarantine")
    held = spark.read.parquet(f"{tmp_path}/quarantine")
    assert held.count() == counts.agg(F.sum("n_rows")).first()[0] > 0
    assert held.drop("reason").exceptAll(feed).count() == 0


def test_history_merged_file_by_file_equals_one_pass(spark, small_root, tmp_path):
    feed = spark.read.parquet(f"{small_root}/consumer_feed.parquet")
    day = date_in_name(F.col("feed_file"))
    last = [r[0] for r in feed.select(day.alias("day")).distinct().orderBy(F.desc("day")).limit(3).collect()][-1]
    feeds.update_history(spark, feed.where(day <= F.lit(last)), f"{tmp_path}/history")
    merged = feeds.update_history(spark, feed, f"{tmp_path}/history")
    whole = registrations.dim_history(registrations.normalize(feed)).select(merged.columns)
    assert merged.exceptAll(whole).count() == whole.exceptAll(merged).count() == 0
    assert len([name for name in os.listdir(tmp_path / "history") if name.startswith("through=")]) == 3


def test_rebuilt_statistics_are_appended(spark, small_root, tmp_path):
    events = spark.read.parquet(f"{small_root}/load_events.parquet")
    stats = spark.read.parquet(f"{small_root}/load_stats.parquet")
    log = AuditLog(spark, str(tmp_path))
    rebuilt = audit_reports.record_statistics(log, events, stats)
    assert log.statistics().select("run_key", "duration_ms").exceptAll(rebuilt.select("run_key", "duration_ms")).count() == 0
    assert log.statistics().count() == rebuilt.count() > 0


def test_two_writers_never_share_an_event_id(spark, tmp_path):
    one, two = AuditLog(spark, str(tmp_path)), AuditLog(spark, str(tmp_path))
    for writer in (one, two, one, two):
        writer.record_start("job", [("OL", 1_000)])
    assert sorted(r.event_id for r in one.events().collect()) == [1, 2, 3, 4]


def test_configured_files_are_staged_and_a_broken_source_fails_alone(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "consumers_20240107.csv").write_text("consumer_id;city\n1;Cork\n2;Galway\n")
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "OL_TXN_20240107.psv").write_text("txn_id|amount\n5|1.00\n6|2,50\n")
    sources = [
        staging.FeedSource("GONE", 1, "object_csv", f"{tmp_path}/missing", "*.csv"),
        staging.FeedSource("1CP", 2, "object_csv", f"{tmp_path}/landing", "consumers_*.csv", delimiter=";"),
        staging.FeedSource("OL", 3, "remote_csv", f"{tmp_path}/drop", "OL_TXN_*.psv"),
    ]
    outcomes = staging.stage_sources(spark, sources, {}, f"{tmp_path}/staging", AuditLog(spark, f"{tmp_path}/audit"), "2024-01-31")
    assert [(r.source, r.status, r.n_records) for r in outcomes.collect()] == [
        ("GONE", "Failed", None), ("1CP", "Succeed", 2), ("OL", "Succeed", 2),
    ]
    consumers = read_snapshot(spark, f"{tmp_path}/staging", "1CP").orderBy("consumer_id").collect()
    assert [r.city for r in consumers] == ["Cork", "Galway"]
    assert consumers[0].feed_file.endswith("consumers_20240107.csv")
