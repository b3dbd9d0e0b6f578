"""Exports, surrogate keys, completed runs and resumed staging over the input tables."""

import re

from pyspark.sql import functions as F

from martforge.plans import audit_reports, mart_jobs, staging
from martforge.sinks.staged import committed_snapshot
from martforge.sinks.audit_log import AuditLog
from martforge.tables import Tables


def test_an_export_is_one_file_with_all_rows(spark, small_root):
    row = mart_jobs.single_file_export_from_tables(spark, small_root).first()
    assert (row.n_rows, row.n_files) == (Tables(spark, small_root).store_txn.count(), 1)


def test_every_call_gives_a_new_key(spark, small_root):
    rows = mart_jobs.surrogate_keys_from_tables(spark, small_root).collect()
    keys = [key for row in rows for key in (row.key_a, row.key_b)]
    assert len(set(keys)) == len(keys) == 2 * Tables(spark, small_root).store_txn.count()
    assert all(re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", key) for key in keys)


def test_complete_runs_have_the_status_and_statistics_of_each_run(spark, small_root):
    t = Tables(spark, small_root)
    status = {}
    for e in sorted(t.load_events.collect(), key=lambda e: (e.written_at, e.event_id)):
        status[e.run_key, e.job_id, e.source] = e.status
    got = audit_reports.audit_complete_run_from_tables(spark, small_root).collect()
    assert {(r.run_key, r.job_id, r.source): r.status for r in got} == status
    counts = {(r.run_key, r.job_id, r.source_label.split("(")[0], r.n_records) for r in t.load_stats.collect()}
    with_counts = [r for r in got if r.n_records is not None]
    assert with_counts and all((r.run_key, r.job_id, r.source, r.n_records) in counts for r in with_counts)


def test_a_resumed_job_leaves_finished_sources_untouched(spark, tmp_path):
    root, log = str(tmp_path / "staging"), AuditLog(spark, str(tmp_path / "audit"))
    sources = [staging.FeedSource(name, i, "remote_csv", "", "") for i, name in enumerate("AB")]
    readers = {"A": lambda: spark.range(3), "B": lambda: (_ for _ in ()).throw(OSError("stopped for the test"))}
    staging.stage_sources(spark, sources, readers, root, log, "2024-01-01", "job-1")
    before = committed_snapshot(spark, root, "A")
    readers["B"] = lambda: spark.range(5)
    got = staging.resume_stage(spark, sources, readers, root, log, log.events(), "job-1", "2024-01-02").collect()
    assert [tuple(r) for r in got] == [("A", "Succeed", "skip", None), ("B", "Failed", "rerun", "Succeed")]
    assert committed_snapshot(spark, root, "A") == before and committed_snapshot(spark, root, "B")
    assert {r.job_id == "job-1" for r in log.events().where(F.col("source") == "B").collect()} == {True, False}
