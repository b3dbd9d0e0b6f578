"""Sources staged at the same time, some of which hang."""

import threading
import time

from martforge.operators.audit import status_view
from martforge.plans import staging
from martforge.sinks.audit_log import AuditLog
from martforge.sinks.staged import committed_snapshot
from martforge.sources.staged import read_snapshot


def test_hanging_sources_fail_alone_and_never_replace_their_snapshot(spark, tmp_path):
    release = threading.Event()

    def unanswered():
        release.wait(50)
        return spark.range(1)

    def sleeping(batches):
        time.sleep(50)
        yield from batches

    readers = {
        "CONNECTS": unanswered,
        "READS": lambda: spark.range(0, 1, 1, 1).mapInPandas(sleeping, "id long"),
        "GOOD": lambda: spark.range(7),
        "BROKEN": lambda: spark.read.parquet(f"{tmp_path}/missing"),
    }
    sources = [staging.FeedSource(name, i, "jdbc", "", "t") for i, name in enumerate(readers)]
    root, log = f"{tmp_path}/staging", AuditLog(spark, f"{tmp_path}/audit")
    before = set(threading.enumerate())
    started = time.time()
    got = staging.stage_side_by_side(spark, sources, readers, root, log, "2024-01-31", time_limit=20).collect()
    assert time.time() - started < 45
    assert [(r.source, r.status, r.n_records) for r in got] == [
        ("CONNECTS", "Failed", None), ("READS", "Failed", None), ("GOOD", "Succeed", 7), ("BROKEN", "Failed", None),
    ]
    assert read_snapshot(spark, root, "GOOD").count() == 7
    release.set()
    for thread in set(threading.enumerate()) - before:
        thread.join(30)
    assert committed_snapshot(spark, root, "CONNECTS") is None
    assert committed_snapshot(spark, root, "READS") is None
    final = {r.source: r.status for r in status_view(log.events()).collect()}
    assert final == {"CONNECTS": "Failed", "READS": "Failed", "GOOD": "Succeed", "BROKEN": "Failed"}
    assert len({r.event_id for r in log.events().collect()}) == log.events().count()
