import datetime as dt

from martforge.operators import audit

EV = "event_id long, run_key string, job_id string, source string, start_ms long, status string, written_at timestamp, error string"


def t(s):
    return dt.datetime(2024, 1, 1, 0, 0, s)


def test_latest_write_wins_not_arrival_and_nulls_form_runs(spark):
    events = spark.createDataFrame([
        (1, "k1", "j", "OL", 0, "Started", t(1), None),
        (2, "k1", "j", "OL", 0, "Succeed", t(5), None),
        (3, "k1", "j", "OL", 0, "Started", t(1), None),
        (4, "k2", None, None, 0, "Failed", t(2), "boom"),
        (5, "k2", "j", "SB", 0, "Started", t(2), None),
    ], EV)
    got = {(r.run_key, r.job_id, r.source): (r.status, r.n_events) for r in audit.status_view(events).collect()}
    assert got == {("k1", "j", "OL"): ("Succeed", 3), ("k2", None, None): ("Failed", 1), ("k2", "j", "SB"): ("Started", 1)}


def test_statistics_use_real_elapsed_and_latest_stats_row(spark):
    events = spark.createDataFrame([
        (1, "k1", "j", "OL", 1704067200000, "Started", dt.datetime(2024, 1, 1), None),
        (2, "k1", "j", "OL", 1704067200000, "Succeed", dt.datetime(2024, 1, 2, 1, 1, 1, 999), None),
    ], EV)
    stats = spark.createDataFrame([
        ("k1", "j", "OL(a.psv)", 5, "0h:0m:29s", t(3)),
        ("k1", "j", "OL(a.psv)", 7, "0h:0m:29s", t(9)),
        ("k1", "j", "SB(x)", 1, "0h:0m:29s", t(9)),
    ], "run_key string, job_id string, source_label string, n_records long, duration string, written_at timestamp")
    (r,) = audit.statistics(events, stats).collect()
    assert (r.n_records, r.duration_ms, r.duration) == (7, 90061000, "1h:1m:1s")
