import datetime as dt

from pyspark.sql import functions as F

from martforge.functions.timefmt import epoch_to_local_time, iso_time_text_of_millis, readable_duration, utc_date
from martforge.sinks.audit_log import iso_run_key


def test_iso_text_drops_zero_fraction_then_zero_seconds(spark):
    df = spark.createDataFrame([(1704067200000,), (1704067207000,), (1704067200005,)], "ms long")
    got = [r[0] for r in df.select(iso_time_text_of_millis(F.col("ms"))).collect()]
    assert got == ["2024-01-01T00:00", "2024-01-01T00:00:07", "2024-01-01T00:00:00.005"]
    assert [iso_run_key(m) for m in (1704067200000, 1704067207000, 1704067200005)] == got


def test_readable_duration_wraps_hours(spark):
    df = spark.createDataFrame([(999,), (29184,), (3661000,), (90061000,)], "ms long")
    got = [r[0] for r in df.select(readable_duration(F.col("ms"))).collect()]
    assert got == ["0h:0m:0s", "0h:0m:29s", "1h:1m:1s", "1h:1m:1s"]


def test_fall_back_hour_maps_two_instants_to_one_wall_clock(spark):
    df = spark.createDataFrame([(1729989000000,), (1729992600000,)], "ms long")
    got = {r[0] for r in df.select(epoch_to_local_time(F.col("ms"), "Europe/Dublin")).collect()}
    assert got == {dt.datetime(2024, 10, 27, 1, 30)}


def test_results_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1704067199999,)], "ms long").select(F.timestamp_millis("ms").alias("ts"), "ms")
    before = df.select(utc_date(F.col("ts")), epoch_to_local_time(F.col("ms"))).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = df.select(utc_date(F.col("ts")), epoch_to_local_time(F.col("ms"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert before[0][0] == dt.date(2023, 12, 31)
