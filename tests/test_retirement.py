import datetime as dt

from pyspark.sql import functions as F
from martforge.plans import  retirement

SECRET = "made up for the test"


def named(frame):
    """Consumer ids that a stored table names, however the feed wrote them."""
    ids = F.regexp_extract(F.col("consumer_id").cast("string"), r"^\s*0*([0-9]+)\s*$", 1).try_cast("bigint")
    return {r[0] for r in frame.select(ids).distinct().collect()} - {None}


def test_persons_are_named_by_an_id_that_remains(spark, tmp_path):
    listed = retirement.RetiredConsumers(str(tmp_path / "list"), SECRET)
    listed.add(spark.createDataFrame([(1,), (4,)], "consumer_id bigint"), dt.date(2025, 7, 1))
    persons = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 4), (5, 5)], "consumer_id bigint, person_id bigint")
    left = retirement.without_retired_persons(persons, listed).collect()
    assert {(r.consumer_id, r.person_id) for r in left} == {(2, 2), (3, 2), (5, 5)}


def test_who_registers_again_is_a_new_consumer(spark, tmp_path):
    listed = retirement.RetiredConsumers(str(tmp_path / "list"), SECRET)
    feed = spark.createDataFrame(
        [("007", "landing/c_20240101.csv"), ("7", "landing/c_20250801.csv"), ("8", "landing/c_20240101.csv"), (" 7", "undated.csv")],
        "consumer_id string, feed_file string",
    )
    assert listed.screen("1CP", feed).count() == 4
    listed.add(spark.createDataFrame([(7,)], "consumer_id bigint"), dt.date(2025, 7, 1))
    assert {tuple(r) for r in listed.screen("1CP", feed).collect()} == {("7", "landing/c_20250801.csv"), ("8", "landing/c_20240101.csv")}
    assert "7" not in {r.digest for r in spark.read.parquet(listed.path).collect()}
