from statistics import median

from pyspark.sql import functions as F

from martforge.sources.jdbc import read_ranges
from tests.test_configured_mart import OPTIONS, database


def test_ranges_stay_even_over_gaps_and_dense_stretches(spark):
    url = database(spark, "ranges", "m")
    keys = [*range(0, 2000), *range(10**6, 10**9, 10**6), *range(10**12, 10**12 + 1000), None]
    rows = spark.createDataFrame([(key, str(key)) for key in keys], "id bigint, name string")
    rows.write.jdbc(url, "m.sparse", properties=OPTIONS)
    got = read_ranges(spark, url, "m.sparse", "id", 8, properties=OPTIONS)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == got.rdd.getNumPartitions() == 8 and max(sizes) <= 2 * median(sizes)
    within = read_ranges(spark, url, "m.sparse", "id", 4, lower=100, upper=200, properties=OPTIONS)
    assert within.count() == len(keys)


def test_an_empty_table_and_one_key_for_all(spark):
    url = database(spark, "same", "m")
    for name, n in (("empty_table", 0), ("one_key", 50)):
        spark.range(n).selectExpr("7L AS id").write.jdbc(url, f"m.{name}", properties=OPTIONS)
        assert read_ranges(spark, url, f"m.{name}", "id", 4, properties=OPTIONS).count() == n
