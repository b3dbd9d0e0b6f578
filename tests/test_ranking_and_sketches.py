import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from martforge.operators import summaries
from martforge.operators.ranking import global_rank, running_totals, top_k_per_group


def test_global_rank_matches_window_rank(spark):
    random.seed(3)
    data = [(i, random.choice([None] + list(range(40)))) for i in range(2000)]
    df = spark.createDataFrame(data, "id long, v long")
    got = {r.id: r.rk for r in global_rank(df, "v", "rk", ascending=False, n_ranges=8).collect()}
    want = {r.id: r.rk for r in df.where(F.col("v").isNotNull()).select("id", F.rank().over(Window.orderBy(F.col("v").desc())).alias("rk")).collect()}
    assert {k: v for k, v in got.items() if v is not None} == want


def test_running_totals_match_plain_window(spark):
    random.seed(5)
    data = [(i, random.choice([1, 2, 500, 500, 500]), 1700000000 + random.randint(0, 10**6), random.randint(-50, 90)) for i in range(3000)]
    df = spark.createDataFrame(data, "id long, k long, s long, amt long").withColumn("ts", F.timestamp_seconds("s"))
    got = running_totals(df, "k", F.to_date("ts"), ["ts", "id"], "amt", "seq", "run")
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("id", F.row_number().over(w).alias("seq"), F.sum("amt").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    assert sorted(got.select("id", "seq", "run").collect()) == sorted(want.collect())


def test_top_k_two_phase(spark):
    data = [(g, i, (i * 37) % 101) for g in ("a", "b") for i in range(500)]
    df = spark.createDataFrame(data, "g string, id long, v long")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 5, spread_by="id")
    for g in ("a", "b"):
        want = sorted([r for r in data if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        assert [r.id for r in got.where(F.col("g") == g).orderBy("place").collect()] == [w[1] for w in want]


def test_store_sketches_within_stated_error(spark, root):
    store = spark.read.parquet(f"{root}/store_txn.parquet")
    exact = {r.d: r.n for r in store.groupBy(F.to_date("txn_ts").alias("d")).agg(F.count_distinct("consumer_id").alias("n")).collect()}
    for r in summaries.distinct_consumers_daily(store).collect():
        assert abs(r.n_consumers_est - exact[r.sale_date]) <= 0.05 * exact[r.sale_date]
    amounts = {}
    for r in store.where("txn_status = 'COMPLETED'").select("store_code", F.col("amount").cast("double").alias("a")).collect():
        amounts.setdefault(r.store_code, []).append(r.a)
    for r in summaries.amount_quantiles(store).collect():
        vals = sorted(amounts[r.store_code])
        n = len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, v in enumerate(vals) if v == est]
            assert positions and min(abs(i - q * n) for i in positions) <= 0.01 * n + 1


def test_sample_is_reproducible_and_within_tolerance(spark, root):
    store = spark.read.parquet(f"{root}/store_txn.parquet")
    a = summaries.bernoulli_sample(store, "app_transaction_id", 0.05, seed=9)
    b = summaries.bernoulli_sample(store.repartition(7), "app_transaction_id", 0.05, seed=9)
    assert sorted(r[0] for r in a.select("app_transaction_id").collect()) == sorted(r[0] for r in b.select("app_transaction_id").collect())
    n = {r.store_code: r["count"] for r in store.groupBy("store_code").count().collect()}
    kept = {r.store_code: r["count"] for r in a.groupBy("store_code").count().collect()}
    for s, total in n.items():
        assert abs(kept.get(s, 0) - total * 0.05) <= 4 * math.sqrt(total * 0.05 * 0.95) + 1


def test_heavy_consumers_are_found_with_close_counts(spark):
    # One card has a tenth of 200,000 made-up rows, one 1.2 %, one 0.5 %; the others occur once or twice.
    card = "CASE WHEN id % 10 = 0 THEN 500 WHEN id % 1000 < 14 THEN 501 WHEN id % 1000 BETWEEN 20 AND 25 THEN 502 ELSE id END"
    rows = spark.range(200_000, numPartitions=7).selectExpr(f"{card} AS consumer_id").union(
        spark.range(50_000).selectExpr("CAST(NULL AS BIGINT)")
    )
    got = {r.consumer_id: r.est_rows for r in summaries.heavy_consumers(rows).collect()}
    assert set(got) == {500, 501}
    assert abs(got[500] - 20_000) <= 200 and abs(got[501] - 2_400) <= 200
    assert summaries.heavy_consumers(rows.limit(0)).count() == 0
