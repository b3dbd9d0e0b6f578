"""Approximate and sampled summaries of the store transaction table.

These read the table once and reduce it with mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles, frequent items for heavy keys), so
their cost is one scan plus a shuffle of per-partition summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.timefmt import utc_date


def distinct_consumers_daily(store_txn: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per UTC day (exact) and an HLL++ estimate of distinct card holders that day."""
    return store_txn.groupBy(utc_date(F.col("txn_ts")).alias("sale_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("consumer_id", rsd).cast("bigint").alias("n_consumers_est"),
    )


def amount_quantiles(store_txn: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of completed sale amounts per store (rank error 1/accuracy)."""
    done = store_txn.where(F.col("txn_status") == "COMPLETED")
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = done.groupBy("store_code").agg(F.count(F.lit(1)).alias("n_sales"), q.alias("q"))
    return per.select(
        "store_code",
        "n_sales",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def heavy_consumers(store_txn: DataFrame, share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Consumers with about `share` of the card transactions or more, with estimated counts.

    One scan fills a frequent-items sketch per task. Groups of sketches are merged first, so the
    last step reads few of them however many tasks there were. A count is off by at most
    3.5 / `tracked` of all rows; consumers up to a twentieth below `share` may be listed.
    """
    cards = store_txn.where(F.col("consumer_id").isNotNull())
    partial = cards.groupBy((F.spark_partition_id() % 64).alias("lot")).agg(
        F.expr(f"approx_top_k_accumulate(consumer_id, {tracked})").alias("sketch"), F.count(F.lit(1)).alias("n")
    )
    # Grouped by a constant, because no sketches at all can't be combined.
    whole = partial.groupBy(F.lit(True)).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n"))
    listed = int(2 / share)
    return whole.selectExpr(f"inline(approx_top_k_estimate(sketch, {listed}))", "n").where(
        F.col("count") >= 0.95 * share * F.col("n")
    ).select(F.col("item").alias("consumer_id"), F.col("count").alias("est_rows"))


def bernoulli_sample(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The coin is a 64-bit hash of the row key and the seed, so the same seed gives the same
    sample whatever the file splits or partitioning, and a restarted task draws the same
    rows again.
    """
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))
