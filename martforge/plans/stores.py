"""Store reports: daily sales, returns and voids, outliers, sketches and audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.timefmt import utc_date
from martforge.operators import summaries
from martforge.operators.intervals import near_other_value
from martforge.tables import Tables
from martforge.workspace import broadcast_if_small


def _cents():
    return (F.col("amount") * F.lit(100)).cast("bigint")


def daily_sales(store_txn: DataFrame) -> DataFrame:
    status = F.col("txn_status")
    per = store_txn.groupBy("store_code", utc_date(F.col("txn_ts")).alias("sale_date")).agg(
        F.count(F.when(status == "COMPLETED", 1)).alias("n_sales"),
        F.coalesce(F.sum(F.when(status == "COMPLETED", _cents())), F.lit(0)).cast("bigint").alias("gross_cents"),
        F.count(F.when(status == "RETURNED", 1)).alias("n_returns"),
        F.coalesce(F.sum(F.when(status == "RETURNED", _cents())), F.lit(0)).cast("bigint").alias("returns_cents"),
        F.count(F.when(status == "VOIDED", 1)).alias("n_voided"),
    )
    return per.select("*", (F.col("gross_cents") + F.col("returns_cents")).alias("net_cents"))


def returns_and_voids(store_txn: DataFrame) -> DataFrame:
    """Return and void rates per store, ranked by void rate (dense, highest first).

    The ranking window spans one row per store, a table bounded by the store count.
    """
    per = store_txn.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.count(F.when(F.col("txn_status") == "RETURNED", 1)).alias("n_returned"),
        F.count(F.when(F.col("txn_status") == "VOIDED", 1)).alias("n_voided"),
    )
    rated = per.select(
        "*",
        (F.col("n_returned") / F.col("n_txn")).cast("double").alias("return_rate"),
        (F.col("n_voided") / F.col("n_txn")).cast("double").alias("void_rate"),
    )
    return rated.select("*", F.dense_rank().over(Window.orderBy(F.col("void_rate").desc())).cast("int").alias("rank_void"))


def amount_outliers(store_txn: DataFrame, k: float = 4.0) -> DataFrame:
    """Completed sales more than ``k`` population standard deviations from their store mean."""
    done = store_txn.where(F.col("txn_status") == "COMPLETED")
    stats = done.groupBy("store_code").agg(
        F.avg(F.col("amount").cast("double")).alias("mu"),
        F.stddev_pop(F.col("amount").cast("double")).alias("sigma"),
    )
    joined = done.select("app_transaction_id", "store_code", "amount").join(broadcast_if_small(stats), "store_code")
    dev = F.col("amount").cast("double") - F.col("mu")
    return joined.where((F.col("sigma") > 0) & (F.abs(dev) > F.lit(k) * F.col("sigma"))).select(
        "app_transaction_id", "store_code", "amount", (dev / F.col("sigma")).alias("z")
    )


def store_daily_sales_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return daily_sales(Tables(spark, root).store_txn)


def returns_and_voids_by_store_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return returns_and_voids(Tables(spark, root).store_txn)


def amount_outliers_by_store_from_tables(spark: SparkSession, root: str, k: float = 4.0) -> DataFrame:
    return amount_outliers(Tables(spark, root).store_txn, k)


def approx_distinct_consumers_daily_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return summaries.distinct_consumers_daily(Tables(spark, root).store_txn)


def approx_amount_quantiles_by_store_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return summaries.amount_quantiles(Tables(spark, root).store_txn)


def approx_heavy_consumers_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return summaries.heavy_consumers(Tables(spark, root).store_txn)


def sample_txn_for_audit_from_tables(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    sample = summaries.bernoulli_sample(Tables(spark, root).store_txn, "app_transaction_id", fraction, seed)
    return sample.select("app_transaction_id", "store_code", "txn_ts", "amount", "txn_status")


def cards_in_two_stores(store_txn: DataFrame, minutes: int = 30) -> DataFrame:
    """Loyalty cards used in different stores within some minutes, with how often that happened."""
    used = store_txn.where("consumer_id IS NOT NULL").select("consumer_id", "store_code", F.unix_micros("txn_ts").alias("at"))
    marked = near_other_value(used, "consumer_id", "at", "store_code", minutes * 60_000_000)
    clash = F.col("near_other")
    return marked.groupBy("consumer_id").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.count_if(clash).alias("n_clashes"),
        F.size(F.collect_set(F.when(clash, F.col("store_code")))).cast("bigint").alias("n_stores"),
        F.timestamp_micros(F.min(F.when(clash, F.col("at")))).alias("first_at"),
    ).where("n_clashes > 0")


def cards_in_two_stores_from_tables(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    return cards_in_two_stores(Tables(spark, root).store_txn, minutes)
