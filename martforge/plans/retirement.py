"""Data protection: forget the personal data of consumers who stopped buying.

A retired consumer keeps the surrogate key, so that all sales figures stay as they are, but no stored
table says any more who that was. The run lists retired consumers by keyed digests of their ids. It
can be repeated after a stop, because the registration dimension, which tells who is still to be
cleared, is replaced last. ``RetiredConsumers.screen`` keeps later loads of old files from bringing
them back: give it to the mart as its ``screen``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge import hadoop_fs
from martforge.functions.stamps import STAMP, as_date
from martforge.functions.text import clean_id, date_in_name
from martforge.functions.timefmt import utc_date
from martforge.plans import mart_jobs
from martforge.plans.sales import SALE_STATUSES
from martforge.plans.star_schema import Mart
from martforge.sinks.staged import committed_snapshot, earlier_snapshots, write_snapshot
from martforge.sinks.warehouse import earlier_versions, overwrite_table
from martforge.sources.staged import read_snapshot
from martforge.workspace import broadcast_if_small, cut_lineage, discard

PERSONAL = ["consumer_id", "consumer_name", "email", "city", "registered_on"]
# When a row of each source was written, which decides whether it is older than a retirement.
WRITTEN_ON = {
    "1CP": lambda: date_in_name(F.col("feed_file")),
    "OL": lambda: date_in_name(F.col("file_name")),
    "SB": lambda: utc_date(F.col("txn_ts")),
}


@dataclass(frozen=True)
class RetiredConsumers:
    """The list of retired consumers under ``path``.

    It holds digests that only the caller's ``secret`` can connect with ids. Everyone who reads or
    adds to a list must use the same secret.
    """

    path: str
    secret: str = field(repr=False)

    def digest(self) -> Column:
        return F.sha2(F.concat_ws(":", F.lit(self.secret), F.col("consumer_id").cast("string"), F.lit(self.secret)), 256)

    def add(self, consumers: DataFrame, day: dt.date) -> None:
        consumers.select(self.digest().alias("digest"), F.lit(day).alias("retired_on")).write.mode("append").parquet(self.path)

    def among(self, consumers: DataFrame) -> DataFrame:
        """Those of some consumer ids that are on the list, with the day of their last retirement."""
        spark = consumers.sparkSession
        if not hadoop_fs.has_data_files(spark, self.path):
            return spark.createDataFrame([], "consumer_id bigint, retired_on date")
        listed = spark.read.parquet(self.path).groupBy("digest").agg(F.max("retired_on").alias("retired_on"))
        ids = consumers.select("consumer_id").where("consumer_id IS NOT NULL").distinct()
        return ids.withColumn("digest", self.digest()).join(listed, "digest").select("consumer_id", "retired_on")

    def screen(self, source: str, rows: DataFrame) -> DataFrame:
        """Leave out old registrations of retired consumers, and take their ids off old sales.

        Old means not newer than the retirement, or of unknown age. Who registers or buys again
        later is a new consumer.
        """
        if source.upper() not in WRITTEN_ON or not hadoop_fs.has_data_files(rows.sparkSession, self.path):
            return rows
        known = clean_id(F.col("consumer_id").cast("string"))
        listed = broadcast_if_small(self.among(rows.select(known.alias("consumer_id"))))
        marked = rows.join(listed.toDF("retired_id", "retired_on"), known == F.col("retired_id"), "left")
        newer = F.coalesce(WRITTEN_ON[source.upper()]() > F.col("retired_on"), F.lit(False))
        keeps_id = F.col("retired_id").isNull() | newer
        if source.upper() == "1CP":
            return marked.where(keeps_id).select(rows.columns)
        return marked.withColumn("consumer_id", F.when(keeps_id, F.col("consumer_id"))).select(rows.columns)


def inactive_consumers(feed: DataFrame, fact: DataFrame, since: dt.date) -> DataFrame:
    """Consumers first seen before a day, without a sale on that day or later."""
    seen = feed.select(clean_id(F.col("consumer_id")).alias("consumer_id"), date_in_name(F.col("feed_file")).alias("day"))
    old = seen.groupBy("consumer_id").agg(F.min("day").alias("first_seen")).where(F.col("first_seen") < F.lit(since))
    is_sale = (F.col("channel") == "OL") | F.col("txn_status").isin(SALE_STATUSES)
    active = fact.where(is_sale & (F.col("txn_date") >= F.lit(since))).select("consumer_id").distinct()
    return old.join(active, "consumer_id", "left_anti").where("consumer_id IS NOT NULL").select("consumer_id")


def retire_inactive_consumers(spark: SparkSession, mart: Mart, listed: RetiredConsumers, run_date: dt.date | str,
                              keep_months: int = 12) -> list[str]:
    """Clear the personal data of consumers without a sale in the last ``keep_months``.

    - Staged registrations lose the consumers' rows, staged sales and the fact their ids.
    - CHILD_DIM loses their children, REGIS_DIM keeps only their key and tier.
    - Earlier snapshots and table versions are deleted if this process wrote them. The folders of
      all others still name the consumers; they are returned for the operator to delete.
    """
    day = as_date(run_date)
    since = spark.range(1).select(F.add_months(F.lit(day), -keep_months)).first()[0]
    stored = mart.table(spark, "REGIS_DIM")
    inactive = inactive_consumers(read_snapshot(spark, mart.staging_root, "1CP"), mart.table(spark, "RTL_TXN_FCT"), since)
    listed.add(cut_lineage(inactive), day)
    # A run that stopped has listed consumers whose staged registrations are gone already.
    retired = broadcast_if_small(listed.among(stored).withColumn("retired", F.lit(True)).drop("retired_on"))
    for source in WRITTEN_ON:
        if committed_snapshot(spark, mart.staging_root, source):
            rows = read_snapshot(spark, mart.staging_root, source)
            load_date = rows.select(F.max(STAMP)).first()[0] or day
            write_snapshot(listed.screen(source, rows).drop(STAMP), mart.staging_root, source, load_date)

    def without(table: str, columns: dict[str, Column]) -> DataFrame:
        marked = mart.table(spark, table).join(retired, "consumer_id", "left")
        return marked.select([
            F.when(F.col("retired"), columns[name]).otherwise(F.col(name)).alias(name) if name in columns else name
            for name in mart.table(spark, table).columns
        ])

    nothing = F.lit(None)
    mart.replace_table(without("RTL_TXN_FCT", {"consumer_id": nothing, "n_children": F.lit(0)}), "RTL_TXN_FCT")
    mart.replace_table(mart.table(spark, "CHILD_DIM").join(retired, "consumer_id", "left_anti").select(
        mart.table(spark, "CHILD_DIM").columns), "CHILD_DIM")
    mart.replace_table(without("REGIS_DIM", dict.fromkeys(PERSONAL, nothing)), "REGIS_DIM")
    old = []
    persons = f"{mart.schema}.person_ids"
    if mart.jdbc_url is None and spark.catalog.tableExists(persons):
        overwrite_table(without_retired_persons(spark.table(persons), listed), persons)
        old = earlier_versions(spark, persons)
    old += [path for source in WRITTEN_ON for path in earlier_snapshots(spark, mart.staging_root, source)]
    if mart.jdbc_url is None:
        for table in ("regis_dim", "child_dim", "rtl_txn_fct"):
            old += earlier_versions(spark, f"{mart.schema}.{table}")
    return [path for path in old if not discard(spark, path)]


def without_retired_persons(person_ids: DataFrame, listed: RetiredConsumers) -> DataFrame:
    """Leave out retired ids; a person is named by the smallest id that remains."""
    left = person_ids.join(listed.among(person_ids), "consumer_id", "left_anti")
    names = left.groupBy("person_id").agg(F.min("consumer_id").alias("smallest_id"))
    return left.join(names, "person_id").select("consumer_id", F.col("smallest_id").alias("person_id"))


def sales_per_registration(regis_dim: DataFrame, fact: DataFrame) -> DataFrame:
    """The registration dimension, retired consumers included, with the number and sum of each key's sales."""
    totals = fact.where("regis_key IS NOT NULL").groupBy("regis_key").agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum("amount_cents").alias("amount_cents")
    )
    return regis_dim.join(totals, "regis_key", "left").select(
        "regis_key", F.col("consumer_id").isNull().alias("retired"), "consumer_id", "consumer_name", "segment", "email",
        "city", "registered_on", F.coalesce("n_txn", F.lit(0)).alias("n_txn"), F.coalesce("amount_cents", F.lit(0)).alias("amount_cents"),
    )


def retire_inactive_consumers_from_tables(spark: SparkSession, root: str, run_date: str = "2025-07-01",
                                          keep_months: int = 12) -> DataFrame:
    """Build the mart, retire inactive consumers and report the registration dimension with its sales."""
    _, mart, _ = mart_jobs.full_build(spark, root)
    listed = RetiredConsumers(f"{mart.staging_root}/_retired", secret=uuid.uuid4().hex)
    retire_inactive_consumers(spark, mart, listed, run_date, keep_months)
    return sales_per_registration(mart.table(spark, "REGIS_DIM"), mart.table(spark, "RTL_TXN_FCT"))
