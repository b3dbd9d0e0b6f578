"""One record per person across the registrations of several chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import registrations
from martforge.plans import mart_jobs
from martforge.plans import sales as sales_plan
from martforge.sinks.warehouse import overwrite_table
from martforge.sources.warehouse import read_table
from martforge.tables import Tables
from martforge.workspace import cut_lineage

PERSON_TEXT = ["consumer_name", "segment", "email", "city"]


def person_ids(profile: DataFrame, matches: DataFrame) -> DataFrame:
    """Every consumer id with its person: the smallest id of its match group, or the id itself."""
    groups = matches.select("consumer_id", "match_group")
    return profile.select("consumer_id").join(groups, "consumer_id", "left").select(
        "consumer_id", F.coalesce("match_group", "consumer_id").alias("person_id")
    )


def single_customer_view(profile: DataFrame, persons: DataFrame, sales_df: DataFrame) -> DataFrame:
    """One row per person, with the purchases made under all of the person's consumer ids.

    Each attribute is the one seen last among the person's registrations that have it. Sales
    are summed per consumer id before they meet the persons, however busy a card is.
    """
    totals = sales_plan.per_consumer(sales_df).select("consumer_id", "n_txn", "revenue_cents", "last_txn_date")
    rows = profile.join(persons, "consumer_id").join(totals, "consumer_id", "left")

    def last_known(name: str) -> Column:
        age = F.struct(
            F.col(name).isNull(), F.col("last_seen").isNull(), -F.unix_date("last_seen"), F.col("consumer_id")
        )
        return F.min_by(name, age).alias(name)

    return rows.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_ids"),
        *[last_known(name) for name in PERSON_TEXT],
        F.min("registered_on").alias("registered_on"),
        F.coalesce(F.sum("n_txn"), F.lit(0)).cast("bigint").alias("n_txn"),
        F.coalesce(F.sum("revenue_cents"), F.lit(0)).cast("bigint").alias("revenue_cents"),
        F.max("last_txn_date").alias("last_txn_date"),
    )


def single_customer_view_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Merge the registrations of both chains; `person_ids` in the warehouse keeps each id's person."""
    t = Tables(spark, root)
    mart = mart_jobs.new_mart(spark, "persons")
    normalized = cut_lineage(registrations.normalize(t.consumer_feed.unionByName(t.partner_feed)))
    profile = cut_lineage(registrations.latest_profile(normalized))
    table = f"{mart.schema}.person_ids"
    overwrite_table(person_ids(profile, registrations.duplicate_candidates(normalized)), table)
    return single_customer_view(profile, read_table(spark, table), sales_plan.sales(t.online_txn_lines, t.store_txn))
