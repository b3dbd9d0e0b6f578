"""Access to the raw input tables of the retail mart.

Each table is one Parquet dataset named ``<root>/<name>.parquet``. Readers are lazy, so
projections and filters written later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONSUMER_FEED = "consumer_feed"
ONLINE_TXN_LINES = "online_txn_lines"
STORE_TXN = "store_txn"
LOAD_EVENTS = "load_events"
LOAD_STATS = "load_stats"
FEED_SOURCES = "feed_sources"
MART_TARGETS = "mart_targets"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table lazily."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy handles on the input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
