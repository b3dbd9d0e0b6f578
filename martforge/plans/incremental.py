"""Incremental extract of the store transaction table by its change time.

Rows with ``updated_at`` after the stored watermark are extracted and take the place of the
rows with their ``app_transaction_id`` in a new snapshot of the staged store table, the one that
the star schema reads. Only then is the new watermark, the greatest ``updated_at`` extracted,
appended to the watermark log. A run that stops before that commit leaves the old watermark in place, so a restart
extracts the same rows again and the idempotent upsert absorbs them; no row is ever skipped.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge import hadoop_fs
from martforge.sinks.staged import committed_snapshot, write_snapshot
from martforge.sources.staged import read_snapshot
from martforge.streaming.upsert import latest_per_key
from martforge.tables import Tables
from martforge.workspace import cut_lineage, fresh_dir

DEFAULT_WATERMARK = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)
WATERMARK_SCHEMA = "committed_ms long, watermark_us long"


def read_watermark_us(spark: SparkSession, log: str, default: dt.datetime) -> int:
    """The latest committed watermark in epoch microseconds, or ``default``."""
    if hadoop_fs.has_data_files(spark, log):
        row = spark.read.schema(WATERMARK_SCHEMA).json(log).orderBy(F.col("committed_ms").desc()).first()
        if row is not None:
            return int(row["watermark_us"])
    return int(default.timestamp() * 1_000_000)


def extract_changes(store_txn: DataFrame, watermark_us: int) -> DataFrame:
    """Rows changed after the watermark; the comparison reaches the scan, which skips old row groups."""
    return store_txn.where(F.col("updated_at") > F.timestamp_micros(F.lit(watermark_us)))


def run_extract(spark: SparkSession, store_txn: DataFrame, staging_root: str, log: str, load_date,
                default: dt.datetime = DEFAULT_WATERMARK, source: str = "SB") -> DataFrame:
    """Extract rows changed since the watermark, merge them into staging, then advance the watermark.

    If nothing is staged yet, the whole table is.
    """
    w = read_watermark_us(spark, log, default)
    changes = cut_lineage(extract_changes(store_txn, w))
    newest = changes.select(F.max(F.unix_micros("updated_at"))).first()[0]
    if newest is None:
        return changes
    staged = latest_per_key(["app_transaction_id"], ["updated_at"])(changes)
    if committed_snapshot(spark, staging_root, source):
        stored = read_snapshot(spark, staging_root, source).select(changes.columns)
        unchanged = stored.join(staged.select("app_transaction_id"), "app_transaction_id", "left_anti")
        staged = unchanged.unionByName(staged)
    else:  # the first extract: rows from before the watermark are staged too
        staged = latest_per_key(["app_transaction_id"], ["updated_at"])(store_txn)
    write_snapshot(staged, staging_root, source, load_date)
    commit = spark.createDataFrame([(int(time.time() * 1000), int(newest))], WATERMARK_SCHEMA)
    commit.coalesce(1).write.mode("append").json(log)
    return changes


def incremental_store_extract_from_tables(spark: SparkSession, root: str, load_date="2024-07-01") -> DataFrame:
    work = fresh_dir(spark, "incremental")
    return run_extract(spark, Tables(spark, root).store_txn, f"{work}/staging", f"{work}/watermark", load_date)
