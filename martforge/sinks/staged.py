"""Date-partitioned staging snapshots.

Layout of one staged source under the staging root::

    <root>/<source>/_snapshots/<run_id>/ins_ts=<date>/part-*.parquet
    <root>/<source>/_commits/part-*.json      one line per committed snapshot

A load writes its rows into a new snapshot folder and only then appends a commit line.
Readers take the latest commit, so a load that fails while writing leaves the previous
snapshot readable and whole, and a reader never sees a half-written folder. The commit is
a single small file, which object stores also write atomically. Earlier snapshots stay on
storage until a retention job of the operator removes them.

The row count is observed during the write itself (no second pass over the source), and
an empty source still gets an empty dated partition carrying the full schema.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martforge import hadoop_fs
from martforge.functions.stamps import STAMP, as_date, stamp_load_date
from martforge.workspace import remember_made


@dataclass
class WriteResult:
    path: str
    n_records: int


def source_dir(root: str, source: str) -> str:
    return f"{root.rstrip('/')}/{source}"


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite",
                  options: dict | None = None) -> int:
    """Write Parquet and return the number of rows written, counted by the write itself."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("n"))
    writer = observed.write.mode(mode)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["n"])


def _write_empty_partition(df: DataFrame, path: str, day: dt.date) -> None:
    """Leave the load date's own folder without rows, whatever an earlier load put there."""
    schema_only = df.drop(STAMP).limit(0).coalesce(1)
    schema_only.write.mode("overwrite").parquet(f"{path}/{STAMP}={day.isoformat()}")


def write_snapshot(df: DataFrame, root: str, source: str, load_date: dt.date | str, run_id: str | None = None) -> WriteResult:
    """Replace the staged snapshot of ``source`` with ``df`` stamped with ``load_date``."""
    spark = df.sparkSession
    day = as_date(load_date)
    run_id = run_id or uuid.uuid4().hex
    base = source_dir(root, source)
    snapshot = f"{base}/_snapshots/{run_id}"
    stamped = stamp_load_date(df, day)
    remember_made(snapshot)
    n = write_counted(stamped, snapshot, [STAMP], mode="errorifexists")
    if n == 0:
        _write_empty_partition(stamped, snapshot, day)
    commit = spark.createDataFrame(
        [(int(time.time() * 1000), run_id, snapshot, day, n)],
        "committed_ms long, run_id string, path string, load_date date, n_records long",
    )
    commit.coalesce(1).write.mode("append").json(f"{base}/_commits")
    return WriteResult(snapshot, n)


def write_dynamic(df: DataFrame, folder: str, load_date: dt.date | str) -> WriteResult:
    """Write a load into ``folder`` replacing only its own load-date partition."""
    day = as_date(load_date)
    stamped = stamp_load_date(df, day)
    n = write_counted(stamped, folder, [STAMP], options={"partitionOverwriteMode": "dynamic"})
    if n == 0:
        _write_empty_partition(stamped, folder, day)
    return WriteResult(folder, n)


def committed_snapshot(spark: SparkSession, root: str, source: str) -> str | None:
    """Path of the latest committed snapshot of a source, or None."""
    commits = f"{source_dir(root, source)}/_commits"
    if not hadoop_fs.has_data_files(spark, commits):
        return None
    latest = (
        spark.read.schema("committed_ms long, run_id string, path string, load_date date, n_records long")
        .json(commits)
        .orderBy(F.col("committed_ms").desc(), F.col("run_id").desc())
        .select("path")
        .first()
    )
    return latest["path"] if latest else None


def earlier_snapshots(spark: SparkSession, root: str, source: str) -> list[str]:
    """Folders of a source's snapshots other than the latest committed one."""
    return [
        path for path in hadoop_fs.folders(spark, f"{source_dir(root, source)}/_snapshots")
        if path != committed_snapshot(spark, root, source)
    ]
