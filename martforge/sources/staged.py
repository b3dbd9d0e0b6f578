"""Reading staged snapshots back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.stamps import STAMP
from martforge.sinks.staged import committed_snapshot, source_dir


def normalize_stamp(df: DataFrame) -> DataFrame:
    """Expose the load date as ``ins_ts`` (a date) whatever case the folders used."""
    cols = []
    for c in df.columns:
        if c.lower() == STAMP:
            cols.append(F.col(f"`{c}`").cast("date").alias(STAMP))
        else:
            cols.append(F.col(f"`{c}`"))
    return df.select(*cols)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A plain date-partitioned folder (``ins_ts=`` or ``Ins_Ts=`` subfolders)."""
    return normalize_stamp(spark.read.parquet(folder))


def read_snapshot(spark: SparkSession, root: str, source: str) -> DataFrame:
    """The latest committed snapshot of a staged source, with its load date(s).

    A folder written without commits (history kept per date, or by another tool) is read
    as a plain partitioned folder.
    """
    path = committed_snapshot(spark, root, source)
    return read_folder(spark, path or source_dir(root, source))
