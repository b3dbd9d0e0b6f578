"""Staging a growing drop folder by parsing only its new and changed files.

Each snapshot has a list of its files with a checksum of their lines. The next run keeps the staged
rows of files whose checksum is the same, however often they were copied or touched, and parses the
others. The list belongs to its snapshot, so a run that stops before the snapshot is committed leaves
the old snapshot and the old list in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans.staging import online_rows
from martforge.sinks.staged import committed_snapshot, source_dir, write_snapshot
from martforge.sources.staged import read_snapshot
from martforge.workspace import cut_lineage

CHECKSUM = ["n_lines", "checksum_a", "checksum_b"]


def file_checksums(lines: DataFrame) -> DataFrame:
    """Number of lines and two 64-bit checksums of each file's numbered lines."""
    content = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line")).alias(name) for seed, name in ((1, "checksum_a"), (2, "checksum_b"))],
    )
    return content.where("file_name IS NOT NULL")


def staged_files(spark: SparkSession, staging_root: str, source: str) -> DataFrame:
    """Files of the latest committed snapshot with the checksums that they had."""
    snapshot = committed_snapshot(spark, staging_root, source)
    if snapshot is None:
        return spark.createDataFrame([], "file_name string, n_lines bigint, checksum_a bigint, checksum_b bigint")
    return spark.read.parquet(f"{source_dir(staging_root, source)}/_files/{snapshot.rpartition('/')[2]}")


def stage_changed_files(lines: DataFrame, staging_root: str, load_date, source: str = "OL") -> DataFrame:
    """Replace the snapshot of a drop folder, given as ``file_name, line_no, line``.

    Returns one row per file: ``state`` (new, changed or unchanged) and ``n_rows`` in the new
    snapshot. Files that are no longer in the folder leave the snapshot. Lines without a file
    name can't be followed and are left out.
    """
    spark = lines.sparkSession
    known = staged_files(spark, staging_root, source).select("file_name", F.struct(*CHECKSUM).alias("before"))
    now = F.struct(*CHECKSUM)
    state = F.when(F.col("before").isNull(), "new").when(F.col("before") == now, "unchanged").otherwise("changed")
    files = cut_lineage(file_checksums(lines).join(known, "file_name", "left").select("file_name", *CHECKSUM, state.alias("state")))
    rows = online_rows(lines.join(files.where("state != 'unchanged'"), "file_name", "left_semi"))
    if committed_snapshot(spark, staging_root, source):
        kept = read_snapshot(spark, staging_root, source).join(files.where("state = 'unchanged'"), "file_name", "left_semi")
        rows = kept.select(rows.columns).unionByName(rows)
    run_id = uuid.uuid4().hex
    files.drop("state").write.parquet(f"{source_dir(staging_root, source)}/_files/{run_id}")
    write_snapshot(rows, staging_root, source, load_date, run_id)
    counts = read_snapshot(spark, staging_root, source).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))
    return files.join(counts, "file_name", "left").select("file_name", "state", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
