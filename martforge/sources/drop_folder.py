"""Drop folders of delimited text files.

``read_lines`` turns every file of a folder into ``(file_name, line_no, line)`` rows, the
shape the pipe parser works on. Large files are read in several splits. Any Hadoop file system
URI works, so executors read the files directly.

``read_pipe_csv`` is the plain reader for an export with a header and one fixed layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def located(lines: DataFrame) -> DataFrame:
    """Lines of a text source with their file and the start of the split that held them."""
    return lines.select("value", "_metadata.file_path", "_metadata.file_block_start")


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of each file from 1, from the lines that the splits before them hold.

    ``file_name`` is ``<folder name>/<file name>``. A task reads a split in order, so a line's
    place in it needs no sort, and no file gathers in one task.
    """
    placed = lines.withColumn("place", F.monotonically_increasing_id())
    split = ["file_path", "file_block_start"]
    before = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = placed.groupBy(*split).agg(F.min("place").alias("first_place"), F.count(F.lit(1)).alias("n_lines"))
    offsets = splits.select(*split, "first_place", F.coalesce(F.sum("n_lines").over(before), F.lit(0)).alias("n_before"))
    # One row per split, which the driver lists anyway; so the lines stay where they were read.
    return placed.join(F.broadcast(offsets), split).select(
        F.regexp_extract("file_path", r"([^/]+/[^/]+)$", 1).alias("file_name"),
        (F.col("place") - F.col("first_place") + F.col("n_before") + 1).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Numbered lines of every file in ``folder``; only a line feed ends a line."""
    return number_lines(located(spark.read.option("lineSep", "\n").text(f"{folder.rstrip('/')}/{pattern}")))


def read_pipe_csv(spark: SparkSession, path: str, multi_line: bool = True, delimiter: str = "|",
                  has_header: bool = True) -> DataFrame:
    """Delimited text of one layout; every column is read as text.

    Quoted values may hold delimiters, doubled quotes and spaces; empty ones are NULL. They may
    also hold line breaks, for which a task reads a whole file. Without `multi_line`, large files
    are read in several splits and each line is a row. `feed_file` is the path of each row's file,
    unless the export has such a column itself.
    """
    rows = (
        spark.read.option("sep", delimiter)
        .option("header", str(has_header).lower())
        .option("inferSchema", "false")
        .option("multiLine", str(multi_line).lower())
        .option("escape", '"')
        .csv(path)
    )
    rows = rows.select([F.when(F.length(F.col(f"`{name}`")) > 0, F.col(f"`{name}`")).alias(name) for name in rows.columns])
    if "feed_file" in rows.columns:
        return rows
    return rows.withColumn("feed_file", F.input_file_name())
