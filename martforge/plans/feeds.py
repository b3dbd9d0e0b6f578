"""Reports on the raw feeds: the online drop folder and the registration export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge import hadoop_fs
from martforge.operators import online_feed, registrations
from martforge.sinks.staged import write_snapshot
from martforge.sources.pipe_text import parse_lines, scan_files
from martforge.tables import Tables
from martforge.workspace import cut_lineage, fresh_dir


def parse_pipe_csv_lines_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return parse_lines(Tables(spark, root).online_txn_lines)


def scan_drop_folder_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return scan_files(Tables(spark, root).online_txn_lines).drop("has_trailer")


def stage_valid_online_rows(lines: DataFrame, staging_root: str, quarantine: str, load_date) -> DataFrame:
    """Validate the online feed: valid rows are staged as `OL_VALID`, failing lines are added to a quarantine table.

    Returns every data line with its typed values or its reason.
    """
    validated = cut_lineage(online_feed.validate(lines))
    online_feed.quarantine(validated).write.mode("append").parquet(quarantine)
    write_snapshot(online_feed.valid_rows(validated), staging_root, "OL_VALID", load_date)
    return validated.drop("line")


def validate_online_feed_from_tables(spark: SparkSession, root: str, load_date="2024-01-31") -> DataFrame:
    work = fresh_dir(spark, "validate-ol")
    lines = Tables(spark, root).online_txn_lines
    return stage_valid_online_rows(lines, f"{work}/staging", f"{work}/quarantine", load_date)


def dedupe_online_txn_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return online_feed.dedupe(online_feed.validate(Tables(spark, root).online_txn_lines))


def feed_trailer_check_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return online_feed.trailer_check(Tables(spark, root).online_txn_lines)


def feed_schema_drift_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return online_feed.schema_drift(Tables(spark, root).online_txn_lines)


def late_online_txn_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return online_feed.lateness(online_feed.validate(Tables(spark, root).online_txn_lines))


def restate_closed_months_from_tables(spark: SparkSession, root: str, closing_day: int = 5) -> DataFrame:
    return online_feed.restate_closed_months(online_feed.validate(Tables(spark, root).online_txn_lines), closing_day)


def normalize_consumer_text_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return registrations.normalize(Tables(spark, root).consumer_feed)


def latest_consumer_profile_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return registrations.latest_profile(registrations.normalize(Tables(spark, root).consumer_feed))


def update_history(spark: SparkSession, feed: DataFrame, folder: str) -> DataFrame:
    """Bring the stored consumer history up to date with the registration export.

    The first run builds it from all files at once. Later runs merge each newer file, oldest
    first. Every state is kept in a folder named for the last file date that it includes.
    """
    choices = registrations.file_choices(registrations.normalize(feed)).where(F.col("file_date").isNotNull())
    history = None
    if hadoop_fs.has_data_files(spark, folder):
        states = spark.read.parquet(folder)
        through = states.select(F.max("through")).first()[0]
        history = states.where(F.col("through") == F.lit(through)).drop("through")
        choices = choices.where(F.col("file_date") > F.lit(through))
    choices = cut_lineage(choices)
    dates = [r[0] for r in choices.select("file_date").distinct().orderBy("file_date").collect()]
    if history is None:
        steps = [(dates[-1], registrations.versions_from_choices(choices))] if dates else []
    else:
        steps = [(day, None) for day in dates]
    for day, state in steps:
        if state is None:
            state = registrations.merge_history(history, choices.where(F.col("file_date") == F.lit(day)))
        state.write.parquet(f"{folder}/through={day}")
        history = spark.read.parquet(f"{folder}/through={day}")
    return registrations.versions_from_choices(choices) if history is None else history


def consumer_dim_history_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return update_history(spark, Tables(spark, root).consumer_feed, f"{fresh_dir(spark, 'history')}/consumers")


def household_links_from_tables(spark: SparkSession, root: str) -> DataFrame:
    normalized = registrations.normalize(Tables(spark, root).consumer_feed)
    return registrations.household_links(normalized, registrations.latest_profile(normalized))


def quarantine_registrations(feed: DataFrame, quarantine: str) -> DataFrame:
    """Add failing registration rows, as they came, to a quarantine table; returns their counts per file and reason."""
    failing = cut_lineage(registrations.validate_registrations(feed).where(F.col("reason").isNotNull()))
    failing.write.mode("append").parquet(quarantine)
    return failing.groupBy("feed_file", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def validate_registrations_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_registrations(Tables(spark, root).consumer_feed, f"{fresh_dir(spark, 'validate-1cp')}/quarantine")


def duplicate_consumer_match_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return registrations.duplicate_candidates(registrations.normalize(Tables(spark, root).consumer_feed))
