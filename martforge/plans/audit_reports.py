"""Reports over the load-audit history (events and statistics)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.stamps import source_label
from martforge.functions.timefmt import epoch_to_local_time, iso_time_text
from martforge.operators import audit
from martforge.operators.intervals import overlapping_pairs
from martforge.sinks.audit_log import AuditLog
from martforge.sources.pipe_text import scan_files
from martforge.tables import LOAD_STATS, Tables, table_path
from martforge.workspace import cut_lineage, fresh_dir

STATS_SCHEMA = T.StructType(
    [
        T.StructField("run_key", T.StringType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("source_label", T.StringType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("duration", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


def audit_current_status_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return audit.status_view(Tables(spark, root).load_events)


def elapsed_millis_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return audit.elapsed(Tables(spark, root).load_events).drop("start_ms")


def readable_duration_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return audit.readable(Tables(spark, root).load_events)


def record_statistics(log: AuditLog, events: DataFrame, stats: DataFrame) -> DataFrame:
    """Append the rebuilt statistics of successful runs to the log's statistics table."""
    rebuilt = cut_lineage(audit.statistics(events, stats))
    log.import_statistics(rebuilt)
    return rebuilt


def audit_record_statistics_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return record_statistics(AuditLog(spark, fresh_dir(spark, "statistics")), t.load_events, t.load_stats)


def audit_complete_run_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.complete_runs(t.load_events, t.load_stats)


def run_key_collisions_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return audit.key_collisions(Tables(spark, root).load_events)


def stuck_runs_from_tables(spark: SparkSession, root: str, hours: float = 6) -> DataFrame:
    return audit.stuck(Tables(spark, root).load_events, hours=hours)


def load_duration_by_source_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return audit.duration_by_source(Tables(spark, root).load_events)


def source_failure_rate_daily_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return audit.failure_rate_daily(Tables(spark, root).load_events)


def reconcile_logged_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.reconcile_online_counts(t.load_stats, scan_files(t.online_txn_lines))


def epoch_to_local_time_from_tables(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    events = Tables(spark, root).load_events
    return events.select("event_id", epoch_to_local_time(F.col("start_ms"), zone).alias("start_local"))


def iso_time_text_from_tables(spark: SparkSession, root: str) -> DataFrame:
    events = Tables(spark, root).load_events
    return events.select("event_id", iso_time_text(F.col("written_at")).alias("written_text"))


def source_label_from_tables(spark: SparkSession, root: str) -> DataFrame:
    sources = Tables(spark, root).feed_sources
    return sources.select("source_name", source_label(F.col("source_name"), F.col("object_name")).alias("label"))


def scan_audit_table(spark: SparkSession, path: str, schema: T.StructType = STATS_SCHEMA) -> DataFrame:
    """Every stored item of an audit table, read with its fixed schema."""
    return spark.read.schema(schema).parquet(path)


def audit_scan_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return scan_audit_table(spark, table_path(root, LOAD_STATS))


def overlapping_loads(events: DataFrame) -> DataFrame:
    """Pairs of load runs that ran at the same time; two of one source overwrite each other's snapshot.

    A run lasts from its start to its last audit entry.
    """
    runs = audit.status_view(events).where("source IS NOT NULL").select(
        *audit.RUN, F.col("start_ms").alias("start"), F.unix_millis("last_written_at").alias("end")
    )
    return overlapping_pairs(runs, ["run_key", "source", "job_id"]).select(
        *[f"{side}_{name}" for side in "ab" for name in audit.RUN],
        (F.least("a_end", "b_end") - F.col("b_start")).alias("overlap_ms"),
        (F.col("a_source") == F.col("b_source")).alias("same_source"),
    )


def overlapping_loads_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return overlapping_loads(Tables(spark, root).load_events)
