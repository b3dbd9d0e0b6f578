"""Load-audit state derived from the append-only event and statistics history.

A run is a distinct (run_key, job_id, source); NULL job or source take part in identity
like values (``groupBy`` groups NULLs together). The current status of a run is the status
of its event with the latest ``written_at``, ties to the greatest ``event_id``, so a late
delivery of an old event never undoes a newer one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.timefmt import readable_duration, utc_date_of_millis

RUN = ["run_key", "job_id", "source"]


def current_status(events: DataFrame) -> DataFrame:
    """One row per run with its current status and the last Succeed write time."""
    latest = F.struct("written_at", "event_id")
    return events.groupBy(*RUN).agg(
        F.min("start_ms").alias("start_ms"),
        F.max_by("status", latest).alias("status"),
        F.max("written_at").alias("last_written_at"),
        F.count(F.lit(1)).alias("n_events"),
        F.max(F.when(F.col("status") == "Succeed", F.col("written_at"))).alias("succeed_written_at"),
    )


def status_view(events: DataFrame) -> DataFrame:
    return current_status(events).select(*RUN, "start_ms", "status", "last_written_at", "n_events")


def elapsed(events: DataFrame) -> DataFrame:
    """Successful runs with their real duration: last Succeed write minus start."""
    runs = current_status(events).where(F.col("status") == "Succeed")
    return runs.select(
        *RUN,
        "start_ms",
        (F.unix_millis(F.col("succeed_written_at")) - F.col("start_ms")).alias("duration_ms"),
    )


def readable(events: DataFrame) -> DataFrame:
    runs = elapsed(events)
    return runs.select(*RUN, "duration_ms", readable_duration(F.col("duration_ms")).alias("duration"))


def statistics(events: DataFrame, stats: DataFrame) -> DataFrame:
    """Statistics of successful runs with the logged row count and the real duration.

    The logged ``duration`` text is ignored. Among several statistics rows of a run the
    latest ``written_at`` wins; exact repeats collapse.
    """
    runs = elapsed(events)
    logged = stats.select(
        F.col("run_key").alias("s_run_key"),
        F.col("job_id").alias("s_job_id"),
        "source_label",
        "n_records",
        "written_at",
    ).distinct()
    joined = runs.join(
        logged,
        (F.col("run_key") == F.col("s_run_key"))
        & (F.col("job_id") == F.col("s_job_id"))
        & F.col("source_label").startswith(F.concat(F.col("source"), F.lit("("))),
        "left",
    )
    best = joined.groupBy(*RUN, "duration_ms").agg(
        F.max_by(
            F.struct("source_label", "n_records"),
            F.struct("written_at", "source_label", "n_records"),
        ).alias("s")
    )
    return best.select(
        *RUN,
        F.col("run_key").alias("started_at"),
        F.col("s.source_label").alias("source_label"),
        F.col("s.n_records").alias("n_records"),
        "duration_ms",
        readable_duration(F.col("duration_ms")).alias("duration"),
    )


def complete_runs(events: DataFrame, stats: DataFrame) -> DataFrame:
    """Every run with its final status and, for successful runs, its statistics."""
    runs = status_view(events)
    st = statistics(events, stats).select(
        *[F.col(c).alias(f"st_{c}") for c in RUN], "n_records", "duration_ms", "duration"
    )
    cond = None
    for c in RUN:
        term = F.col(c).eqNullSafe(F.col(f"st_{c}"))
        cond = term if cond is None else cond & term
    return runs.join(st, cond, "left").select(*RUN, "status", "n_records", "duration_ms", "duration")


def key_collisions(events: DataFrame) -> DataFrame:
    """Run keys shared by two or more runs."""
    runs = events.select(*RUN).distinct()
    return (
        runs.groupBy("run_key")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.count_distinct("job_id").alias("n_jobs"),
            F.array_sort(F.collect_set("source")).alias("sources"),
        )
        .where(F.col("n_runs") > 1)
    )


def stuck(events: DataFrame, as_of: dt.datetime | None = None, hours: float = 6) -> DataFrame:
    """Runs still ``Started`` whose start lies more than ``hours`` before ``as_of``.

    ``as_of`` defaults to the latest ``written_at`` of the history, taken as a scalar
    subquery so the plan stays lazy.
    """
    if as_of is None:
        t_ms = events.select(F.unix_millis(F.max("written_at"))).scalar()
    else:
        t_ms = F.unix_millis(F.lit(as_of).cast("timestamp"))
    runs = status_view(events).where(F.col("status") == "Started")
    age_ms = t_ms - F.col("start_ms")
    return runs.where(age_ms > F.lit(hours * 3_600_000)).select(
        *RUN, "start_ms", (age_ms / F.lit(3_600_000.0)).alias("age_hours")
    )


def failure_rate_daily(events: DataFrame) -> DataFrame:
    runs = status_view(events).where(F.col("source").isNotNull())
    daily = runs.groupBy(utc_date_of_millis(F.col("start_ms")).alias("day"), "source").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(F.col("status") == "Failed", 1)).alias("n_failed"),
        F.count(F.when(F.col("status") == "Started", 1)).alias("n_stuck"),
    )
    return daily.select("*", (F.col("n_failed") / F.col("n_runs")).cast("double").alias("failure_rate"))


def duration_by_source(events: DataFrame) -> DataFrame:
    """Successful durations per source and UTC month: count, interpolated p50 and p95, max.

    Groups are (source, month) of load runs, a few hundred values each, so the exact
    interpolated percentile is affordable.
    """
    runs = elapsed(events).where(F.col("source").isNotNull())
    month = F.trunc(utc_date_of_millis(F.col("start_ms")), "month")
    return runs.groupBy("source", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_success"),
        F.percentile(F.col("duration_ms"), F.lit(0.5)).cast("double").alias("p50_ms"),
        F.percentile(F.col("duration_ms"), F.lit(0.95)).cast("double").alias("p95_ms"),
        F.max("duration_ms").cast("bigint").alias("max_ms"),
    )


def reconcile_online_counts(stats: DataFrame, drop_scan: DataFrame, folder: str = "outbound/") -> DataFrame:
    """Logged row counts of online-feed loads against the data lines of the named files."""
    logged = (
        stats.where(F.col("source_label").startswith("OL("))
        .select("run_key", "job_id", "source_label", "n_records", "written_at")
        .distinct()
        .groupBy("run_key", "job_id", "source_label")
        .agg(F.max_by("n_records", F.struct("written_at", "n_records")).alias("logged"))
    )
    named = logged.select(
        "run_key",
        "job_id",
        F.concat(F.lit(folder), F.regexp_extract("source_label", r"^OL\((.*)\)$", 1)).alias("file_name"),
        "logged",
    )
    actual = drop_scan.select("file_name", F.col("n_data_lines").alias("actual"))
    return named.join(actual, "file_name", "left").select(
        "run_key", "job_id", "file_name", "logged", "actual", (F.col("logged") == F.col("actual")).alias("matches")
    )
