"""The staging job: each configured source is read, stamped with the load date and written
as a date-partitioned Parquet snapshot, with every load audited.

For each enabled source, in list order: record ``Started``; read; stamp; write the snapshot
while counting its rows; append the statistics row; then record ``Succeed``. The final status
is written only after the statistics, so a failed statistics write can never leave a run
marked successful. A failing source is recorded ``Failed`` with its error text and the
remaining sources still run.

`stage_side_by_side` does the same for all sources at once and gives up on those that hang.
"""

from __future__ import annotations

import logging
import re
import time
import traceback
import uuid
from dataclasses import dataclass
from functools import partial
from typing import Callable

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sinks.audit_log import FAILED, SUCCEED, AuditLog, iso_run_key
from martforge.sinks.staged import write_snapshot
from martforge.sources.pipe_text import ONLINE_COLUMNS, parse_lines
from martforge.tables import Tables

log = logging.getLogger(__name__)

Reader = Callable[[], DataFrame]
# Changes the rows of a source, given its name, before they are staged.
Screen = Callable[[str, DataFrame], DataFrame]

OUTCOME_SCHEMA = "source string, status string, n_records bigint, error string"


@dataclass(frozen=True)
class FeedSource:
    name: str
    list_pos: int
    kind: str
    location: str
    object_name: str
    delimiter: str = "|"
    has_header: bool = True
    enabled: bool = True
    columns: tuple[str, ...] = tuple(ONLINE_COLUMNS)
    n_ranges: int = 8


def configured_sources(feed_sources: DataFrame, enabled_only: bool = True) -> list[FeedSource]:
    """The source list from the configuration table, in list order (a handful of rows).

    The table may also have `columns`, those to read from a drop folder, and `n_ranges`, the
    number of connections that read a database table at once.
    """
    out = []
    for row in feed_sources.orderBy("list_pos").collect():
        r = row.asDict()
        further = {name: r[name] for name in ("columns", "n_ranges") if r.get(name)}
        out.append(FeedSource(
            r["source_name"], r["list_pos"], r["kind"], r["location"], r["object_name"], r["delimiter"], r["has_header"],
            r["enabled"], **further,
        ))
    return [s for s in out if s.enabled] if enabled_only else out


def online_rows(lines: DataFrame, delimiter: str = "|", has_header: bool = True,
                columns: tuple[str, ...] = tuple(ONLINE_COLUMNS)) -> DataFrame:
    """Parsed drop-folder rows as staged: the field texts plus raw and header field counts,
    kept so that validation can later run from staging. Columns that the files have but the
    source's configuration doesn't are in the map ``extra``."""
    return parse_lines(
        lines, list(columns), keep_raw=True, delimiter=delimiter, has_header=has_header, keep_extra=True
    ).drop("line")


def kind_reader(spark: SparkSession, source: FeedSource, jdbc_options: dict | None = None, n_ranges: int | None = None) -> Reader:
    """Reader for a source from its configured kind and location."""
    from martforge.sources.drop_folder import read_lines, read_pipe_csv
    from martforge.sources.jdbc import read_ranges

    if source.kind == "remote_csv":
        return lambda: online_rows(
            read_lines(spark, source.location, source.object_name), source.delimiter, source.has_header, source.columns
        )
    if source.kind == "object_csv":
        path = f"{source.location.rstrip('/')}/{source.object_name}"
        return lambda: read_pipe_csv(spark, path, delimiter=source.delimiter, has_header=source.has_header)
    if source.kind == "jdbc":
        opts = dict(jdbc_options or {})
        key = opts.pop("partitionColumn", "app_transaction_id")
        return lambda: read_ranges(spark, source.location, source.object_name, key, n_ranges or source.n_ranges, properties=opts)
    raise ValueError(f"unknown source kind {source.kind!r}")


def table_readers(t: Tables) -> dict[str, Reader]:
    """Readers backed by the raw input tables: the drop folder held as lines, the store
    table and the registration export."""
    return {
        "OL": lambda: online_rows(t.online_txn_lines),
        "SB": lambda: t.store_txn,
        "1CP": lambda: t.consumer_feed,
    }


def _readable(ms: int) -> str:
    return f"{(ms // 3_600_000) % 24}h:{(ms // 60_000) % 60}m:{(ms // 1000) % 60}s"


def error_text(exc: Exception, options: dict | None = None) -> str:
    """What went wrong, without the login that a database driver may repeat."""
    text = "".join(traceback.format_exception_only(type(exc), exc)).strip()
    for name in ("password", "user"):
        if (options or {}).get(name):
            text = re.sub(rf"(?<!\w){re.escape(options[name])}(?!\w)", "***", text)
    return text


def stage_one(source: FeedSource, reader: Reader, staging_root: str, audit: AuditLog, load_date, job_id: str,
              jdbc_options: dict | None = None, screen: Screen | None = None, start_ms: int | None = None) -> tuple:
    start_ms = start_ms or int(time.time() * 1000)
    run_key = iso_run_key(start_ms)
    base = {"run_key": run_key, "job_id": job_id, "source": source.name, "start_ms": start_ms}
    try:
        audit.append_events([{**base, "status": "Started"}])
        rows = screen(source.name, reader()) if screen else reader()
        result = write_snapshot(rows, staging_root, source.name, load_date, run_id=uuid.uuid4().hex)
        took = int(time.time() * 1000) - start_ms
        audit.append_statistics(
            [
                {
                    "run_key": run_key,
                    "job_id": job_id,
                    "source_label": f"{source.name}({source.object_name})",
                    "n_records": result.n_records,
                    "duration": _readable(took),
                    "duration_ms": took,
                }
            ]
        )
        audit.append_events([{**base, "status": SUCCEED}])
        return (source.name, SUCCEED, result.n_records, None)
    except Exception as exc:  # a failing source must not stop the others
        error = error_text(exc, jdbc_options)
        try:
            audit.append_events([{**base, "status": FAILED, "error": error}])
        except Exception:  # the outcome row still tells of the failure
            log.exception("could not record the failure of source %s", source.name)
        return (source.name, FAILED, None, error)


def _read_by_kind(spark: SparkSession, source: FeedSource, jdbc_options: dict | None = None) -> DataFrame:
    """Find the reader only when the source is read, so that an unknown kind fails that source alone."""
    return kind_reader(spark, source, jdbc_options)()


def stage_sources(spark: SparkSession, sources: list[FeedSource], readers: dict[str, Reader], staging_root: str,
                  audit: AuditLog, load_date, job_id: str | None = None,
                  jdbc_options: dict[str, dict] | None = None, screen: Screen | None = None) -> DataFrame:
    """Stage every source in order; returns one outcome row per source.

    A source without a reader is read by its kind. `jdbc_options` holds user, password, driver
    and the like by source name, so that secrets stay out of the configuration table.
    """
    job_id = job_id or spark.sparkContext.applicationId
    outcomes = []
    for src in sources:
        options = (jdbc_options or {}).get(src.name)
        reader = readers.get(src.name) or partial(_read_by_kind, spark, src, options)
        outcomes.append(stage_one(src, reader, staging_root, audit, load_date, job_id, options, screen))
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)


def stage_side_by_side(spark: SparkSession, sources: list[FeedSource], readers: dict[str, Reader], staging_root: str,
                       audit: AuditLog, load_date, time_limit: float, job_id: str | None = None,
                       jdbc_options: dict[str, dict] | None = None, screen: Screen | None = None) -> DataFrame:
    """Stage all sources at the same time; returns the outcome rows of `stage_sources`, in list order.

    Each source has a thread and a scheduler pool of its own, named after it. One that has not
    ended after `time_limit` seconds is recorded as failed. Its Spark jobs are cancelled, also
    those that it would still start, so it can't replace its snapshot later; the others go on.
    """
    job_id = job_id or spark.sparkContext.applicationId
    context, ended, loads = spark.sparkContext, {}, []

    def load(source: FeedSource, group: str, start_ms: int) -> None:
        context.setJobGroup(group, f"stage {source.name}", interruptOnCancel=True)
        context.setLocalProperty("spark.scheduler.pool", source.name)
        options = (jdbc_options or {}).get(source.name)
        reader = readers.get(source.name) or partial(_read_by_kind, spark, source, options)
        ended[group] = stage_one(source, reader, staging_root, audit, load_date, job_id, options, screen, start_ms)

    for source in sources:
        time.sleep(0.002)  # runs are known by their start in milliseconds
        group, start_ms = f"stage-{source.name}-{uuid.uuid4().hex}", int(time.time() * 1000)
        thread = InheritableThread(target=load, args=(source, group, start_ms), daemon=True)
        thread.start()
        loads.append((source, group, start_ms, thread))

    # Cancel every late source before writing anything: their tasks may hold all cores.
    for _, group, start_ms, thread in loads:
        thread.join(max(0.0, start_ms / 1000 + time_limit - time.time()))
        if group not in ended:
            ended[group] = None
            context._jsc.sc().cancelJobGroupAndFutureJobs(group)
    outcomes = [ended[group] for _, group, _, _ in loads]
    error = f"TimeoutError: not staged within {time_limit:g} seconds"
    late = [(source.name, start_ms) for (source, _, start_ms, _), outcome in zip(loads, outcomes) if outcome is None]
    if late:
        audit.append_events([
            {"run_key": iso_run_key(ms), "job_id": job_id, "source": name, "start_ms": ms, "status": FAILED, "error": error}
            for name, ms in late
        ])
    rows = [outcome or (source.name, FAILED, None, error) for (source, *_), outcome in zip(loads, outcomes)]
    return spark.createDataFrame(rows, OUTCOME_SCHEMA)


def prior_status(events: DataFrame, job_id: str) -> DataFrame:
    """Final status of ``job_id``'s latest run per source (greatest start, then run key)."""
    from martforge.operators.audit import status_view

    runs = status_view(events.where(F.col("job_id") == job_id))
    return runs.groupBy("source").agg(
        F.max_by("status", F.struct("start_ms", "run_key")).alias("prior_status")
    )


def resume_stage(spark: SparkSession, sources: list[FeedSource], readers: dict[str, Reader], staging_root: str,
                 audit: AuditLog, history: DataFrame, stopped_job: str, load_date, job_id: str | None = None,
                 screen: Screen | None = None) -> DataFrame:
    """Re-stage only the sources the stopped job did not finish successfully."""
    prior = {r.source: r.prior_status for r in prior_status(history, stopped_job).collect()}
    job_id = job_id or f"{spark.sparkContext.applicationId}-resume-{uuid.uuid4().hex[:8]}"
    rows = []
    for src in sources:
        before = prior.get(src.name)
        if before == SUCCEED:
            rows.append((src.name, before, "skip", None))
            continue
        reader = readers.get(src.name) or partial(_read_by_kind, spark, src)
        _, status, _, _ = stage_one(src, reader, staging_root, audit, load_date, job_id, screen=screen)
        rows.append((src.name, before, "rerun", status))
    return spark.createDataFrame(rows, "source string, prior_status string, action string, status string")
