"""Append-only audit tables of load runs: events (CheckPoint) and statistics.

Every write is a new batch in its own subfolder, so concurrent writers never share a
temporary folder and nothing is ever updated in place. A run's current state is derived
from its events (see ``martforge.operators.audit``); the latest write wins by
``written_at``, never by arrival order.

An event id is claimed by creating an empty file named after it, which only one of several
writers can do, so ids never repeat.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge import hadoop_fs

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("run_key", T.StringType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
    ]
)

STATS_SCHEMA = T.StructType(
    [
        T.StructField("run_key", T.StringType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("source_label", T.StringType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("duration", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("duration_ms", T.LongType()),
    ]
)

STARTED, SUCCEED, FAILED = "Started", "Succeed", "Failed"

# Local file systems don't create files atomically, so threads of one program take turns.
_CLAIMING = threading.Lock()


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def iso_run_key(start_ms: int) -> str:
    """Compact ISO text of a UTC start time: ``.000`` dropped, then ``:00``."""
    t = dt.datetime.fromtimestamp(start_ms / 1000, dt.timezone.utc)
    text = t.strftime("%Y-%m-%dT%H:%M:%S") + f".{start_ms % 1000:03d}"
    if text.endswith(".000"):
        text = text[:-4]
        if text.endswith(":00"):
            text = text[:-3]
    return text


class AuditLog:
    """Events and statistics tables under one shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.events_dir = f"{self.root}/events"
        self.stats_dir = f"{self.root}/statistics"
        self._last_event_id: int | None = None

    def _read(self, folder: str, schema: T.StructType) -> DataFrame:
        if not hadoop_fs.has_data_files(self.spark, folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{folder}/*")

    def events(self) -> DataFrame:
        return self._read(self.events_dir, EVENT_SCHEMA)

    def statistics(self) -> DataFrame:
        return self._read(self.stats_dir, STATS_SCHEMA)

    def import_events(self, events: DataFrame) -> None:
        """Add an existing event history (e.g. from another store) as one batch."""
        events.select([F.col(f.name).cast(f.dataType) for f in EVENT_SCHEMA]).write.parquet(
            f"{self.events_dir}/batch-{uuid.uuid4().hex}"
        )
        self._last_event_id = None

    def append_events(self, rows: list[dict]) -> DataFrame:
        """Append events in one batch; event ids continue after the greatest one stored or claimed."""
        now = utc_now()
        records = [
            (
                self._claim_event_id(),
                r.get("run_key"),
                r.get("job_id"),
                r.get("source"),
                r.get("start_ms"),
                r["status"],
                r.get("written_at", now),
                r.get("error"),
            )
            for r in rows
        ]
        batch = self.spark.createDataFrame(records, EVENT_SCHEMA)
        batch.write.parquet(f"{self.events_dir}/batch-{uuid.uuid4().hex}")
        return batch

    def _claim_event_id(self) -> int:
        """The next free event id, now this writer's own.

        The greatest stored id is read once per writer; from there on, claims show what others took.
        """
        with _CLAIMING:
            if self._last_event_id is None:
                self._last_event_id = int(self.events().select(F.max("event_id")).first()[0] or 0)
            self._last_event_id += 1
            while not hadoop_fs.create_new(self.spark, f"{self.root}/event_ids/{self._last_event_id}"):
                self._last_event_id += 1
            return self._last_event_id

    def import_statistics(self, statistics: DataFrame) -> None:
        """Add statistics rows computed elsewhere as one batch, written now."""
        rows = statistics.withColumn("written_at", F.lit(utc_now()))
        rows.select([F.col(f.name).cast(f.dataType) for f in STATS_SCHEMA]).write.parquet(
            f"{self.stats_dir}/batch-{uuid.uuid4().hex}"
        )

    def append_statistics(self, rows: list[dict]) -> None:
        now = utc_now()
        records = [
            (
                r["run_key"],
                r["job_id"],
                r["source_label"],
                int(r["n_records"]),
                r["duration"],
                r.get("written_at", now),
                r.get("duration_ms"),
            )
            for r in rows
        ]
        self.spark.createDataFrame(records, STATS_SCHEMA).write.parquet(f"{self.stats_dir}/batch-{uuid.uuid4().hex}")

    def record_start(self, job_id: str, starts: list[tuple[str, int]]) -> DataFrame:
        """Record that loads of ``job_id`` started: one Started event per (source, start_ms)."""
        return self.append_events(
            [
                {"run_key": iso_run_key(ms), "job_id": job_id, "source": src, "start_ms": ms, "status": STARTED}
                for src, ms in starts
            ]
        )
