"""Shared working folders for jobs that write (staging, warehouse, audit, checkpoints).

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``; every job
reads it from the session so that all executors see the same files. Only when the setting
is absent (a laptop or a test) is a private temporary folder created and registered as
the checkpoint directory for the rest of the session.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge import hadoop_fs

log = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, registering a local one if unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="martforge-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s (single machine only)", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, never used folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/martforge/{label}-{uuid.uuid4().hex[:12]}"


_made: set[str] = set()


def remember_made(path: str) -> None:
    """Note a new folder of data that this process has written."""
    _made.add(path)


def discard(spark: SparkSession, path: str) -> bool:
    """Delete a folder that this process has written; False, without deleting it, for any other."""
    if path not in _made:
        return False
    hadoop_fs.delete(spark, path)
    _made.remove(path)
    return True


def broadcast_if_small(df: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """Compute a table of short rows once, and have joins broadcast it if it has few rows."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= most_rows else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint folder.

    Used where a plan reads a table it is about to replace, and where a long lineage
    would otherwise be recomputed after an executor loss.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
