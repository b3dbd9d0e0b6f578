"""Small file-system checks through the session's Hadoop configuration.

Paths may be on any Hadoop file system (``file://``, ``hdfs://``, ``s3a://``); the check
runs on the driver and touches only metadata.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one non-hidden entry."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(p))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders directly inside a folder; none if it doesn't exist."""
    fs, p = _fs_and_path(spark, path)
    return [f"{path.rstrip('/')}/{st.getPath().getName()}" for st in fs.listStatus(p) if st.isDirectory()] if fs.exists(p) else []


def delete(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False when it exists already."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.createNewFile(p))
