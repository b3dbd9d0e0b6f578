"""Publishing to the warehouse: catalog tables, or tables of an outside database with caller options.

Connection options are passed per call and never stored with the table, so secrets stay
with the caller's secret store.

Every table is first written beside the old one, as a new version, and switched over once that is
complete. A failed write leaves the old table as it was, and a query may read the table that it
replaces. Several tables can be switched together. In an outside database that is one transaction,
so readers never meet tables of different builds. In the catalog the names change one after
another, at once but not as one step. Folders of earlier catalog versions stay until the
warehouse's own retention removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from martforge import hadoop_fs
from martforge.workspace import discard, remember_made


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create the warehouse schema if it is missing (optionally at a shared location)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}{where}")


def write_version(df: DataFrame, name: str, fmt: str = "parquet", jdbc_url: str | None = None,
                  options: dict | None = None) -> str:
    """Write the next version of table ``name`` beside it; returns the version's table or folder."""
    version = f"{name}_{uuid.uuid4().hex[:12]}"
    if jdbc_url is not None:
        try:
            df.write.format("jdbc").options(url=jdbc_url, dbtable=version, **(options or {})).save()
        except Exception:
            drop_versions(df.sparkSession, {name: version}, jdbc_url, options)
            raise
        return version
    spark = df.sparkSession
    schema, _, table = name.rpartition(".")
    database = spark.catalog.getDatabase(schema or spark.catalog.currentDatabase())
    folder = f"{database.locationUri.rstrip('/')}/{table}-{uuid.uuid4().hex}"
    remember_made(folder)
    df.write.format(fmt).save(folder)
    return folder


def switch_versions(spark: SparkSession, versions: dict[str, str], fmt: str = "parquet", jdbc_url: str | None = None,
                    options: dict | None = None) -> None:
    """Let each table name stand for its new version, all of them together."""
    if jdbc_url is None:
        for name, folder in versions.items():
            _switch_table(spark, name, folder, fmt)
        return
    with connection(spark, jdbc_url, options) as database:
        old = {name: f"{name}_old_{uuid.uuid4().hex[:8]}" for name in versions if _has_table(database, name)}
        database.setAutoCommit(False)
        _execute(database, *rename_statements(jdbc_url, [*old.items(), *[(new, name) for name, new in versions.items()]]))
        database.commit()
        _execute(database, *[f"DROP TABLE {name}" for name in old.values()])
        database.commit()


def drop_versions(spark: SparkSession, versions: dict[str, str], jdbc_url: str | None = None, options: dict | None = None) -> None:
    """Give up new versions that were written but not switched to."""
    if jdbc_url is None:
        for folder in versions.values():
            discard(spark, folder)
        return
    with connection(spark, jdbc_url, options) as database:
        _execute(database, *[f"DROP TABLE {version}" for version in versions.values() if _has_table(database, version)])


def rename_statements(jdbc_url: str, renames: list[tuple[str, str]]) -> list[str]:
    """SQL that renames schema-qualified tables in order, in the words of the database."""
    kind = jdbc_url.split(":")[1]
    if kind in ("mysql", "mariadb"):  # its DDL commits at once, but one statement can rename several tables
        return ["RENAME TABLE " + ", ".join(f"{old} TO {new}" for old, new in renames)]
    verb = "RENAME TABLE {} TO {}" if kind == "derby" else "ALTER TABLE {} RENAME TO {}"
    return [verb.format(old, new.rpartition(".")[2]) for old, new in renames]


@contextmanager
def connection(spark: SparkSession, jdbc_url: str, options: dict | None = None) -> Iterator[JavaObject]:
    """A connection of Spark's driver to the database, rolled back unless committed."""
    jvm = spark.sparkContext._jvm
    settings = jvm.PythonUtils.toScalaMap({key: str(value) for key, value in (options or {}).items()})
    jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(jdbc_url, "unused", settings)
    database = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(jdbc_url).createConnectionFactory(jdbc).apply(-1)
    try:
        yield database
    finally:
        if not database.getAutoCommit():
            database.rollback()
        database.close()


def _execute(database: JavaObject, *statements: str) -> None:
    call = database.createStatement()
    for statement in statements:
        call.execute(statement)
    call.close()


def _has_table(database: JavaObject, name: str) -> bool:
    schema, _, table = name.rpartition(".")
    found = database.getMetaData().getTables(None, None, None, None)
    while found.next():
        if found.getString("TABLE_NAME").lower() == table.lower() and (found.getString("TABLE_SCHEM") or schema).lower() == schema.lower():
            return True
    return False


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet", jdbc_url: str | None = None,
                    options: dict | None = None) -> None:
    """Replace the whole content of table ``name`` with ``df``, keeping names and types."""
    version = write_version(df, name, fmt, jdbc_url, options)
    switch_versions(df.sparkSession, {name: version}, fmt, jdbc_url, options)


def _switch_table(spark: SparkSession, name: str, folder: str, fmt: str) -> None:
    """Let a table name stand for the data in a folder; one atomic step if the columns stay the same."""
    written = spark.read.format(fmt).load(folder)
    if spark.catalog.tableExists(name):
        if spark.table(name).dtypes == written.dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=folder, source=fmt)


def earlier_versions(spark: SparkSession, name: str) -> list[str]:
    """Folders of a catalog table's replaced versions."""
    schema, _, table = name.rpartition(".")
    root = spark.catalog.getDatabase(schema or spark.catalog.currentDatabase()).locationUri
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    versions = [path for path in hadoop_fs.folders(spark, root) if path.rpartition("/")[2].startswith(f"{table}-")]
    return [path for path in versions if path.rpartition("/")[2] != details["data_type"].rstrip("/").rpartition("/")[2]]


def single_partition(df: DataFrame, n: int = 1) -> DataFrame:
    """Collapse a result to ``n`` output partitions with a shuffle, so upstream stages stay
    parallel and only the final write runs in ``n`` tasks."""
    return df.repartition(n)


def export_single_file(df: DataFrame, path: str) -> None:
    """Write a table as exactly one Parquet data file."""
    single_partition(df, 1).write.mode("errorifexists").parquet(path)
