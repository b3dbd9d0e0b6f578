"""martforge: a Spark-native batch engine that turns operational retail feeds into a star schema.

The library stages raw feeds (pipe-delimited drop files, a JDBC table, a CSV export) as
date-partitioned Parquet snapshots, builds dimension and fact tables from Spark SQL with
random surrogate keys, publishes them to catalog or JDBC tables, and keeps an append-only
audit history of every load that Spark can query like any other table.

Every function takes and returns DataFrames (or paths), so the caller owns the session and
Catalyst plans the work end to end.
"""

__all__ = ["tables", "workspace"]
