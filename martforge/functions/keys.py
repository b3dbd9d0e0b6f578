"""Random surrogate keys.

``FN_UUID()`` is registered as a SQL function whose body is Spark's native ``uuid()``, so
configured SQL can draw keys without a Python worker: the call inlines into generated
code and two calls in one row give two different keys.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def register_uuid_function(spark: SparkSession, name: str = "FN_UUID") -> None:
    """Make ``<name>()`` available to SQL in this session."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() RETURNS STRING RETURN uuid()")


def is_wellformed_key(c: Column) -> Column:
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))
