"""Reading published warehouse tables back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martforge.sources.jdbc import read_ranges


def read_table(spark: SparkSession, name: str, jdbc_url: str | None = None, options: dict | None = None,
               n_ranges: int = 8) -> DataFrame:
    """A stored table by schema-qualified name (any case), exactly as last written.

    A table of an outside warehouse is read in parallel ranges of its first integer column.
    """
    if jdbc_url is None:
        return spark.table(name)
    reader = spark.read.format("jdbc").option("url", jdbc_url).option("dbtable", name)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    table = reader.load()
    keys = [field.name for field in table.schema if isinstance(field.dataType, (T.IntegerType, T.LongType))]
    return read_ranges(spark, jdbc_url, name, keys[0], n_ranges, properties=options) if keys and n_ranges > 1 else table
