"""Parallel JDBC reads over ranges of an integer key.

The ranges are cut from counts of rows per key interval, which the database returns, so gaps and
dense stretches of the key don't make them uneven. They only decide how rows are split: the first
range also takes smaller and NULL keys and the last one greater keys, so no row is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote_identifier(spark: SparkSession, url: str, name: str) -> str:
    """Quote a column name the way Spark's JDBC dialect for ``url`` does."""
    dialects = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects
    return dialects.get(url).quoteIdentifier(name)


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple[int, int]:
    """Minimum and maximum of the key, read with one pushed-down aggregate query."""
    props = dict(properties or {})
    col = quote_identifier(spark, url, column)
    query = f"SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {table}"
    row = spark.read.format("jdbc").option("url", url).option("query", query).options(**props).load().first()
    lo, hi = row[0], row[1]
    if lo is None:
        return 0, 1
    return int(lo), int(hi) if int(hi) > int(lo) else int(lo) + 1


def counted_slots(spark: SparkSession, url: str, table: str, column: str, low: int, high: int, width: int,
                  properties: dict | None = None) -> list[tuple[int, int]]:
    """Start and number of rows of each interval of ``width`` keys that holds any, by key."""
    col = quote_identifier(spark, url, column)
    slots = f"SELECT {col} - MOD({col} - ({low}), {width}) AS slot_start FROM {table} WHERE {col} BETWEEN {low} AND {high}"
    query = f"SELECT slot_start, COUNT(*) AS n_rows FROM ({slots}) slots GROUP BY slot_start"
    rows = spark.read.format("jdbc").option("url", url).option("query", query).options(**(properties or {})).load().collect()
    return sorted((int(row[0]), int(row[1])) for row in rows)


def even_cuts(spark: SparkSession, url: str, table: str, column: str, n_ranges: int, low: int, high: int,
              properties: dict | None = None) -> list[int]:
    """Keys at which ranges of about equally many rows begin, without the first.

    An interval that holds over a quarter of a range is counted again in smaller ones, down to
    single keys. The number of counts collected depends on the number of ranges only.
    """
    n_slots = 8 * n_ranges

    def slots(start: int, end: int, most: int | None) -> list[tuple[int, int]]:
        width = -(-(end - start + 1) // n_slots)
        found = counted_slots(spark, url, table, column, start, end, width, properties)
        most = most or max(1, sum(n for _, n in found) // (4 * n_ranges))
        parts = [slots(at, min(end, at + width - 1), most) if n > most and width > 1 else [(at, n)] for at, n in found]
        return [slot for part in parts for slot in part]

    found = slots(low, high, None)
    share = sum(n for _, n in found) / n_ranges
    cuts, before = [], 0
    for start, n in found:
        if before >= share * (len(cuts) + 1) - n / 2 and before:
            cuts.append(start)
        before += n
    return cuts[: n_ranges - 1]


def read_ranges(spark: SparkSession, url: str, table: str, column: str, n_ranges: int = 2,
                lower: int | None = None, upper: int | None = None, properties: dict | None = None) -> DataFrame:
    """Read the whole table in up to ``n_ranges`` parallel key ranges of about equally many rows.

    With ``lower`` or ``upper``, only the keys between them are counted to cut the ranges.
    """
    if lower is None or upper is None:
        lo, hi = key_bounds(spark, url, table, column, properties)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    cuts = even_cuts(spark, url, table, column, n_ranges, lower, max(lower, upper), properties)
    if not cuts:
        return spark.read.jdbc(url, table, properties=dict(properties or {}))
    col = quote_identifier(spark, url, column)
    between = [f"{col} >= {start} AND {col} < {end}" for start, end in zip(cuts, cuts[1:])]
    ranges = [f"{col} < {cuts[0]} OR {col} IS NULL", *between, f"{col} >= {cuts[-1]}"]
    return spark.read.jdbc(url, table, predicates=ranges, properties=dict(properties or {}))
