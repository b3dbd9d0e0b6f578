"""Ranking and running totals that stay parallel under skew.

* ``global_rank`` ranks every row of a table by one value without a window over the whole
  table: distinct values are counted first (map-side combine), cut into ranges at
  approximate quantiles, and each range is ranked in parallel with an exact offset taken
  from the counts of the ranges before it.
* ``top_k_per_group`` keeps the first k rows per group in two phases (per group and hash
  bucket, then per group), so a large group is never sorted in one task.
* ``running_totals`` computes per-key running sums by chunking each key's rows by day:
  chunk totals are prefix-summed per key, then rows are summed inside their chunk, so a hot
  key is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, value: str, rank_col: str, ascending: bool = True, n_ranges: int = 64) -> DataFrame:
    """Add ``rank_col``: 1 + number of rows whose value comes strictly earlier (ties share
    the lowest rank), over the whole DataFrame. NULL values get a NULL rank."""
    key = F.col(value) if ascending else -F.col(value)
    keyed = df.select("*", key.alias("__rank_key"))
    counts = keyed.where(F.col("__rank_key").isNotNull()).groupBy("__rank_key").agg(F.count(F.lit(1)).alias("__n"))
    fractions = [i / n_ranges for i in range(1, n_ranges)]
    # The cut points are n_ranges - 1 numbers, so they travel to the tasks as a literal.
    cuts = counts.select(F.percentile_approx("__rank_key", fractions, 10000)).first()[0] or []
    splits = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    bucketed = counts.select(
        "*", F.size(F.filter(splits, lambda s: s < F.col("__rank_key"))).alias("__bucket")
    )
    bucket_sizes = bucketed.groupBy("__bucket").agg(F.sum("__n").alias("__bucket_n"))
    offsets = bucket_sizes.select(
        "__bucket",
        F.coalesce(
            F.sum("__bucket_n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    within = Window.partitionBy("__bucket").orderBy("__rank_key").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.select(
        "__rank_key", "__bucket", F.coalesce(F.sum("__n").over(within), F.lit(0)).alias("__before")
    ).join(offsets, "__bucket")
    value_rank = ranked.select("__rank_key", (F.col("__offset") + F.col("__before") + 1).alias(rank_col))
    return keyed.join(value_rank, "__rank_key", "left").drop("__rank_key")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, place: str = "place",
                    spread_by: str | None = None, n_buckets: int = 32) -> DataFrame:
    """First ``k`` rows per group in the given order, numbered 1..k in ``place``."""
    if spread_by is not None:
        bucket = F.pmod(F.hash(F.col(spread_by)), F.lit(n_buckets))
        local = Window.partitionBy(*group, bucket).orderBy(*order)
        df = df.select("*", F.row_number().over(local).alias("__local")).where(F.col("__local") <= k).drop("__local")
    final = Window.partitionBy(*group).orderBy(*order)
    return df.select("*", F.row_number().over(final).alias(place)).where(F.col(place) <= k)


def running_totals(df: DataFrame, key: str, chunk: Column, order: list[str], amount: str,
                   seq_col: str = "seq", total_col: str = "running") -> DataFrame:
    """Per ``key``, the 1-based position and the running sum of ``amount`` in ``order``.

    ``chunk`` must be a coarsening of the order (e.g. the day of the timestamp that leads
    the order), so that every row of an earlier chunk comes before every row of a later one.
    """
    rows = df.select("*", chunk.alias("__chunk"))
    chunks = rows.groupBy(key, "__chunk").agg(
        F.count(F.lit(1)).alias("__chunk_n"), F.sum(amount).alias("__chunk_sum")
    )
    before = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        key,
        "__chunk",
        F.coalesce(F.sum("__chunk_n").over(before), F.lit(0)).alias("__n_before"),
        F.coalesce(F.sum("__chunk_sum").over(before), F.lit(0)).alias("__sum_before"),
    )
    inside = Window.partitionBy(key, "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.select(
        "*",
        F.row_number().over(Window.partitionBy(key, "__chunk").orderBy(*order)).alias("__seq"),
        F.sum(amount).over(inside).alias("__sum"),
    )
    return local.join(offsets, [key, "__chunk"]).select(
        *[c for c in df.columns],
        (F.col("__n_before") + F.col("__seq")).cast("bigint").alias(seq_col),
        (F.col("__sum_before") + F.col("__sum")).alias(total_col),
    )
