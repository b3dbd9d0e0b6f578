"""Joins of rows that lie close to each other in time, without comparing everything in pairs.

Time is cut into slots, and only rows that share a slot meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping_pairs(intervals: DataFrame, order: list[str], slot: int = 3_600_000) -> DataFrame:
    """Pairs of intervals ``[start, end)`` of which each starts before the other ends.

    ``order`` names the columns that make an interval unique, after ``start`` as the first. Returns
    the columns of the earlier interval as ``a_*`` and of the later one as ``b_*``, each pair once.
    Empty intervals overlap nothing.

    The later interval is looked up only where it starts, while the earlier one is in every slot
    that it touches. ``slot`` should be near the usual length of an interval.
    """
    rows = intervals.where(F.col("start") < F.col("end"))
    first, last = F.floor(F.col("start") / slot), F.floor((F.col("end") - 1) / slot)
    earlier = rows.select(*[F.col(c).alias(f"a_{c}") for c in rows.columns], F.explode(F.sequence(first, last)).alias("slot"))
    later = rows.select(*[F.col(c).alias(f"b_{c}") for c in rows.columns], first.alias("slot"))
    place = [F.struct(*[f"{side}_{c}" for c in ["start", *order]]) for side in "ab"]
    return earlier.join(later, "slot").where((F.col("b_start") < F.col("a_end")) & (place[0] < place[1])).drop("slot")


def near_other_value(rows: DataFrame, key: str, at: str, value: str, reach: int) -> DataFrame:
    """Mark rows whose key has another ``value`` at most ``reach`` before or after.

    Adds the column ``near_other``. A slot is as long as the reach, so a row can only be near rows
    of its own slot and the two beside it. What meets a row is one entry for each value there, and
    a key with very many rows is spread over its slots.
    """
    slotted = rows.withColumn("slot", F.floor(F.col(at) / max(1, reach)))
    seen = slotted.groupBy(key, "slot", value).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    around = (
        seen.select(key, F.explode(F.array(F.col("slot") - 1, "slot", F.col("slot") + 1)).alias("slot"), F.struct(value, "first", "last").alias("other"))
        .groupBy(key, "slot").agg(F.collect_list("other").alias("others"), F.count_distinct(f"other.{value}").alias("n_values"))
        .where(F.col("n_values") > 1)
    )
    near = F.exists("others", lambda x: (x[value] != F.col(value)) & (x["first"] <= F.col(at) + reach) & (x["last"] >= F.col(at) - reach))
    marked = slotted.join(around, [key, "slot"], "left")
    return marked.select(*rows.columns, F.coalesce(near, F.lit(False)).alias("near_other"))
