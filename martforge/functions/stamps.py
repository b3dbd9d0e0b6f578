"""Load stamps and lineage labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAMP = "ins_ts"


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def stamp_load_date(df: DataFrame, load_date: dt.date | str, column: str = STAMP) -> DataFrame:
    """Add the run's load date as a constant date column.

    The date is one literal for the whole run, so every action and every row sees the same
    value. A column with the same name in any letter case is replaced, not duplicated.
    """
    day = as_date(load_date)
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() != column.lower()]
    return df.select(*kept, F.lit(day).alias(column))


def source_label(name: Column, object_name: Column) -> Column:
    """Lineage label ``name(file or table)``, texts as given."""
    return F.concat(name, F.lit("("), object_name, F.lit(")"))
