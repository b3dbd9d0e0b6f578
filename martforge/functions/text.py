"""Text cleaning expressions for the registration feed.

All cleaning runs as built-in column expressions except Unicode NFC composition, which
Spark lacks; that one step is an Arrow-batched pandas UDF over a single string column.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIGITS = r"^[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
SLASH_ISO_DATE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Compose decomposed accents (Unicode NFC) so equal names compare equal."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def strip(c: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_id(c: Column) -> Column:
    """Trimmed all-digit text as a bigint, else NULL."""
    t = strip(c)
    return F.when(t.rlike(DIGITS), t.try_cast("bigint"))


def title_words(c: Column) -> Column:
    """Trim, collapse whitespace runs, capitalise each word; empty becomes NULL."""
    t = F.regexp_replace(strip(c), r"\s+", " ")
    return F.when(F.length(t) > 0, F.initcap(t))


def clean_name(c: Column) -> Column:
    """Names and cities: NFC, trimmed, single-spaced, title-cased; empty is NULL."""
    return title_words(nfc(c))


def clean_upper(c: Column) -> Column:
    return F.upper(strip(c))


def clean_lower(c: Column) -> Column:
    return F.lower(strip(c))


def parse_day(c: Column) -> Column:
    """A real calendar date written yyyy-MM-dd or dd/MM/yyyy, else NULL."""
    t = strip(c)
    return F.coalesce(
        F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd")),
        F.when(t.rlike(DAY_FIRST_DATE), F.try_to_date(t, "dd/MM/yyyy")),
    )


def parse_txn_day(c: Column) -> Column:
    """A real calendar date written yyyy-MM-dd or yyyy/MM/dd, else NULL."""
    return F.coalesce(
        F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd")),
        F.when(c.rlike(SLASH_ISO_DATE), F.try_to_date(c, "yyyy/MM/dd")),
    )


def date_in_name(c: Column) -> Column:
    """The first yyyyMMdd group in a file name, as a date; the folders before it don't count."""
    digits = F.regexp_extract(F.substring_index(c, "/", -1), r"([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


@F.pandas_udf(T.StringType())
def strip_accents(values: pd.Series) -> pd.Series:
    """Remove combining marks after canonical decomposition (``é`` -> ``e``)."""

    def one(v):
        if not isinstance(v, str):
            return v
        return "".join(ch for ch in unicodedata.normalize("NFD", v) if not unicodedata.combining(ch))

    return values.map(one)
