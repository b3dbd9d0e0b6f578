"""Validation, typing and de-duplication of the online transaction drop folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.text import date_in_name, parse_txn_day, strip
from martforge.sources.pipe_text import parse_lines, scan_files

TXN_ID = r"^[0-9]{1,18}$"
AMOUNT = r"^-?[0-9]+([.,][0-9]{1,2})?$"
# Columns of a staged line that validation reads or replaces.
PARSED = [
    "file_name", "line_no", "txn_id", "consumer_id", "txn_date", "amount", "currency", "n_fields", "n_header", "line",
    "extra", "ins_ts",
]
POSITIVE_DIGITS = r"^0*[1-9][0-9]*$"


def _ok(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def validate(lines: DataFrame) -> DataFrame:
    """Type every data line; ``reason`` names the first failing check, NULL when valid.

    Checks, in order: ``field_count`` (raw field count differs from the header's),
    ``txn_id`` (trimmed, 1 to 18 digits), ``txn_date`` (a real yyyy-MM-dd or yyyy/MM/dd
    date), ``amount`` (trimmed, optional minus, digits, optional ``.``/``,`` and 1-2 digits).
    Rows that fail carry NULL typed columns and keep their raw ``line`` for quarantine.
    """
    return validate_parsed(parse_lines(lines, keep_raw=True))


def with_named_columns(parsed: DataFrame) -> DataFrame:
    """Give every name in the map ``extra`` a column of its own, NULL in files without it.

    The names are those of the files' headers, so there are few.
    """
    if "extra" not in parsed.columns:
        return parsed
    found = parsed.select(F.explode(F.map_keys("extra")).alias("name")).distinct().collect()
    names = sorted({r["name"] for r in found} - set(parsed.columns))
    return parsed.select("*", *[F.try_element_at("extra", F.lit(name)).alias(name) for name in names])


def validate_parsed(parsed: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    """``validate`` over already parsed rows that carry ``n_fields`` and ``n_header``.

    Staged online snapshots keep both counts, so validation can also run from staging.
    Without a ``line`` column the raw text of failing rows is NULL. ``others`` names further
    columns to keep as they are.
    """
    if "line" not in parsed.columns:
        parsed = parsed.withColumn("line", F.lit(None).cast("string"))
    txn_id = strip(F.col("txn_id"))
    amount = strip(F.col("amount"))
    txn_day = parse_txn_day(F.col("txn_date"))
    reason = (
        F.when(~_ok(F.col("n_fields") == F.col("n_header")), F.lit("field_count"))
        .when(~_ok(txn_id.rlike(TXN_ID)), F.lit("txn_id"))
        .when(txn_day.isNull(), F.lit("txn_date"))
        .when(~_ok(amount.rlike(AMOUNT)), F.lit("amount"))
    )
    consumer = strip(F.col("consumer_id"))
    cents = (
        F.regexp_replace(amount, ",", ".").try_cast("decimal(38,2)") * F.lit(100)
    ).try_cast("bigint")
    valid = reason.isNull()
    return parsed.select(
        "file_name",
        "line_no",
        reason.alias("reason"),
        F.when(valid, txn_id.try_cast("bigint")).alias("txn_id"),
        F.when(valid & _ok(consumer.rlike(POSITIVE_DIGITS)), consumer.try_cast("bigint")).alias(
            "consumer_id"
        ),
        F.when(valid, txn_day).alias("txn_date"),
        F.when(valid, cents).alias("amount_cents"),
        F.when(valid, F.upper(strip(F.col("currency")))).alias("currency"),
        "line",
        *[F.col(f"`{name}`") for name in others],
    )


def quarantine(validated: DataFrame) -> DataFrame:
    """Failing lines with their reason and raw text."""
    return validated.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def valid_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).drop("reason", "line")


def dedupe(validated: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    """One current row per txn_id: latest file date in the name, then greatest line_no.

    Aggregated with ``max_by`` so partial aggregation runs before the shuffle and a hot
    transaction id never gathers its copies in one task as whole rows.
    """
    rows = valid_rows(validated).select(
        "txn_id",
        F.struct(
            date_in_name(F.col("file_name")).alias("file_date"),
            F.col("line_no"),
            F.col("file_name"),
        ).alias("order_key"),
        F.struct("consumer_id", "txn_date", "amount_cents", "currency", *[F.col(f"`{name}`") for name in others]).alias("value"),
    )
    best = rows.groupBy("txn_id").agg(F.max_by("value", "order_key").alias("v"))
    return best.select("txn_id", "v.*")


def trailer_check(lines: DataFrame) -> DataFrame:
    """Files with a trailer line: logged count against the data lines really present."""
    scan = scan_files(lines)
    return scan.where(F.col("has_trailer")).select(
        "file_name",
        "trailer_count",
        "n_data_lines",
        (F.col("trailer_count") == F.col("n_data_lines")).alias("ok"),
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """One row per distinct header text with the span of file dates that carry it."""
    scan = scan_files(lines)
    return scan.where(F.col("header").isNotNull()).groupBy("header").agg(
        F.max("n_columns").alias("n_columns"),
        F.min("file_date").alias("first_file_date"),
        F.max("file_date").alias("last_file_date"),
        F.count(F.lit(1)).alias("n_files"),
    )


def lateness(validated: DataFrame) -> DataFrame:
    """Per file date: valid rows of first deliveries, rows over one day late, max lag."""
    rows = valid_rows(validated).where(~F.col("file_name").endswith("_resend.psv"))
    lagged = rows.select(
        date_in_name(F.col("file_name")).alias("file_date"), "txn_date"
    ).select("file_date", F.datediff("file_date", "txn_date").alias("lag"))
    return lagged.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("lag") > 1, 1)).alias("n_late"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def restate_closed_months(validated: DataFrame, closing_day: int = 5) -> DataFrame:
    """What late and corrected transactions changed in each month after its books closed.

    A month closes at the end of ``closing_day`` of the following month, and its closed view
    holds what the files dated up to then say. One row per month and currency:
    ``current_cents`` is ``closed_cents``, plus ``late_cents`` of transactions that no file
    held before the close, plus ``corrected_cents``. Files without a date in their name count
    in the current view only, as the oldest.

    Each transaction is first reduced to its last line per file date, so the window over a
    transaction holds at most one row per day with files.
    """
    per_file_day = (
        valid_rows(validated)
        .groupBy("txn_id", date_in_name(F.col("file_name")).alias("file_date"))
        .agg(
            F.max_by(
                F.struct("txn_date", "amount_cents", "currency"), F.struct("line_no", "file_name")
            ).alias("v")
        )
    )
    by_day = Window.partitionBy("txn_id").orderBy(F.col("file_date").asc_nulls_first())
    month = F.trunc("v.txn_date", "month")
    next_month = F.add_months(month, 1)
    versions = per_file_day.select(
        month.alias("month"),
        F.col("v.currency").alias("currency"),
        F.coalesce("v.amount_cents", F.lit(0)).alias("cents"),
        "file_date",
        F.least(F.date_add(next_month, closing_day - 1), F.last_day(next_month)).alias("close"),
        F.lead("file_date").over(by_day).alias("replaced_on"),
        F.min("file_date").over(Window.partitionBy("txn_id")).alias("first_on"),
    )
    current = F.col("replaced_on").isNull()
    closed = _ok(F.col("file_date") <= F.col("close")) & (current | (F.col("replaced_on") > F.col("close")))
    late = current & ~_ok(F.col("first_on") <= F.col("close"))

    def cents(which: Column) -> Column:
        return F.sum(F.when(which, F.col("cents")).otherwise(0)).cast("bigint")

    return (
        versions.select("*", current.alias("current"), closed.alias("closed"), late.alias("late"))
        .where("current OR closed")
        .groupBy("month", "currency")
        .agg(
            cents(F.col("closed")).alias("closed_cents"),
            F.count(F.when(F.col("late"), 1)).alias("n_late"),
            cents(F.col("late")).alias("late_cents"),
            cents(F.col("current")).alias("current_cents"),
        )
        .select(
            "month", "currency", "closed_cents", "n_late", "late_cents",
            (F.col("current_cents") - F.col("closed_cents") - F.col("late_cents")).alias("corrected_cents"),
            "current_cents",
        )
    )
