"""Time expressions for the audit history.

All of them are independent of ``spark.sql.session.timeZone``: instants are turned into
UTC wall-clock values through epoch arithmetic, never through a session-zone cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000
US_PER_HOUR = 3_600_000_000


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def millis_to_utc_wall_clock(ms: Column) -> Column:
    """Epoch milliseconds -> timestamp_ntz holding the UTC wall-clock time."""
    return F.timestamp_add("MILLISECOND", ms, _epoch_ntz())


def instant_to_utc_wall_clock(ts: Column) -> Column:
    """Timestamp (an instant) -> timestamp_ntz of its UTC wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def epoch_to_local_time(ms: Column, zone: str = "UTC") -> Column:
    """Wall-clock time in ``zone`` of the instant ``ms`` (epoch milliseconds).

    In a daylight-saving fall-back hour two instants map to the same wall-clock value.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), millis_to_utc_wall_clock(ms))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / US_PER_DAY).cast("int"))


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding an instant, as an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / US_PER_HOUR) * US_PER_HOUR)


def iso_text_of_wall_clock(ntz: Column) -> Column:
    """Compact ISO text: ``.000`` dropped, and then a trailing ``:00`` too."""
    full = F.date_format(ntz, "yyyy-MM-dd'T'HH:mm:ss.SSS")
    return F.regexp_replace(full, r"(:00)?\.000$", "")


def iso_time_text(ts: Column) -> Column:
    """Render an instant in UTC as the audit run key is written."""
    return iso_text_of_wall_clock(instant_to_utc_wall_clock(ts))


def iso_time_text_of_millis(ms: Column) -> Column:
    """Render epoch milliseconds in UTC as the audit run key is written."""
    return iso_text_of_wall_clock(millis_to_utc_wall_clock(ms))


def readable_duration(ms: Column) -> Column:
    """Unpadded ``Hh:Mm:Ss`` with hours wrapping at 24, as the audit logs it."""
    hours = F.pmod(F.floor(ms / 3_600_000), F.lit(24))
    minutes = F.pmod(F.floor(ms / 60_000), F.lit(60))
    seconds = F.pmod(F.floor(ms / 1000), F.lit(60))
    return F.format_string("%dh:%dm:%ds", hours, minutes, seconds)
