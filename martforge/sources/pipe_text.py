"""Pipe-delimited text files held as lines.

A drop folder is represented as a DataFrame of ``(file_name, line_no, line)``; see
``drop_folder.read_lines`` for turning real files into that shape. Parsing is done with
built-in expressions so it stays in generated code:

* one trailing ``\\r`` is dropped from every line;
* line 1 of each file is the header and its fields name the columns;
* data lines are the later lines that are not empty and do not start ``####`` or ``TRAILER|``;
* a line splits at each ``|`` outside double quotes; a wholly quoted field loses its quotes
  and a doubled quote inside stands for one; empty fields are NULL;
* missing trailing fields are NULL and fields beyond the header's count are dropped;
* header columns that nobody asked for are kept by name in the map ``extra``, if it is wanted.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.text import date_in_name

ONLINE_COLUMNS = ["txn_id", "consumer_id", "txn_date", "amount", "currency", "order_ref", "promo_code"]

QUOTED_FIELD = r'^"(?:[^"]|"")*+"$'


def strip_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column, delimiter: str = "|") -> Column:
    """Raw fields of a line, quotes still in place.

    Few lines have quotes, so most are simply split. In the others, a field is any mix of plain characters and quoted runs; a run that never closes ends with
    the line. Possessive quantifiers keep matching linear on long quoted values.
    """
    bar = re.escape(delimiter)
    quoted = F.regexp_extract_all(line, F.lit(rf'(?<=^|{bar})(?:[^"{bar}]++|"[^"]*+(?:"|\z))*+'), 0)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, bar, -1))


def _unquote_all(fields: Column) -> Column:
    def one(f: Column) -> Column:
        inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
        text = F.when(f.startswith('"') & f.rlike(QUOTED_FIELD), inner).otherwise(f)
        return F.when(F.length(text) > 0, text)

    return F.transform(fields, one)


def is_data_line(line_no: Column, text: Column, delimiter: str = "|", has_header: bool = True) -> Column:
    return (
        (line_no > int(has_header))
        & (F.length(text) > 0)
        & ~text.startswith("####")
        & ~text.startswith(f"TRAILER{delimiter}")
    )


def trailer_count(text: Column) -> Column:
    return F.when(
        text.startswith("TRAILER|"), F.substring_index(text, "|", -1).try_cast("bigint")
    )


def parse_lines(lines: DataFrame, columns: list[str] = ONLINE_COLUMNS, keep_raw: bool = False,
                delimiter: str = "|", has_header: bool = True, keep_extra: bool = False) -> DataFrame:
    """Parse ``(file_name, line_no, line)`` into one row of named string columns per data line.

    With ``keep_raw`` the result also carries ``n_fields`` (raw field count), ``n_header``
    (header field count) and the ``line`` text, which validation and quarantine need.
    Files without a header hold the columns in the given order, from line 1 on. With ``keep_extra``
    the map ``extra`` has the fields of all other header columns, NULL for a file without any.
    """
    text = lines.select("file_name", "line_no", strip_cr(F.col("line")).alias("text"))
    data = text.where(is_data_line(F.col("line_no"), F.col("text"), delimiter, has_header)).select(
        "file_name", "line_no", "text", split_fields(F.col("text"), delimiter).alias("raw_fields")
    )
    unknown = F.filter(F.array_except("header_fields", F.array(*map(F.lit, columns))), lambda name: name.isNotNull())
    if has_header:
        headers = text.where(F.col("line_no") == 1).select(
            "file_name", _unquote_all(split_fields(F.col("text"), delimiter)).alias("header_fields")
        ).withColumn("unknown", unknown)
        joined = data.join(F.broadcast(headers), "file_name", "left")  # one row per file
    else:
        joined = data.withColumn("header_fields", F.array(*map(F.lit, columns))).withColumn("unknown", unknown)
    extra = F.when(F.size("unknown") > 0, F.map_from_arrays("unknown", F.transform(
        "unknown", lambda name: F.try_element_at(F.col("values"), F.array_position(F.col("header_fields"), name).cast("int")))))
    values = _unquote_all(F.col("raw_fields"))
    named = []
    for name in columns:
        pos = F.array_position(F.col("header_fields"), name).cast("int")
        named.append(
            F.when(pos > 0, F.try_element_at(F.col("values"), pos)).cast("string").alias(name)
        )
    parsed = joined.select("*", values.alias("values")).select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        *named,
        F.size("raw_fields").alias("n_fields"),
        F.size("header_fields").alias("n_header"),
        F.col("text").alias("line"),
        *([extra.alias("extra")] if keep_extra else []),
    )
    if keep_raw:
        return parsed
    return parsed.drop("n_fields", "n_header", "line")


def scan_files(lines: DataFrame) -> DataFrame:
    """Inventory of a drop folder: one row per file with header, line counts and trailer."""
    text = strip_cr(F.col("line"))
    per_line = lines.select(
        "file_name",
        "line_no",
        text.alias("text"),
    )
    inventory = per_line.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("header"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(is_data_line(F.col("line_no"), F.col("text")), 1)).alias("n_data_lines"),
        F.max(trailer_count(F.col("text"))).alias("trailer_count"),
        F.max(F.col("text").startswith("TRAILER|").cast("int")).alias("has_trailer"),
    )
    return inventory.select(
        "file_name",
        date_in_name(F.col("file_name")).alias("file_date"),
        "header",
        F.size(F.split(F.col("header"), r"\|", -1)).cast("int").alias("n_columns"),
        "n_lines",
        "n_data_lines",
        "trailer_count",
        F.col("file_name").endswith("_resend.psv").alias("is_resend"),
        (F.col("has_trailer") == 1).alias("has_trailer"),
    )
