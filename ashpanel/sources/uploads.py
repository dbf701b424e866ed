"""Uploaded CSV files held as text, one row per line.

Areas send their indicator files as text; each row of ``indicator_uploads``
is one line of one file (``upload_id``), numbered from 1, with line 1 the
header.  Everything here is a Spark plan over those lines: a file is never
assembled in one place, so a file of any size is parsed by many tasks.  Each
line is matched to its file's header by an equi-join on ``upload_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ashpanel.functions import trimmed

# A whole number and a decimal number, as field text.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_FIELD_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def strip_cr(c: Column) -> Column:
    """The line without its trailing carriage return."""
    return F.regexp_replace(c, "\r$", "")


def split_fields(c: Column) -> Column:
    """Comma-separated fields, empty ones kept (no quoting is recognised)."""
    return F.split(c, ",", -1)


def with_text(lines: DataFrame) -> DataFrame:
    """Adds ``text``: the line without its carriage return."""
    return lines.withColumn("text", strip_cr(F.col("line")))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``upload_id`` and ``header``, the header's fields as written."""
    return with_text(lines.filter(F.col("line_no") == 1)).select(
        "upload_id", split_fields(F.col("text")).alias("header")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line after the header, with ``text`` and its ``fields``."""
    return with_text(lines.filter(F.col("line_no") > 1)).withColumn("fields", split_fields(F.col("text")))


def infer_upload_schema(lines: DataFrame) -> DataFrame:
    """Column names and types of every uploaded file, from all of its non-empty data lines.

    A column is 'int' when every non-empty field is a whole number within
    32 bits, else 'double' when every non-empty field is a decimal number,
    else 'string' (also when every field is empty).  Fields are tested as
    written, untrimmed.  A missing trailing field counts as empty.

    Each data line is expanded to one row per header position and the
    tests are aggregated per (file, position), with partial aggregation, so
    a very large file is summarised by many tasks.
    """
    body = data_lines(lines).filter(F.col("text") != "").select("upload_id", "fields")
    cells = body.join(headers(lines), "upload_id", "inner").select(
        "upload_id",
        F.posexplode("header").alias("pos0", "column_name"),
        "fields",
    )
    field = F.try_element_at(F.col("fields"), (F.col("pos0") + 1))
    empty = field.isNull() | (field == "")
    whole = field.rlike(WHOLE_PATTERN) & field.try_cast("int").isNotNull()
    decimal = field.rlike(DECIMAL_FIELD_PATTERN)
    summary = cells.groupBy("upload_id", "pos0", "column_name").agg(
        F.count_if(empty).alias("empty_fields"),
        F.count_if(~empty).alias("filled"),
        F.count_if(~empty & ~whole).alias("not_int"),
        F.count_if(~empty & ~decimal).alias("not_decimal"),
    )
    inferred = (
        F.when(F.col("filled") == 0, F.lit("string"))
        .when(F.col("not_int") == 0, F.lit("int"))
        .when(F.col("not_decimal") == 0, F.lit("double"))
        .otherwise(F.lit("string"))
    )
    # files with a header but no data line still report their columns
    header_only = headers(lines).select(
        "upload_id", F.posexplode("header").alias("pos0", "column_name")
    )
    out = header_only.join(summary, ["upload_id", "pos0", "column_name"], "left")
    return out.select(
        "upload_id",
        (F.col("pos0") + 1).cast("int").alias("position"),
        "column_name",
        F.when(F.col("filled").isNull(), F.lit("string")).otherwise(inferred).alias("inferred_type"),
        F.coalesce(F.col("empty_fields"), F.lit(0)).cast("long").alias("empty_fields"),
    )


def header_names(lines: DataFrame) -> DataFrame:
    """One row per file: ``upload_id`` and ``names``, header fields trimmed, spaces as underscores."""
    return headers(lines).select(
        "upload_id",
        F.transform("header", lambda h: F.regexp_replace(trimmed(h), " ", "_")).alias("names"),
    )


def kept_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines that are neither blank after trimming nor '#' comments."""
    body = data_lines(lines)
    return body.filter((trimmed("text") != "") & ~F.col("text").startswith("#"))


def _position(name: str) -> Column:
    """1-based place of ``name`` in the header ``names``; null when absent."""
    pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
    return F.when(pos > 0, pos)


def type_lines(joined: DataFrame, columns: list[str]) -> DataFrame:
    """Validate and type data lines that carry their file's header ``names``.

    ``columns`` are the expected column names (header names trimmed, spaces
    replaced by underscores), in output order; the first is the year.  A
    line is valid when it has exactly as many fields as ``columns``, every
    field trimmed is a whole number or empty, the year is not empty, and all
    values fit in 32 bits.  Returns upload_id, line_no, area_code,
    received_at, line, the typed ``columns`` and ``reason`` (null when valid).
    """
    n_fields = F.size("fields")
    typed = []
    all_ok = F.lit(True)
    for name in columns:
        idx = _position(name)
        raw = trimmed(F.try_element_at(F.col("fields"), idx))
        typed.append(F.when(raw != "", raw.try_cast("int")).alias(name))
        ok = (raw == "") | (raw.rlike(WHOLE_PATTERN) & raw.try_cast("int").isNotNull())
        all_ok = all_ok & F.coalesce(ok, F.lit(False))
    year_raw = trimmed(F.try_element_at(F.col("fields"), _position(columns[0])))
    reason = (
        F.when(F.col("names").isNull(), F.lit("no_header"))
        .when(n_fields != len(columns), F.lit("field_count"))
        .when(F.coalesce(year_raw == "", F.lit(True)), F.lit("missing_year"))
        .when(~all_ok, F.lit("not_a_whole_number"))
    )
    return joined.select(
        "upload_id", "line_no", "area_code", "received_at", "line", *typed, reason.alias("reason")
    )


def parse_typed_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Validate and type the data lines of every file against its own header (see ``type_lines``).

    A line whose file has no header line is kept with reason 'no_header'.
    """
    joined = kept_data_lines(lines).join(header_names(lines), "upload_id", "left")
    return type_lines(joined, columns)
