"""CSV files, each read by its own header, and the schema report of any DataFrame.

Files of one delivery may order their columns differently, lack some, or come without a
header.  Every line is parsed with the header of its own file, and fields are then put
together by name.  Only the distinct headers reach the Spark driver.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ashpanel.functions import trimmed
from ashpanel.sources.tables import load

MALFORMED = "malformed_line"
# What texts of each type look like, narrowest type first; a column whose texts fit none is a string.
TYPE_PATTERNS = {
    "int": r"^[+-]?[0-9]+$",
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}",
    "boolean": r"^(?i)(true|false)$",
}
_QUOTED = '"[^"]*"'


def _first_lines(lines: DataFrame, file: str, order: str) -> DataFrame:
    """Per file its ``header`` line; a file whose first line holds a number has none, and gets _c0,_c1,..."""
    first = lines.groupBy(file).agg(F.min_by("text", order).alias("first"))
    fields = F.split(F.regexp_replace("first", _QUOTED, "x"), ",", -1)
    a_number = F.exists(F.split("first", ",", -1), lambda f: F.btrim(f, F.lit(' "\t')).rlike(TYPE_PATTERNS["double"]))
    numbered = F.array_join(F.transform(F.sequence(F.lit(0), F.size(fields) - 1), lambda i: F.concat(F.lit("_c"), i)), ",")
    return first.select(file, F.when(a_number, numbered).otherwise(F.col("first")).alias("header"))


def _names(header: str) -> list[str]:
    """The header's column names without outer white space; an empty or repeated one gets its position."""
    names: list[str] = []
    for i, field in enumerate(next(csv.reader([header]))):
        name = field.strip()
        names.append(name if name and name not in names else f"{name or '_c'}{i}")
    return names


def _fields(names: list[str], columns: list[str]) -> Column:
    """The line's fields in the order of ``columns``, then its text if their number is wrong."""
    schema = ", ".join([f"f{i} string" for i in range(len(names))] + [f"{MALFORMED} string"])
    parsed = F.from_csv("text", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED})
    place = {name: i for i, name in enumerate(names)}
    nothing = F.lit(None).cast("string")
    # inside transform, the line is parsed once for all of its fields
    return F.transform(
        F.array(parsed), lambda p: F.array(*[p[f"f{place[c]}"] if c in place else nothing for c in columns], p[MALFORMED])
    )[0]


def _inferred(cells: DataFrame, columns: list[str]) -> dict[str, str]:
    """The narrowest type that all texts of each column have; string for a column without any."""
    tests = []
    for i in range(len(columns)):
        text = trimmed(F.col("fields")[i])
        tests.append(F.count(text))
        for kind, pattern in TYPE_PATTERNS.items():
            tests.append(F.count_if(text.rlike(pattern) & text.try_cast(kind).isNotNull()))
    counts = list(cells.where(F.col("fields")[len(columns)].isNull()).agg(F.count(F.lit(1)), *tests).first())[1:]
    kinds, width = {}, len(TYPE_PATTERNS) + 1
    for i, column in enumerate(columns):
        texts, *fitting = counts[i * width : (i + 1) * width]
        kinds[column] = next((kind for kind, n in zip(TYPE_PATTERNS, fitting, strict=True) if n == texts > 0), "string")
    return kinds


def parse_csv_lines(
    lines: DataFrame, file: str, order: str, schema: T.StructType | str | None = None, comment: str | None = None
) -> DataFrame:
    """The fields of CSV files held one line per row in ``text``, by the names in each file's header.

    ``file`` names the column that tells files apart, ``order`` the one that orders a file's
    lines.  The first line that is neither blank nor a comment is the header, unless one of
    its fields is a number: then the file has no header, all of its lines are data, and its
    columns are _c0, _c1, ...  Lines that repeat their file's header are left out.

    The result has a column for each name in any header (or for those of ``schema``), null
    where a file lacks it or a field is empty.  Without ``schema``, types are inferred from
    all lines.  A line with another number of fields than its header, or with a text that
    does not have its column's type, keeps its text in ``malformed_line`` and has null in
    the others.  ``file`` and all further columns of ``lines`` stay.
    """
    kept = lines.withColumn("text", F.regexp_replace("text", "\r$", "")).where(trimmed("text") != "")
    if comment:
        kept = kept.where(~F.startswith("text", F.lit(comment)))
    headers = _first_lines(kept, file, order)
    # one row for each way to write the header, however many files there are
    layouts = {row.header: _names(row.header) for row in headers.select("header").distinct().collect()}
    names = list(dict.fromkeys(name for layout in sorted(layouts) for name in layouts[layout]))
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    columns = [f.name for f in schema.fields] if schema else names

    fields = F.lit(None).cast("array<string>")
    for header, layout in layouts.items():
        fields = F.when(F.col("header") == header, _fields(layout, columns)).otherwise(fields)
    cells = kept.join(headers, file).where("text <> header").withColumn("fields", fields)
    types = {f.name: f.dataType.simpleString() for f in schema.fields} if schema else _inferred(cells, columns)

    typed = {}
    fits = F.col("fields")[len(columns)].isNull()
    for i, column in enumerate(columns):
        text = F.col("fields")[i]
        typed[column] = text if types[column] == "string" else trimmed(text).try_cast(types[column])
        fits &= text.isNull() | typed[column].isNotNull()
    rest = [F.col(f"`{c}`") for c in lines.columns if c not in ("text", order)]
    values = [F.when(fits, value).alias(column) for column, value in typed.items()]
    return cells.select(*values, F.when(~fits, F.col("text")).alias(MALFORMED), *rest)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    comment: str | None = None,
    folder_columns: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files, each by its own header (see ``parse_csv_lines``).

    ``comment`` marks lines to skip.  ``folder_columns`` names columns that Spark takes
    from folder names (``name=value``).  Quoted fields may hold commas, but no line ends.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("file_path"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"),
        *folder_columns,
    )
    return parse_csv_lines(lines, "file_path", "place", schema, comment).drop("file_path")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the uploaded indicator files as CSV, each file by its own header, with inferred types."""
    lines = load(spark, data_dir, "indicator_uploads").select("upload_id", "line_no", F.col("line").alias("text"))
    return parse_csv_lines(lines, "upload_id", "line_no", comment="#")


def schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and inferred Spark type of every column of the uploaded files."""
    return schema_report(csv_scan(spark, data_dir))


def schema_report(df: DataFrame) -> DataFrame:
    """Position (from 1), name and Spark SQL type name of every column.

    The reader's own column for malformed lines is left out.  Only the schema
    is read; no Spark job runs.
    """
    fields = [f for f in df.schema.fields if f.name != MALFORMED]
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields, start=1)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")
