"""Parsing, missing-value, pattern and split expressions on small invented rows."""

from pyspark.sql import functions as F

from ashpanel.functions import (
    coerce_count,
    contains,
    is_missing,
    lenient_long,
    matches,
    row_total,
    split_fraction,
    strict_int,
    to_int,
)
from ashpanel.operators.columns import drop_incomplete

TEXTS = [(" 12 ",), ("12.7",), ("-12.7",), (".",), ("",), (None,), ("1,234",), ("*",), ("99999999999",), ("12.",)]


def _values(spark, expr):
    df = spark.createDataFrame(TEXTS, "v string")
    return [r[0] for r in df.select(expr).collect()]


def test_strict_int_truncates_and_rejects(spark):
    assert _values(spark, strict_int("v")) == [12, 12, -12, None, None, None, None, None, None, None]


def test_lenient_readings_default_to_zero(spark):
    assert _values(spark, coerce_count("v")) == [12, 12, -12, 0, 0, 0, 0, 0, 0, 0]
    # the bigint reading keeps values beyond 32 bits
    assert _values(spark, lenient_long("v"))[8] == 99999999999


def test_to_int_accepts_spark_number_forms(spark):
    df = spark.createDataFrame([("1e3",), ("12.9",), ("x",)], "v string")
    assert [r[0] for r in df.select(to_int("v")).collect()] == [1000, 12, None]


def test_is_missing_for_text(spark):
    df = spark.createDataFrame([("Male",), ("",), ("NaN",), ("nan",), (None,)], "s string")
    assert [r[0] for r in df.select(is_missing("s")).collect()] == [False, True, True, True, True]


def test_drop_incomplete_keeps_empty_and_nan_text(spark):
    df = spark.createDataFrame([("Male",), ("",), ("NaN",), (None,)], "s string")
    assert sorted(r[0] for r in drop_incomplete(df).collect()) == ["", "Male", "NaN"]


def test_row_total_widens_and_propagates_null(spark):
    df = spark.createDataFrame([(2147483647, 1), (1, None)], "a int, b int")
    assert [r[0] for r in df.select(row_total("a", "b")).collect()] == [2147483648, None]


def test_patterns_are_case_sensitive_and_anchored(spark):
    df = spark.createDataFrame([("Male",), ("Males",), ("Female",), ("male",), ("x Male",), (None,)], "s string")
    starts = [r[0] for r in df.filter(matches("s", "Male")).collect()]
    anywhere = [r[0] for r in df.filter(contains("s", "Male")).collect()]
    assert starts == ["Male", "Males"]
    assert anywhere == ["Male", "Males", "x Male"]


def test_split_fraction_known_value_and_partition_independence(spark):
    one = spark.createDataFrame([(1,)], "k long").select(split_fraction(42, "k")).first()[0]
    assert one == 1494077868 / 2**32
    df = spark.range(200).withColumnRenamed("id", "k")
    a = sorted(df.coalesce(1).select("k", split_fraction(42, "k").alias("u")).collect())
    b = sorted(df.repartition(7).select("k", split_fraction(42, "k").alias("u")).collect())
    assert a == b
    share = sum(1 for r in a if r["u"] < 0.6) / len(a)
    assert 0.45 < share < 0.75


def test_strict_int_stays_in_codegen(spark):
    df = spark.createDataFrame(TEXTS, "v string").select(strict_int("v").alias("n"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert F is not None


def test_is_missing_for_numbers(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(1.0, 1), (float("nan"), None), (None, 2)], "d double, i int")
    got = df.select(is_missing("d", T.DoubleType()).alias("d"), is_missing("i", T.IntegerType()).alias("i")).collect()
    assert [(r.d, r.i) for r in got] == [(False, False), (True, True), (True, False)]
