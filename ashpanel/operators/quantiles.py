"""Exact quantiles by repeated histograms, without sorting all values in one place."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1000


def exact_quantiles(values: DataFrame, group: str, value: str, fractions: Sequence[float]) -> DataFrame:
    """Per ``group``: n, and for each of ``fractions`` the smallest value with that share of values up to it.

    ``value`` is a number; nulls are left out.  The result has the columns group, n and
    quantiles (an array in the order of ``fractions``).  Groups are few: they and their
    histograms reach the Spark driver.

    Equal values are counted once at first.  Each pass then counts those between the
    bounds of a quantile in BUCKETS steps, and the step that holds the quantile gives the
    next, narrower bounds, until one value is left: two or three passes for most data.
    """
    spark = values.sparkSession
    counts = values.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    counts = counts.agg(F.count(F.lit(1)).alias("times")).checkpoint()
    totals = counts.groupBy("g").agg(F.sum("times").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
    # what each quantile still has to find: values up to it, and the bounds that it lies between
    open_, found = {}, {}
    for row in totals:
        for i, fraction in enumerate(fractions):
            open_[row.g, i] = (max(math.ceil(fraction * row.n), 1), row.low, row.high)
    while open_:
        for key, (_, low, high) in open_.items():
            if low == high:
                found[key] = low
        open_ = {key: bounds for key, bounds in open_.items() if key not in found}
        if not open_:
            break
        schema = f"group_of {dict(counts.dtypes)['g']}, i int, low double, high double"
        bounds = spark.createDataFrame([(g, i, low, high) for (g, i), (_, low, high) in open_.items()], schema)
        between = counts.join(F.broadcast(bounds), F.col("g").eqNullSafe(F.col("group_of"))).where("v BETWEEN low AND high")
        # halves first: the distance between two doubles may be too large for one
        step = F.floor((F.col("v") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2) * (BUCKETS - 1))
        histogram = between.groupBy("g", "i", step.alias("step")).agg(F.sum("times").alias("times"), F.min("v").alias("low"), F.max("v").alias("high"))
        rows = sorted(histogram.collect(), key=lambda r: (str(r.g), r.i, r.step))
        for key, steps in groupby(rows, key=lambda r: (r.g, r.i)):
            wanted = open_[key][0]
            for r in steps:
                if wanted <= r.times:
                    open_[key] = (wanted, r.low, r.high)
                    break
                wanted -= r.times
    result = [(row.g, row.n, [found[row.g, i] for i in range(len(fractions))]) for row in totals]
    return spark.createDataFrame(result, f"{group} {dict(counts.dtypes)['g']}, n long, quantiles array<double>")
