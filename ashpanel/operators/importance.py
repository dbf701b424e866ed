"""Permutation importance of a linear model, computed in one pass per feature set.

For a linear model, replacing feature j by a permuted copy changes each
prediction by ``beta_j * d`` with ``d = x'_j - x_j``.  The permuted squared
error is therefore ``SSE - 2 beta_j sum(r d) + beta_j^2 sum(d^2)`` (r the
residual), so the fall in R^2 needs only the sums ``sum(r d)`` and
``sum(d^2)`` per feature and repeat: one aggregation, no re-scoring of
expanded rows.

The permutation: all rows are numbered once in the order of a hash of their
key.  Each repeat gives every row the feature values of the row a seeded,
non-zero number of places further on (counting on from the start at the end),
so each value is used exactly once.  It is the same at any number of rows, and
no task holds more than a part of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ashpanel.operators.ranking import global_position


def with_partners(rows: DataFrame, keys: Sequence[str], values: Sequence[str], repeats: int, seed: int) -> DataFrame:
    """Each row once per repeat (``_repeat``) beside another row's ``values``, named ``other_<value>``.

    Within a repeat every row's values go to exactly one row.  A single row keeps its own.
    """
    order = [F.xxhash64(F.lit(seed), *keys), *[F.col(k) for k in keys]]
    placed = global_position(rows, order, "_place")
    n = F.lit(max(1, placed.count()))
    shift = F.when(n > 1, F.pmod(F.xxhash64(F.lit(seed), F.col("_repeat")), n - 1) + 1).otherwise(F.lit(0))
    repeated = placed.withColumn("_repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    repeated = repeated.withColumn("_partner", (F.col("_place") - 1 + shift) % n + 1)
    others = placed.select(F.col("_place").alias("_partner"), *[F.col(v).alias(f"other_{v}") for v in values])
    return repeated.join(others, "_partner").drop("_place", "_partner")


def permutation_importance(
    rows: DataFrame,
    keys: Sequence[str],
    features: dict[str, Column],
    label: str,
    terms: Sequence[tuple[str, float]],
    repeats: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Mean and population stddev over ``repeats`` of the drop in R^2 per feature.

    ``features`` maps each feature name to its column; ``terms`` are the
    fitted ('intercept', b0), (feature, beta) pairs.
    """
    coef = dict(terms)
    names = list(features)
    prediction = F.lit(coef["intercept"])
    for name in names:
        prediction = prediction + F.lit(coef[name]) * features[name]
    base = rows.select(
        *keys,
        *[features[n].alias(f"x{i}") for i, n in enumerate(names)],
        F.col(label).alias("_y"),
        (F.col(label) - prediction).alias("_r"),
    )
    inputs = [f"x{i}" for i in range(len(names))]
    paired = with_partners(base, keys, inputs, repeats, seed)
    aggs = [(F.count(F.lit(1)) * F.var_pop("_y")).alias("sst")]
    for x in inputs:
        d = F.col(f"other_{x}") - F.col(x)
        aggs += [F.sum(F.col("_r") * d).alias(f"rd_{x}"), F.sum(d * d).alias(f"dd_{x}")]
    sums = paired.groupBy("_repeat").agg(*aggs)
    drops = []
    for x, name in zip(inputs, names, strict=True):
        b = F.lit(coef[name])
        gain = b * b * F.col(f"dd_{x}") - F.lit(2.0) * b * F.col(f"rd_{x}")
        drops.append(F.struct(F.lit(name).alias("feature"), F.when(F.col("sst") > 0, gain / F.col("sst")).alias("drop")))
    per_repeat = sums.select(F.inline(F.array(*drops)))
    return per_repeat.groupBy("feature").agg(
        F.avg("drop").alias("mean_drop"),
        F.stddev_pop("drop").alias("std_drop"),
        F.count(F.lit(1)).cast("int").alias("repeats"),
    )
