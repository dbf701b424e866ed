"""How far the linear model can be trusted: forecasts, intervals, and a fit that odd areas cannot bend."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashpanel.operators.moments import Products, huber_fit
from ashpanel.plans.models import LABEL, LAST_INT, fixed_layout, model_rows, model_rows_from
from ashpanel.plans.panel import FEATURES, panel_from
from ashpanel.sources import load
from ashpanel.storage import work_root

TERMS = ["intercept", *FEATURES]
RESAMPLES = 2000
BUCKETS = 16
"""Groups of areas that are drawn from at once; fixed, so that draws do not depend on the cluster."""
SEED = 7


def _columns() -> dict:
    return {name: F.col("features")[i] for i, name in enumerate(FEATURES)} | {LABEL: F.col(LABEL)}


def rolling_origin_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear model as a forecast: for each year, its errors when fitted on all years before.

    Each year's rows are summed once, and the sums of earlier years are added up, so no
    year is read again for a later one.  Errors are null where the earlier rows do not
    determine the model.
    """
    work_root(spark)
    tables = [load(spark, data_dir, name) for name in ("death_records", "indicator_readings")]
    rows = fixed_layout(model_rows_from(panel_from(*tables, -LAST_INT, LAST_INT))).checkpoint()
    products = Products(rows, _columns())
    years = sorted(products.rows.groupBy("Year").agg(*products.sums()).collect())
    earlier, models = np.zeros((products.size, products.size)), []
    for year, *sums in years:
        if earlier[0, 0]:
            fitted = products.fit(earlier)
            models.append((year, round(earlier[0, 0]), None if fitted is None else products.coefficients(fitted).tolist()))
        earlier = earlier + products.matrix(sums)
    fits = F.broadcast(spark.createDataFrame(models, "Year int, n_train long, model array<double>"))  # a row per year
    values = F.concat(F.array(F.lit(1.0)), "features")
    prediction = F.aggregate(F.zip_with("model", values, lambda b, x: b * x), F.lit(0.0), lambda a, b: a + b)
    error = F.col(LABEL) - prediction
    return rows.join(fits, "Year").groupBy("Year", "n_train").agg(
        F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae")
    )


def robust_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear model under Huber's loss, with the scale that its own residuals give."""
    rows = model_rows(spark, data_dir)
    found = huber_fit(Products(rows, _columns()))
    coefficients, scale = found or ([None] * len(TERMS), None)
    fit = [(t, None if c is None else float(c), None if scale is None else float(scale), rows.count()) for t, c in zip(TERMS, coefficients, strict=True)]
    return spark.createDataFrame(fit, "term string, coefficient double, scale double, n_rows long")


def resampled_sums(areas: DataFrame, products: Products, n_areas: int, resamples: int) -> np.ndarray:
    """For each resample of as many areas as there are, with replacement, the sums over their rows.

    ``areas`` has Area_Code, bucket and the sums of each area's rows.  How many draws fall
    into each bucket is drawn first, then which of its areas they are; together that is a
    draw from all areas, and no task needs more than its bucket.
    """
    sizes = dict(areas.groupBy("bucket").count().collect())
    buckets, names = sorted(sizes), products.names
    shares = np.array([sizes[b] for b in buckets]) / n_areas
    draws = np.random.default_rng(SEED).multinomial(n_areas, shares, resamples)

    def sums(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("Area_Code")
        random = np.random.default_rng([SEED, int(key[0])])
        times = random.multinomial(draws[:, buckets.index(key[0])], np.full(len(rows), 1 / len(rows)))
        return pd.DataFrame(times @ rows[names].to_numpy(), columns=names).assign(resample=range(resamples))

    schema = ", ".join([*[f"{n} double" for n in names], "resample int"])
    parts = areas.groupBy("bucket").applyInPandas(sums, schema)
    return np.array(parts.groupBy("resample").agg(*[F.sum(n) for n in names]).drop("resample").collect())


def coefficient_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 95 % confidence interval of each coefficient of the linear fit, from resampled areas.

    An area's years are alike, so whole areas are drawn, never single rows.
    """
    rows = model_rows(spark, data_dir)
    products = Products(rows, _columns())
    bucket = F.pmod(F.xxhash64("Area_Code"), F.lit(BUCKETS)).cast("int").alias("bucket")
    areas = products.rows.groupBy("Area_Code", bucket).agg(*products.sums()).checkpoint()
    n_areas = areas.count()
    fitted = products.fit(products.matrix(areas.agg(*[F.sum(n) for n in products.names]).first()))
    fits = [products.fit(products.matrix(sums)) for sums in resampled_sums(areas, products, n_areas, RESAMPLES)] if n_areas else []
    coefficients = np.array([products.coefficients(fit) for fit in fits if fit is not None])
    nothing = [None] * len(TERMS)
    lower, upper = np.quantile(coefficients, [0.025, 0.975], axis=0).tolist() if len(coefficients) else (nothing, nothing)
    middle = nothing if fitted is None else products.coefficients(fitted).tolist()
    found = [(*row, n_areas) for row in zip(TERMS, middle, lower, upper, strict=True)]
    return spark.createDataFrame(found, "term string, coefficient double, lower double, upper double, n_areas long")
