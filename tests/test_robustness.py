"""Forecast errors, intervals and the robust fit against NumPy on the same rows."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ashpanel.operators.moments import Products, huber_fit
from ashpanel.plans import models, robustness
from ashpanel.plans.panel import panel_from
from ashpanel.sources import load


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.01")


def design(rows):
    return np.array([[1.0, *r.features] for r in rows]), np.array([r.label for r in rows])


def test_forecast_errors_of_each_year(spark, data):
    tables = [load(spark, data, n) for n in ("death_records", "indicator_readings")]
    years = defaultdict(list)
    for r in models.model_rows_from(panel_from(*tables, 0, 3000)).select("Year", "features", "label").collect():
        years[r.Year].append(r)
    found = {r.Year: r for r in robustness.rolling_origin_errors(spark, data).collect()}
    assert set(found) == set(sorted(years)[1:])
    assert found[sorted(years)[1]].rmse is None
    for year in sorted(years)[4:]:
        x, y = design([r for y, rows in years.items() if y < year for r in rows])
        scale = np.abs(x).max(axis=0)
        beta = np.linalg.lstsq(x / scale, y, rcond=None)[0] / scale
        test, label = design(years[year])
        error = label - test @ beta
        row = found[year]
        assert (row.n_train, row.n_test) == (len(y), len(label))
        assert row.rmse == pytest.approx(np.sqrt(np.mean(error**2)), rel=1e-6) and row.mae == pytest.approx(np.abs(error).mean(), rel=1e-6)


def test_robust_fit_agrees_with_its_own_scale(spark, data):
    x, y = design(models.model_rows(spark, data).select("features", "label").collect())
    rows = robustness.robust_linear_fit(spark, data).collect()
    beta, scale = np.array([r.coefficient for r in rows]), rows[0].scale
    residual = y - x @ beta
    assert scale == pytest.approx(np.median(np.abs(residual)) / 0.6745, rel=1e-6) and rows[0].n_rows == len(y)
    # at the minimum, the residuals cut off at the bend are orthogonal to every column
    pull = np.clip(residual, -1.345 * scale, 1.345 * scale) @ x / np.abs(x).sum(axis=0)
    assert np.abs(pull).max() < 1e-6 * scale


# made-up rows on a line, with odd labels that must not bend it however far off they are
def test_far_labels_do_not_bend_the_fit(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=300) * 50
    fits = []
    for far in (1e3, 1e6):
        y = 3 + 2 * x + np.cos(np.arange(300.0))
        y[:30] += far
        rows = spark.createDataFrame(zip(x.tolist(), y.tolist()), "x double, y double")
        fits.append(huber_fit(Products(rows, {"x": F.col("x"), "y": F.col("y")}))[0])
    assert fits[0] == pytest.approx(fits[1], rel=1e-5) and fits[0][1] == pytest.approx(2, abs=0.01)


def test_intervals_equal_those_of_plain_resampling(spark, data):
    rows = models.model_rows(spark, data).select("Area_Code", "features", "label").collect()
    codes = sorted({r.Area_Code for r in rows})
    parts = {c: design([r for r in rows if r.Area_Code == c]) for c in codes}
    draw, fits = np.random.default_rng(5), []
    scale = np.abs(design(rows)[0]).max(axis=0)
    for _ in range(1500):
        chosen = [parts[codes[i]] for i in draw.integers(0, len(codes), len(codes))]
        x, y = np.vstack([c[0] for c in chosen]) / scale, np.concatenate([c[1] for c in chosen])
        fits.append(np.linalg.lstsq(x, y, rcond=None)[0] / scale)
    lower, upper = np.quantile(fits, [0.025, 0.975], axis=0)
    found = robustness.coefficient_intervals(spark, data).collect()
    linear = {r.term: r.coefficient for r in models.linear_fit(spark, data).collect()}
    for r, low, high in zip(found, lower, upper, strict=True):
        assert r.coefficient == pytest.approx(linear[r.term], rel=1e-5) and r.n_areas == len(codes)
        assert r.lower == pytest.approx(low, abs=0.2 * (high - low)) and r.upper == pytest.approx(high, abs=0.2 * (high - low))
