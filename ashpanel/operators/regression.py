"""Regression models on Spark: least squares, one-split trees, boosted trees.

Fitting uses ``pyspark.ml`` estimators, which aggregate on the executors and
keep only model parameters on the Spark driver.  Error metrics are one
aggregation over the scored rows (all metrics at once), and grouped least
squares (one model per group) is solved from per-group covariance
aggregates, so any number of groups costs one pass over the rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VECTOR = "features_vec"
PREDICTION = "prediction"


def with_vector(df: DataFrame, features_array: str = "features") -> DataFrame:
    """Adds the ML vector column from an array<double> column of features."""
    return df.withColumn(VECTOR, array_to_vector(F.col(features_array)))


def fit_linear(df: DataFrame, label: str = "label", max_iter: int = 100, tol: float = 1e-6) -> LinearRegressionModel:
    """Ordinary least squares with an intercept and no regularisation.

    The normal-equation solver needs one aggregation of the features' second
    moments; if they are singular it falls back to the iterative solver.
    """
    return LinearRegression(
        featuresCol=VECTOR,
        labelCol=label,
        predictionCol=PREDICTION,
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        tol=tol,
        fitIntercept=True,
        standardization=True,
        solver="normal",
        aggregationDepth=2,
    ).fit(df)


def linear_terms(model: LinearRegressionModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """('intercept', b0) followed by (feature, coefficient) pairs."""
    coefs = model.coefficients.toArray().tolist()
    return [("intercept", float(model.intercept)), *zip(features, [float(c) for c in coefs])]


def fit_tree(
    df: DataFrame, label: str = "label", max_depth: int = 1, max_bins: int = 32, min_instances: int = 3, seed: int = 42
) -> DecisionTreeRegressionModel:
    """Variance-reduction regression tree (default: one split, at least 3 rows per leaf)."""
    return DecisionTreeRegressor(
        featuresCol=VECTOR,
        labelCol=label,
        predictionCol=PREDICTION,
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=min_instances,
        minInfoGain=0.0,
        impurity="variance",
        seed=seed,
    ).fit(df)


_SPLIT = re.compile(r"If \(feature (\d+) <= ([-+0-9.eE]+)\)")


def root_split(model: DecisionTreeRegressionModel, features: Sequence[str]) -> tuple[str | None, float | None]:
    """(feature name, threshold) of the root split; (None, None) for a single leaf.

    Rows with ``feature <= threshold`` go left.  Read from the model's text
    description, the public form of the fitted tree.
    """
    match = _SPLIT.search(model.toDebugString)
    if not match:
        return None, None
    return features[int(match.group(1))], float(match.group(2))


def fit_gbt(
    df: DataFrame,
    label: str = "label",
    max_depth: int = 4,
    rounds: int = 20,
    step: float = 0.1,
    max_bins: int = 32,
    min_instances: int = 1,
    seed: int = 42,
) -> GBTRegressionModel:
    """Gradient-boosted regression trees with squared loss and no row subsampling."""
    return GBTRegressor(
        featuresCol=VECTOR,
        labelCol=label,
        predictionCol=PREDICTION,
        maxDepth=max_depth,
        maxIter=rounds,
        stepSize=step,
        maxBins=max_bins,
        minInstancesPerNode=min_instances,
        minInfoGain=0.0,
        lossType="squared",
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        seed=seed,
    ).fit(df)


def importances(model, features: Sequence[str]) -> list[tuple[str, float]]:
    """Normalised impurity importance per feature, by name, zeros included."""
    values = model.featureImportances.toArray().tolist()
    return [(name, float(v)) for name, v in zip(features, values)]


def error_metrics(scored: DataFrame, label: str = "label", prediction: str = PREDICTION, by: Sequence[str] = ()) -> DataFrame:
    """n_rows, mae, rmse, r2 and mean_residual in one aggregation (per group of ``by``).

    r2 is 1 - SSE/SST about the evaluated rows' own label mean; null when the
    label is constant there.
    """
    resid = F.col(label) - F.col(prediction)
    grouped = scored.groupBy(*by) if by else scored.groupBy()
    out = grouped.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(resid)).alias("mae"),
        F.sqrt(F.avg(resid * resid)).alias("rmse"),
        F.avg(resid * resid).alias("_mse"),
        F.var_pop(label).alias("_var"),
        F.avg(resid).alias("mean_residual"),
    )
    r2 = F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var"))
    return out.select(*by, "n_rows", "mae", "rmse", r2.alias("r2"), "mean_residual")


def metric_rows(metrics: DataFrame, names: Sequence[str] = ("rmse", "mae", "r2")) -> DataFrame:
    """The one-row metrics as rows (metric, value), keeping other columns."""
    keep = [c for c in metrics.columns if c not in {"mae", "rmse", "r2", "mean_residual", "n_rows"}]
    cells = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
    return metrics.select(*keep, "n_rows", F.inline(cells))


def grouped_least_squares(df: DataFrame, group: str, features: Sequence[str], label: str, min_rows: int) -> DataFrame:
    """Least squares with intercept fitted separately for every value of ``group``.

    One aggregation computes, per group, the row count, means, population
    covariances of the features with each other and with the label, and the
    label variance (numerically stable one-pass aggregates).  Each group's
    9x9 system is then solved next to its aggregate row by a pandas function,
    so groups are solved in parallel and no rows reach the Spark driver.
    Groups with fewer than ``min_rows`` rows or with linearly dependent
    features give no rows.  Output: group, term, coefficient, n_rows, r2.
    """
    k = len(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(label).alias("my"), F.var_pop(label).alias("vy")]
    for i, a in enumerate(features):
        aggs.append(F.avg(a).alias(f"m{i}"))
        aggs.append(F.covar_pop(a, label).alias(f"cy{i}"))
        for j in range(i, k):
            aggs.append(F.covar_pop(a, features[j]).alias(f"c{i}_{j}"))
    stats = df.groupBy(group).agg(*aggs).filter(F.col("n") >= min_rows)
    names = list(features)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            sxx = np.empty((k, k))
            for i in range(k):
                for j in range(i, k):
                    sxx[i, j] = sxx[j, i] = r[f"c{i}_{j}"]
            sxy = np.array([r[f"cy{i}"] for i in range(k)], dtype=float)
            scale = np.sqrt(np.diag(sxx))
            if np.any(~np.isfinite(scale)) or np.any(scale <= 0):
                continue
            corr = sxx / np.outer(scale, scale)
            if np.linalg.matrix_rank(corr, tol=1e-10) < k:
                continue
            beta = np.linalg.solve(corr, sxy / scale) / scale
            means = np.array([r[f"m{i}"] for i in range(k)], dtype=float)
            intercept = float(r["my"] - beta @ means)
            vy = float(r["vy"])
            r2 = float(beta @ sxy / vy) if vy > 0 else None
            for term, coef in [("intercept", intercept), *zip(names, beta.tolist())]:
                rows.append((r[group], term, float(coef), int(r["n"]), r2))
        return pd.DataFrame(rows, columns=[group, "term", "coefficient", "n_rows", "r2"])

    schema = f"{group} string, term string, coefficient double, n_rows long, r2 double"
    return stats.groupBy(group).applyInPandas(solve, schema)


def collinearity(df: DataFrame, features: Sequence[str]) -> list[tuple[str, float | None, float | None, int]]:
    """(feature, r2, variance inflation factor, rows) of each feature regressed on the others.

    One aggregation gives all covariances; only that small matrix reaches the Spark
    driver.  r2 is null for a constant feature and without rows; the factor is null
    also when the others determine the feature.
    """
    k = len(features)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    moments = [F.covar_pop(F.col(features[i]).cast("double"), F.col(features[j]).cast("double")) for i, j in pairs]
    n, *values = df.agg(F.count(F.lit(1)), *moments).first()
    cov = np.zeros((k, k))
    for (i, j), value in zip(pairs, values, strict=True):
        cov[i, j] = cov[j, i] = value or 0.0
    varying = np.flatnonzero(np.diag(cov) > 0)
    scale = np.sqrt(np.diag(cov)[varying])
    corr = cov[np.ix_(varying, varying)] / np.outer(scale, scale)
    r2 = {}
    for at, i in enumerate(varying):
        others = np.delete(np.arange(len(varying)), at)
        with_others = corr[others, at]
        # the pseudo-inverse also serves others that depend on each other
        fit = with_others @ np.linalg.pinv(corr[np.ix_(others, others)], rcond=1e-12, hermitian=True) @ with_others
        r2[int(i)] = float(np.clip(fit, 0.0, 1.0))
    factor = {i: 1 / (1 - r) for i, r in r2.items() if r <= 1 - 1e-9}
    return [(name, r2.get(i), factor.get(i), int(n)) for i, name in enumerate(features)]
