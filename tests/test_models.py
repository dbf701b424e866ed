"""Model operators against closed forms, brute force and planted signals."""

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from ashpanel.operators.importance import permutation_importance
from ashpanel.operators.regression import (
    VECTOR,
    collinearity,
    error_metrics,
    fit_gbt,
    fit_linear,
    fit_tree,
    grouped_least_squares,
    importances,
    linear_terms,
    root_split,
)
from ashpanel.plans import models
from ashpanel.plans.panel import FEATURES


def _frame(spark, X, y, names):
    rows = [([float(v) for v in x], float(t)) for x, t in zip(X, y)]
    df = spark.createDataFrame(rows, "features array<double>, label double")
    for i, n in enumerate(names):
        df = df.withColumn(n, F.col("features")[i])
    return df.withColumn(VECTOR, array_to_vector("features"))


def test_linear_fit_matches_least_squares_on_model_rows(spark, small_dir):
    rows = models.model_rows(spark, small_dir)
    data = [(r.features, r.label) for r in rows.select("features", "label").collect()]
    X = np.array([[1.0, *f] for f, _ in data])
    y = np.array([t for _, t in data])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    got = dict(models.linear_fit(spark, small_dir).select("term", "coefficient").collect())
    assert math.isclose(got["intercept"], beta[0], rel_tol=1e-6, abs_tol=1e-6)
    for i, name in enumerate(FEATURES, start=1):
        assert math.isclose(got[name], beta[i], rel_tol=1e-5, abs_tol=1e-6)


def test_grouped_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(5)
    names = ["a", "b"]
    rows = []
    truth = {"g1": (1.0, 2.0, -3.0), "g2": (-4.0, 0.5, 0.25)}
    for g, (b0, b1, b2) in truth.items():
        for _ in range(200):
            a, b = rng.normal(), rng.normal()
            rows.append((g, a, b, b0 + b1 * a + b2 * b + rng.normal() * 0.1))
    rows += [("small", 1.0, 2.0, 3.0), ("small", 2.0, 1.0, 0.0)]  # too few rows to fit
    rows += [("flat", 1.0, float(i), float(i)) for i in range(10)]  # constant feature: dependent on the intercept
    df = spark.createDataFrame(rows, "g string, a double, b double, y double")
    out = grouped_least_squares(df, "g", names, "y", min_rows=3)
    got = {(r.g, r.term): (r.coefficient, r.r2, r.n_rows) for r in out.collect()}
    assert {g for g, _ in got} == {"g1", "g2"}
    for g in truth:
        sub = [(a, b, y) for gg, a, b, y in rows if gg == g]
        X = np.array([[1.0, a, b] for a, b, _ in sub])
        y = np.array([t for *_, t in sub])
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        resid = y - X @ beta
        r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
        for term, value in zip(["intercept", *names], beta):
            assert math.isclose(got[(g, term)][0], value, rel_tol=1e-8, abs_tol=1e-9)
        assert math.isclose(got[(g, "a")][1], r2, rel_tol=1e-9)
        assert got[(g, "a")][2] == 200


def test_error_metrics_closed_form_and_constant_label(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)], "label double, prediction double")
    m = error_metrics(df).first()
    assert m.n_rows == 3 and math.isclose(m.mae, 2 / 3) and math.isclose(m.rmse, math.sqrt(2 / 3))
    assert math.isclose(m.r2, 1 - 2 / 8)
    flat = spark.createDataFrame([(7.0, 6.0), (7.0, 8.0)], "label double, prediction double")
    assert error_metrics(flat).first().r2 is None


def test_one_split_tree_on_a_step(spark):
    X = [[x] for x in range(1, 7)]
    y = [10, 10, 10, 20, 20, 20]
    df = _frame(spark, X, y, ["x"])
    model = fit_tree(df)
    assert root_split(model, ["x"]) == ("x", 3.5)
    assert importances(model, ["x"]) == [("x", 1.0)]
    five = _frame(spark, X[:5], y[:5], ["x"])
    small = fit_tree(five)
    assert root_split(small, ["x"]) == (None, None)
    assert importances(small, ["x"]) == [("x", 0.0)]


def test_one_split_tree_matches_exhaustive_search(spark):
    rng = np.random.default_rng(11)
    n = 120
    X = np.column_stack([rng.integers(0, 12, n), rng.integers(0, 20, n)]).astype(float)
    y = 3.0 * (X[:, 1] > 8.5) + rng.normal(size=n) * 0.3 + 0.05 * X[:, 0]
    df = _frame(spark, X, y, ["p", "q"])
    feature, threshold = root_split(fit_tree(df), ["p", "q"])
    best = None
    for j, name in enumerate(["p", "q"]):
        values = np.unique(X[:, j])
        for lo, hi in zip(values[:-1], values[1:]):
            t = (lo + hi) / 2
            left, right = y[X[:, j] <= t], y[X[:, j] > t]
            if len(left) < 3 or len(right) < 3:
                continue
            sse = ((left - left.mean()) ** 2).sum() + ((right - right.mean()) ** 2).sum()
            if best is None or sse < best[0]:
                best = (sse, name, t)
    assert (feature, threshold) == (best[1], best[2])


def test_permutation_importance_is_near_its_expectation(spark):
    rng = np.random.default_rng(3)
    n = 20000
    X = rng.normal(size=(n, 3)) * np.array([1.0, 2.0, 0.5])
    y = 3.0 * X[:, 0] + 0.5 * X[:, 1] + 0.0 * X[:, 2] + rng.normal(size=n)
    names = ["x0", "x1", "x2"]
    rows = [(i, *map(float, X[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, x0 double, x1 double, x2 double, label double")
    df = df.withColumn("features", F.array("x0", "x1", "x2")).withColumn(VECTOR, array_to_vector("features"))
    terms = linear_terms(fit_linear(df), names)
    beta = dict(terms)
    out = {r.feature: r for r in permutation_importance(df, ["id"], {c: F.col(c) for c in names}, "label", terms).collect()}
    for j, name in enumerate(names):
        expected = 2 * beta[name] ** 2 * X[:, j].var() / y.var()
        assert abs(out[name].mean_drop - expected) <= 0.1 * expected + 0.01
        assert out[name].repeats == 5 and out[name].std_drop >= 0


def test_boosted_trees_find_the_planted_feature(spark):
    rng = np.random.default_rng(9)
    n = 400
    X = rng.normal(size=(n, 3))
    y = np.where(X[:, 1] > 0, 10.0, -10.0) + rng.normal(size=n)
    df = _frame(spark, X, y, ["a", "b", "c"])
    model = fit_gbt(df, rounds=10)
    imp = dict(importances(model, ["a", "b", "c"]))
    assert max(imp, key=imp.get) == "b" and math.isclose(sum(imp.values()), 1.0)
    m = error_metrics(model.transform(df)).first()
    assert m.rmse < float(np.std(y))
    again = error_metrics(fit_gbt(df, rounds=10).transform(df)).first()
    assert math.isclose(m.rmse, again.rmse, rel_tol=1e-12)


def test_model_queries_obey_their_laws(spark, small_dir):
    preds = models.linear_predictions(spark, small_dir)
    stats = preds.agg(F.avg("prediction").alias("p"), F.avg("Total_Number_of_Deaths").alias("y"), F.count("*").alias("n")).first()
    assert math.isclose(stats.p, stats.y, rel_tol=1e-6)
    ordered = models.actual_vs_predicted(spark, small_dir).orderBy("position").collect()
    assert [r.position for r in ordered] == list(range(1, stats.n + 1))
    assert [(r.label, r.Area_Code, r.Year) for r in ordered] == sorted((r.label, r.Area_Code, r.Year) for r in ordered)
    tree = models.tree_fit(spark, small_dir).first()
    if tree.feature is not None:
        assert tree.left_rows + tree.right_rows == stats.n and tree.left_rows >= 3 and tree.right_rows >= 3
    imp = models.tree_importance(spark, small_dir).groupBy("model").agg(F.sum("importance").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0) or r.s == 0 for r in imp)
    summary = models.linear_summary(spark, small_dir).first()
    comparison = {(r.model, r.evaluation, r.metric): r.value for r in models.model_comparison(spark, small_dir).collect()}
    assert len(comparison) == 18
    assert math.isclose(comparison[("linear", "training", "rmse")], summary.rmse, rel_tol=1e-6)
    holdout = models.linear_holdout(spark, small_dir).collect()
    assert {r.kind for r in holdout} == {"coefficient", "metric"} and len(holdout) == 12
    perm = models.permutation_importance(spark, small_dir).collect()
    assert sorted(r.feature for r in perm) == sorted(FEATURES) and all(r.repeats == 5 for r in perm)


def _numpy_rows(spark, data_dir):
    rows = models.model_rows(spark, data_dir).select("Area_Code", "Year", "features", "label", "split").collect()
    X = np.array([[1.0, *r.features] for r in rows])
    y = np.array([r.label for r in rows])
    return rows, X, y


def _errors(y, p):
    r = y - p
    sst = ((y - y.mean()) ** 2).sum()
    return np.abs(r).mean(), np.sqrt((r**2).mean()), (1 - (r**2).sum() / sst) if sst > 0 else None


def test_linear_errors_and_holdout_match_numpy(spark, small_dir):
    rows, X, y = _numpy_rows(spark, small_dir)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    mae, rmse, r2 = _errors(y, X @ beta)
    summary = models.linear_summary(spark, small_dir).first()
    assert summary.n_rows == len(y)
    assert math.isclose(summary.mae, mae, rel_tol=1e-6) and math.isclose(summary.rmse, rmse, rel_tol=1e-6)
    assert math.isclose(summary.r2, r2, rel_tol=1e-6)

    train = np.array([r.split == "train" for r in rows])
    bt, *_ = np.linalg.lstsq(X[train], y[train], rcond=None)
    holdout = {(r.kind, r.name): r for r in models.linear_holdout(spark, small_dir).collect()}
    if np.linalg.matrix_rank(X[train]) == X.shape[1]:
        for i, term in enumerate(["intercept", *FEATURES]):
            assert math.isclose(holdout[("coefficient", term)].value, bt[i], rel_tol=1e-5, abs_tol=1e-6)
        t_mae, t_rmse, t_r2 = _errors(y[~train], X[~train] @ bt)
        assert math.isclose(holdout[("metric", "mae")].value, t_mae, rel_tol=1e-5)
        assert math.isclose(holdout[("metric", "rmse")].value, t_rmse, rel_tol=1e-5)
        preds = {(r.Area_Code, r.Year): r.prediction for r in models.linear_holdout_predictions(spark, small_dir).collect()}
        expected = {(r.Area_Code, r.Year): float(x @ bt) for r, x in zip(rows, X) if r.split == "test"}
        assert preds.keys() == expected.keys()
        assert all(math.isclose(preds[k], expected[k], rel_tol=1e-6, abs_tol=1e-6) for k in preds)
    assert holdout[("metric", "rmse")].n_train == int(train.sum()) and holdout[("metric", "rmse")].n_test == int((~train).sum())


def test_region_metrics_and_prediction_summary_match_pandas(spark, small_dir):
    import pandas as pd

    preds = models.linear_predictions(spark, small_dir).toPandas()
    areas = spark.read.parquet(f"{small_dir}/areas.parquet").select("area_code", "region_code").toPandas()
    df = preds.merge(areas, left_on="Area_Code", right_on="area_code", how="left")
    df["label"] = df["Total_Number_of_Deaths"].astype(float)
    got = {r.region_code: r for r in models.model_metrics_by_region(spark, small_dir).collect()}
    for region, g in df.groupby(df["region_code"].fillna("<none>")):
        key = None if region == "<none>" else region
        mae, rmse, r2 = _errors(g["label"].to_numpy(), g["prediction"].to_numpy())
        assert got[key].n_rows == len(g)
        assert math.isclose(got[key].rmse, rmse, rel_tol=1e-6) and math.isclose(got[key].mae, mae, rel_tol=1e-6)
        assert math.isclose(got[key].mean_residual, (g["label"] - g["prediction"]).mean(), rel_tol=1e-6, abs_tol=1e-6)
    summary = {r.column_name: r for r in models.prediction_summary(spark, small_dir).collect()}
    assert math.isclose(summary["prediction"].mean, summary["Total_Number_of_Deaths"].mean, rel_tol=1e-6)
    assert summary["prediction"]["count"] == len(preds)
    assert math.isclose(summary["Total_Number_of_Deaths"].stddev, pd.Series(df["label"]).std(), rel_tol=1e-9)


def test_tree_holdout_matches_its_split_applied_by_hand(spark, small_dir):
    rows = models.model_rows(spark, small_dir)
    feature, threshold = root_split(fit_tree(rows.filter("split = 'train'")), FEATURES)
    data = rows.select("features", "label", "split").collect()
    train = [(r.features, r.label) for r in data if r.split == "train"]
    test = [(r.features, r.label) for r in data if r.split == "test"]
    if feature is None:
        mean = np.mean([t for _, t in train])
        predict = lambda f: mean  # a single leaf predicts the train mean
    else:
        j = FEATURES.index(feature)
        left = np.mean([t for f, t in train if f[j] <= threshold])
        right = np.mean([t for f, t in train if f[j] > threshold])
        predict = lambda f: left if f[j] <= threshold else right
    rmse = math.sqrt(np.mean([(t - predict(f)) ** 2 for f, t in test]))
    got = models.tree_holdout(spark, small_dir).first()
    assert math.isclose(got.rmse, rmse, rel_tol=1e-9)
    assert (got.n_train, got.n_test) == (len(train), len(test))


def test_region_fits_on_model_rows_match_numpy(spark, small_dir):
    areas = dict(spark.read.parquet(f"{small_dir}/areas.parquet").select("area_code", "region_code").collect())
    rows, X, y = _numpy_rows(spark, small_dir)
    regions = np.array([areas.get(r.Area_Code) for r in rows], dtype=object)
    got = {}
    for r in models.linear_fit_by_region(spark, small_dir).collect():
        got.setdefault(r.region_code, {})[r.term] = (r.coefficient, r.n_rows)
    for region in {g for g in regions if g is not None}:
        mask = regions == region
        Xr, yr = X[mask], y[mask]
        dependent = mask.sum() < X.shape[1] or np.linalg.matrix_rank((Xr - Xr.mean(0))[:, 1:], tol=1e-9) < X.shape[1] - 1
        if dependent:
            continue
        beta, *_ = np.linalg.lstsq(Xr, yr, rcond=None)
        assert region in got
        for i, term in enumerate(["intercept", *FEATURES]):
            assert math.isclose(got[region][term][0], beta[i], rel_tol=1e-5, abs_tol=1e-6)
            assert got[region][term][1] == int(mask.sum())


def test_boosted_importance_laws(spark, small_dir):
    imp = {r.feature: r.importance for r in models.gbt_importance(spark, small_dir).collect()}
    assert sorted(imp) == sorted(FEATURES)
    assert all(v >= 0 for v in imp.values())
    assert math.isclose(sum(imp.values()), 1.0) or sum(imp.values()) == 0


def test_prediction_series_is_the_long_form_of_the_predictions(spark, small_dir):
    preds = {(r.Area_Code, r.Year): r for r in models.linear_predictions(spark, small_dir).collect()}
    series = models.prediction_feature_series(spark, small_dir).collect()
    assert len(series) == 3 * len(preds)
    for r in series:
        row = preds[(r.Area_Code, r.Year)]
        assert r.feature in models.PREDICTION_FEATURES
        assert r.feature_value == row[r.feature]
        assert math.isclose(r.prediction, row.prediction, rel_tol=1e-9)


def test_boosted_holdout_reports_three_metrics_over_the_whole_split(spark, small_dir):
    out = {r.metric: r for r in models.gbt_holdout(spark, small_dir).collect()}
    assert set(out) == {"rmse", "mae", "r2"}
    n = models.model_rows(spark, small_dir).count()
    assert all(r.n_train + r.n_test == n for r in out.values())
    assert out["rmse"].value >= out["mae"].value >= 0
    assert out["r2"].value is None or out["r2"].value <= 1


def test_boosted_trees_do_not_depend_on_the_input_layout(spark):
    # over 10,000 rows the fit samples rows by partition to choose split points
    rows = spark.range(12_000).select(
        F.concat(F.lit("DX"), F.col("id").cast("string")).alias("Area_Code"), F.lit(2004).alias("Year"),
        F.array(F.rand(1), F.rand(2)).alias("features"),
    ).withColumn("label", F.expr("100 * features[0] + 30 * features[1] * features[1]")).cache()
    fits = []
    for parts in (4, 7):
        laid = models.with_vector(models.fixed_layout(rows.repartition(parts)))
        model = models.fit_gbt(laid)
        fits.append(model.toDebugString.split("\n", 1)[1])
    assert fits[0] == fits[1]


def _r2_on_others(X, i):
    others = np.column_stack([np.ones(len(X)), np.delete(X, i, axis=1)])
    fit = others @ np.linalg.lstsq(others, X[:, i], rcond=None)[0]
    return 1 - ((X[:, i] - fit) ** 2).sum() / ((X[:, i] - X[:, i].mean()) ** 2).sum()


def test_feature_collinearity_matches_a_fit_per_feature(spark, small_dir):
    X = np.array([r.features for r in models.assemble_features(spark, small_dir).collect()])
    found = models.feature_collinearity(spark, small_dir).collect()
    assert [r.feature for r in found] == FEATURES
    for i, r in enumerate(found):
        expected = _r2_on_others((X - X.mean(axis=0)) / X.std(axis=0), i)
        assert math.isclose(r.r2, expected, abs_tol=1e-8) and math.isclose(r.vif, 1 / (1 - expected), rel_tol=1e-5)
        assert r.n_rows == len(X)


def test_collinearity_of_constant_and_dependent_features(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(60, 3))
    rows = [(float(a), float(b), float(a + b), 5.0, float(c + 0.3 * a)) for a, b, c in X]
    names = ["a", "b", "a_plus_b", "constant", "free"]
    df = spark.createDataFrame(rows, names)
    found = {name: (r2, vif, n) for name, r2, vif, n in collinearity(df, names)}
    assert found["constant"] == (None, None, 60)
    for name in ("a", "b", "a_plus_b"):
        assert found[name][0] > 1 - 1e-9 and found[name][1] is None
    assert math.isclose(found["free"][0], _r2_on_others(np.array(rows)[:, [0, 1, 4]], 2), abs_tol=1e-9)
    assert collinearity(df.where("a > 1e9"), ["a", "b"]) == [("a", None, None, 0), ("b", None, None, 0)]


def test_backtest_scores_each_later_year(spark, small_dir):
    from ashpanel.plans.panel import panel_from
    from ashpanel.sources import load

    found = {r.Year: r for r in models.later_years_backtest(spark, small_dir).collect()}
    tables = [load(spark, small_dir, t) for t in ("death_records", "indicator_readings")]
    later = models.model_rows_from(panel_from(*tables, 2015, 2030)).collect()
    terms = dict(models.linear_fit(spark, small_dir).select("term", "coefficient").collect())
    assert set(found) == {r.Year for r in later} and min(found) > 2014
    for year, r in found.items():
        rows = [x for x in later if x.Year == year]
        errors = np.array([x.label - terms["intercept"] - sum(terms[n] * v for n, v in zip(FEATURES, x.features)) for x in rows])
        assert r.n_rows == len(rows) and math.isclose(r.linear_rmse, math.sqrt((errors**2).mean()), rel_tol=1e-6)
        assert math.isclose(r.linear_mae, np.abs(errors).mean(), rel_tol=1e-6)
        assert r.tree_rmse >= r.tree_mae > 0 and r.gbt_rmse >= r.gbt_mae > 0
