"""Model jobs: total attributable deaths regressed on year and seven indicators.

Model rows are the complete panel rows (label and all eight features
present), written once to the shared checkpoint folder so that every fit
and evaluation in a job reads those files instead of re-running the panel
joins; MLlib fits run several Spark jobs each, boosted trees about a
hundred.  The split is a hash of the row key (seed 42, 60% train), so it is
the same on any partitioning.  Only model parameters and one-row metric
aggregates reach the Spark driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashpanel.functions import split_fraction, split_label
from ashpanel.operators.columns import numeric_columns
from ashpanel.operators.importance import permutation_importance as permutation_drop
from ashpanel.operators.ranking import global_position
from ashpanel.operators.regression import (
    PREDICTION,
    collinearity,
    error_metrics,
    fit_gbt,
    fit_linear,
    fit_tree,
    grouped_least_squares,
    importances,
    linear_terms,
    metric_rows,
    root_split,
    with_vector,
)
from ashpanel.operators.reshape import long_form
from ashpanel.operators.shapley import base_value, ensemble_leaves, with_contributions
from ashpanel.operators.stats import column_profile
from ashpanel.plans.panel import (
    FEATURES,
    FEMALE_DEATHS,
    MALE_DEATHS,
    PANEL_COLUMNS,
    PANEL_LAST_YEAR,
    TOTAL_DEATHS,
    build_panel,
    panel_from,
)
from ashpanel.sources import load
from ashpanel.storage import run_id, table_location, work_root

SPLIT_SEED = 42
# Tree fits sample rows by partition to choose split points, so the rows' place must
# not depend on the input's layout: a fixed number of partitions by key, each sorted.
MODEL_PARTITIONS = 16
TRAIN_SHARE = 0.6
LABEL = "label"
LAST_INT = 2**31 - 1
# Indicators charted against the linear prediction.
PREDICTION_FEATURES = [
    "Tobacco_Price_Index",
    "Tobacco_Price_Index_Relative_to_Retail_Price_Index",
    "Real_Households_Disposable_Income",
]


def model_rows_from(panel: DataFrame) -> DataFrame:
    """Complete panel rows with ``features`` (8 doubles), ``label``, split fraction ``u`` and ``split``."""
    complete = panel.na.drop("any", subset=[*FEATURES, TOTAL_DEATHS])
    u = split_fraction(SPLIT_SEED, "Area_Code", "Year")
    return complete.select(
        *PANEL_COLUMNS,
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        F.col(TOTAL_DEATHS).cast("double").alias(LABEL),
        u.alias("u"),
    ).withColumn("split", split_label(F.col("u"), TRAIN_SHARE))


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows of ``data_dir``, checkpointed to the shared folder, with the ML vector."""
    work_root(spark)
    return with_vector(fixed_layout(model_rows_from(build_panel(spark, data_dir))).checkpoint(eager=True))


def fixed_layout(rows: DataFrame) -> DataFrame:
    """The rows by key in MODEL_PARTITIONS sorted partitions, wherever they were before."""
    return rows.repartition(MODEL_PARTITIONS, "Area_Code", "Year").sortWithinPartitions("Area_Code", "Year")


def _feature_cols() -> dict:
    return {name: F.col("features")[i] for i, name in enumerate(FEATURES)}


def _split_counts(rows: DataFrame) -> tuple[int, int]:
    r = rows.agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test")
    ).first()
    return int(r["train"]), int(r["test"])


def _rows_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input: key, the eight features as doubles, and the label."""
    return model_rows_from(build_panel(spark, data_dir)).select("Area_Code", "Year", "features", LABEL)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test for every model row, from an MD5 hash of its key."""
    return model_rows_from(build_panel(spark, data_dir)).select("Area_Code", "Year", "u", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of the label in each part of the split."""
    rows = model_rows_from(build_panel(spark, data_dir))
    out = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(LABEL).alias("mean"),
        F.stddev_samp(LABEL).alias("_sd"),
        F.min(LABEL).alias("min"),
        F.max(LABEL).alias("max"),
    )
    return out.select("split", "count", "mean", F.when(F.col("count") >= 2, F.col("_sd")).alias("stddev"), "min", "max")


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients (intercept and eight features) on all model rows."""
    rows = model_rows(spark, data_dir)
    model = fit_linear(rows)
    n = model.summary.numInstances
    return _rows_df(spark, [(t, c, int(n)) for t, c in linear_terms(model, FEATURES)], "term string, coefficient double, n_rows long")


def _linear_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_rows(spark, data_dir)
    return fit_linear(rows).transform(rows)


def linear_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample MAE, RMSE and R^2 of the linear fit."""
    return error_metrics(_linear_scored(spark, data_dir)).select("n_rows", "mae", "rmse", "r2")


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model row's panel columns beside its in-sample linear prediction.

    The panel columns ride through the model's ``transform``, so rows are
    matched by key, never by label value.
    """
    scored = _linear_scored(spark, data_dir)
    return scored.select("Area_Code", "Year", TOTAL_DEATHS, *PANEL_COLUMNS[5:], PREDICTION)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label against linear prediction, numbered 1..n by label (ties by area, year)."""
    scored = _linear_scored(spark, data_dir).select("Area_Code", "Year", LABEL, PREDICTION)
    ordered = global_position(scored, [F.col(LABEL), F.col("Area_Code"), F.col("Year")])
    return ordered.select(
        "position", "Area_Code", "Year", LABEL, PREDICTION, (F.col(LABEL) - F.col(PREDICTION)).alias("residual")
    )


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of the label and of the linear prediction."""
    scored = _linear_scored(spark, data_dir).select(
        F.col(TOTAL_DEATHS).cast("double").alias(TOTAL_DEATHS), PREDICTION
    )
    return column_profile(scored, [TOTAL_DEATHS, PREDICTION], cast="double")


def prediction_feature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear prediction paired with three indicators, one row per row and indicator."""
    scored = _linear_scored(spark, data_dir)
    return long_form(scored, ["Area_Code", "Year", PREDICTION], PREDICTION_FEATURES, "feature", "feature_value").select(
        "Area_Code", "Year", "feature", PREDICTION, "feature_value"
    )


def linear_fit_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """A separate least-squares fit per region, from per-region covariance aggregates."""
    areas = load(spark, data_dir, "areas").select(F.col("area_code").alias("Area_Code"), "region_code")
    rows = model_rows_from(build_panel(spark, data_dir)).join(areas, "Area_Code", "inner")
    named = rows.select("region_code", *[col.alias(name) for name, col in _feature_cols().items()], LABEL)
    return grouped_least_squares(named, "region_code", FEATURES, LABEL, min_rows=len(FEATURES) + 1)


def model_metrics_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the all-rows linear model within each region (unmatched areas: null region)."""
    areas = load(spark, data_dir, "areas").select(F.col("area_code").alias("Area_Code"), "region_code")
    scored = _linear_scored(spark, data_dir).join(areas, "Area_Code", "left")
    return error_metrics(scored, by=["region_code"]).select("region_code", "n_rows", "rmse", "mae", "r2", "mean_residual")


def _holdout_linear(rows: DataFrame):
    train = rows.filter(F.col("split") == "train")
    return fit_linear(train)


def linear_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients fitted on the train rows, and their errors on the test rows."""
    rows = model_rows(spark, data_dir)
    n_train, n_test = _split_counts(rows)
    model = _holdout_linear(rows)
    coefs = _rows_df(
        spark,
        [("coefficient", t, c) for t, c in linear_terms(model, FEATURES)],
        "kind string, name string, value double",
    )
    test = model.transform(rows.filter(F.col("split") == "test"))
    metrics = metric_rows(error_metrics(test)).select(
        F.lit("metric").alias("kind"), F.col("metric").alias("name"), "value"
    )
    return coefs.unionByName(metrics).select(
        "kind", "name", "value", F.lit(n_train).cast("long").alias("n_train"), F.lit(n_test).cast("long").alias("n_test")
    )


def linear_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the train-only linear prediction beside their label."""
    rows = model_rows(spark, data_dir)
    model = _holdout_linear(rows)
    return model.transform(rows.filter(F.col("split") == "test")).select("Area_Code", "Year", LABEL, PREDICTION)


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-split regression tree on all model rows: the split, leaf sizes and means, errors."""
    rows = model_rows(spark, data_dir)
    model = fit_tree(rows)
    feature, threshold = root_split(model, FEATURES)
    scored = model.transform(rows)
    metrics = error_metrics(scored)
    if feature is None:
        return metrics.select(
            F.lit(None).cast("string").alias("feature"),
            F.lit(None).cast("double").alias("threshold"),
            F.lit(None).cast("long").alias("left_rows"),
            F.lit(None).cast("long").alias("right_rows"),
            F.lit(None).cast("double").alias("left_mean"),
            F.lit(None).cast("double").alias("right_mean"),
            "rmse",
            "mae",
            "r2",
        )
    x = _feature_cols()[feature]
    left = x <= F.lit(threshold)
    resid = F.col(LABEL) - F.col(PREDICTION)
    out = scored.agg(
        F.count_if(left).alias("left_rows"),
        F.count_if(~left).alias("right_rows"),
        F.avg(F.when(left, F.col(LABEL))).alias("left_mean"),
        F.avg(F.when(~left, F.col(LABEL))).alias("right_mean"),
        F.sqrt(F.avg(resid * resid)).alias("rmse"),
        F.avg(F.abs(resid)).alias("mae"),
        F.avg(resid * resid).alias("_mse"),
        F.var_pop(LABEL).alias("_var"),
    )
    return out.select(
        F.lit(feature).alias("feature"),
        F.lit(threshold).alias("threshold"),
        "left_rows",
        "right_rows",
        "left_mean",
        "right_mean",
        "rmse",
        "mae",
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var")).alias("r2"),
    )


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance per feature of the one-split tree fitted on all rows and on train rows."""
    rows = model_rows(spark, data_dir)
    all_model = fit_tree(rows)
    train_model = fit_tree(rows.filter(F.col("split") == "train"))
    data = [("all", f, v) for f, v in importances(all_model, FEATURES)]
    data += [("train", f, v) for f, v in importances(train_model, FEATURES)]
    return _rows_df(spark, data, "model string, feature string, importance double")


def tree_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row RMSE of the one-split tree fitted on train rows."""
    rows = model_rows(spark, data_dir)
    n_train, n_test = _split_counts(rows)
    model = fit_tree(rows.filter(F.col("split") == "train"))
    test = model.transform(rows.filter(F.col("split") == "test"))
    return error_metrics(test).select(
        "rmse", F.lit(n_train).cast("long").alias("n_train"), F.lit(n_test).cast("long").alias("n_test")
    )


def gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample errors of 20 rounds of depth-4 boosted trees on all model rows."""
    rows = model_rows(spark, data_dir)
    return error_metrics(fit_gbt(rows).transform(rows)).select("n_rows", "rmse", "mae", "r2")


def gbt_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row errors of depth-5 boosted trees fitted on train rows."""
    rows = model_rows(spark, data_dir)
    n_train, n_test = _split_counts(rows)
    model = fit_gbt(rows.filter(F.col("split") == "train"), max_depth=5)
    test = model.transform(rows.filter(F.col("split") == "test"))
    return metric_rows(error_metrics(test)).select(
        "metric", "value", F.lit(n_train).cast("long").alias("n_train"), F.lit(n_test).cast("long").alias("n_test")
    )


def gbt_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance per feature of the in-sample boosted trees, normalised to sum to 1."""
    rows = model_rows(spark, data_dir)
    return _rows_df(spark, importances(fit_gbt(rows), FEATURES), "feature string, importance double")


def gbt_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature adds to each prediction of the in-sample boosted trees (exact Shapley values).

    ``base`` is the prediction without any knowledge of the features; with a row's eight
    contributions it adds up to the row's ``prediction``.
    """
    rows = model_rows(spark, data_dir)
    model = fit_gbt(rows)
    leaves = ensemble_leaves(model, f"{table_location(spark, 'gbt_contributions', data_dir)}/run={run_id()}", spark)
    explained = with_contributions(model.transform(rows), "features", leaves)
    cells = [
        F.struct(F.lit(name).alias("feature"), value.cast("int").alias("feature_value"), F.col("contributions")[i].alias("contribution"))
        for i, (name, value) in enumerate(_feature_cols().items())
    ]
    return explained.select("Area_Code", "Year", F.inline(F.array(*cells)), F.lit(base_value(leaves)).alias("base"), PREDICTION)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall in the linear fit's R^2 when one feature is permuted: mean and stddev over 5 repeats."""
    rows = model_rows(spark, data_dir)
    model = fit_linear(rows)
    return permutation_drop(
        rows, ["Area_Code", "Year"], _feature_cols(), LABEL, linear_terms(model, FEATURES), repeats=5, seed=1
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, one-split tree and boosted trees, each in-sample and on the shared holdout.

    One checkpointed set of model rows feeds six fits; every evaluation is
    one aggregation, and the metric rows are unioned into one table.
    """
    rows = model_rows(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    tasks = {
        ("linear", "full"): lambda: fit_linear(rows),
        ("linear", "train"): lambda: fit_linear(train),
        ("tree", "full"): lambda: fit_tree(rows),
        ("tree", "train"): lambda: fit_tree(train),
        ("gbt", "full"): lambda: fit_gbt(rows, max_depth=4),
        ("gbt", "train"): lambda: fit_gbt(train, max_depth=5),
    }
    # the six fits are independent; running them from a thread pool lets their
    # (small, sequential) Spark jobs share the cluster, as MLlib's tuners do
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {key: pool.submit(task) for key, task in tasks.items()}
        fitted = {key: f.result() for key, f in futures.items()}
    fits = {name: (fitted[(name, "full")], fitted[(name, "train")]) for name in ("linear", "tree", "gbt")}
    parts = []
    for name, (full, part) in fits.items():
        for evaluation, model, data in (("training", full, rows), ("holdout", part, test)):
            m = metric_rows(error_metrics(model.transform(data)))
            parts.append(
                m.select(
                    F.lit(name).alias("model"),
                    F.lit(evaluation).alias("evaluation"),
                    "metric",
                    "value",
                    F.col("n_rows").cast("long").alias("n_rows"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def later_years_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors, per year after the panel's last, of the three models fitted on all panel years."""
    rows = model_rows(spark, data_dir)
    later = panel_from(
        load(spark, data_dir, "death_records"), load(spark, data_dir, "indicator_readings"), PANEL_LAST_YEAR + 1, LAST_INT
    )
    scored = with_vector(model_rows_from(later))
    fits = {"linear": fit_linear, "tree": fit_tree, "gbt": fit_gbt}
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        models = dict(zip(fits, pool.map(lambda fit: fit(rows), fits.values()), strict=True))
    errors = []
    for name, model in models.items():
        scored = model.transform(scored).withColumnRenamed(PREDICTION, name)
        residual = F.col(LABEL) - F.col(name)
        errors += [F.sqrt(F.avg(residual * residual)).alias(f"{name}_rmse"), F.avg(F.abs(residual)).alias(f"{name}_mae")]
    return scored.groupBy("Year").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(LABEL).alias("mean_label"), *errors)


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature is determined by the others: r2 and variance inflation factor."""
    rows = model_rows_from(build_panel(spark, data_dir)).select(*PANEL_COLUMNS)
    features = [c for c in numeric_columns(rows) if c not in (MALE_DEATHS, FEMALE_DEATHS, TOTAL_DEATHS)]
    return _rows_df(spark, collinearity(rows, features), "feature string, r2 double, vif double, n_rows long")
