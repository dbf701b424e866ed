"""Every named job of the library, by name.

Each job is a function ``(spark, data_dir) -> DataFrame`` reading the input
tables in ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ashpanel.plans import (
    comparisons,
    ingest,
    linkage,
    models,
    panel,
    panel_analytics,
    profiling,
    quality,
    records,
    robustness,
    series,
)
from ashpanel.sources import csv
from ashpanel.streaming import jobs as streams
from ashpanel.streaming import overdue

Job = Callable[[SparkSession, str], DataFrame]


def _named(*modules) -> dict[str, Job]:
    out: dict[str, Job] = {}
    for module, names in modules:
        for name in names:
            out[name] = getattr(module, name)
    return out


JOBS: dict[str, Job] = _named(
    (panel, ["yearly_panel", "complete_panel_rows", "load_stage_counts", "panel_coverage"]),
    (
        panel_analytics,
        [
            "affordability_band_deaths",
            "approx_death_quartiles",
            "deaths_per_100k",
            "deaths_rank_within_region",
            "deaths_year_over_year",
            "lagged_price_panel",
            "sex_ratio_by_year",
            "panel_correlation_matrix",
            "target_correlation_screen",
            "price_death_correlation_by_year",
            "top_areas_by_deaths",
            "region_rollup",
            "country_year_deaths",
        ],
    ),
    (
        records,
        [
            "current_death_records",
            "current_indicator_readings",
            "attributable_share_by_area",
            "attributable_exceeds_observed",
            "sex_widened_deaths",
            "sex_total_check",
            "deaths_moving_average",
            "diagnosis_type_trend",
            "unparsed_values_by_area",
            "revision_history",
            "value_parse_audit",
            "proportion_consistency",
            "recover_missing_figures",
        ],
    ),
    (
        quality,
        [
            "diagnosis_type_counts",
            "diagnosis_type_share",
            "duplicate_record_report",
            "first_incomplete_records",
            "missing_sex_count",
            "null_counts",
            "orphan_records",
            "area_name_mismatch",
            "late_records",
            "sex_spelling_audit",
            "indicator_gap_years",
            "validate_delivery_batches",
            "approx_distinct_keys_by_region",
        ],
    ),
    (profiling, ["indicator_column_profile", "profile_inputs", "exact_death_quartiles"]),
    (series, ["segment_series", "indicator_series", "feature_response_series", "death_series_breaks"]),
    (linkage, ["panel_as_known", "match_unknown_areas"]),
    (robustness, ["rolling_origin_errors", "robust_linear_fit", "coefficient_intervals"]),
    (csv, ["csv_scan", "schema_inference"]),
    (ingest, ["ingest_death_records", "ingest_indicator_uploads", "repair_quarantined_records", "upload_schema_inference"]),
    (
        comparisons,
        ["estimate_missing_deaths", "indicator_revision_log", "indicator_upload_vs_readings", "quarantine_summary"],
    ),
    (
        models,
        [
            "assemble_features",
            "train_test_split",
            "split_summary",
            "linear_fit",
            "linear_summary",
            "linear_predictions",
            "actual_vs_predicted",
            "prediction_summary",
            "prediction_feature_series",
            "linear_fit_by_region",
            "model_metrics_by_region",
            "linear_holdout",
            "linear_holdout_predictions",
            "tree_fit",
            "tree_importance",
            "tree_holdout",
            "gbt_fit",
            "gbt_holdout",
            "gbt_importance",
            "gbt_contributions",
            "later_years_backtest",
            "feature_collinearity",
            "permutation_importance",
            "model_comparison",
        ],
    ),
    (
        streams,
        [
            "stream_current_death_records",
            "stream_region_year_totals",
            "stream_late_record_alerts",
            "stream_batch_counts",
            "stream_indicator_upload_ingest",
            "stream_sex_widened_deaths",
        ],
    ),
    (overdue, ["stream_overdue_batches"]),
)
