"""The physical plans have the shape the jobs are designed for."""

import contextlib
import io

from ashpanel.plans import panel, panel_analytics, quality
from ashpanel.sources import load


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_panel_filters_reach_the_scan_and_unused_columns_are_not_read(spark, small_dir):
    plan = _plan(panel.build_panel(spark, small_dir))
    assert "EqualTo(metric,Attributable number)" in plan
    assert "EqualTo(diagnosis_type,All deaths)" in plan
    assert "GreaterThanOrEqual(year,2004)" in plan
    first_scan_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "note" not in first_scan_schema and "area_name" not in first_scan_schema
    assert "expenditure_on_tobacco_as_a_percentage_of_expenditure" not in plan


def test_register_lookup_is_broadcast_on_measured_size(spark, small_dir):
    assert "BroadcastHashJoin" in _plan(quality.orphan_records(spark, small_dir))


def test_top_k_limits_each_partition_before_the_shuffle(spark, small_dir):
    plan = _plan(panel_analytics.top_areas_by_deaths(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_flagship_panel_hash_aggregates_throughout(spark, small_dir):
    plan = _plan(panel.build_panel(spark, small_dir))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_ingest_does_not_read_the_remarks(spark, small_dir):
    from ashpanel.plans.ingest import CLEAN_RECORD_COLUMNS, validate_records

    plan = _plan(validate_records(load(spark, small_dir, "death_records").select(*CLEAN_RECORD_COLUMNS)))
    assert "note" not in plan.split("ReadSchema:")[1]
