"""Every query that SQL can state is compared with its statement run in DuckDB."""

import duckdb
import pytest

from ashpanel.plans import (
    panel,
    panel_analytics,
    quality,
)


def test_panel_schema(spark, small_dir):
    df = panel.build_panel(spark, small_dir)
    assert df.columns == panel.PANEL_COLUMNS
    types = dict(df.dtypes)
    assert types["Total_Number_of_Deaths"] == "bigint"
    assert types["Number_of_Male_Deaths"] == "int"


def test_approx_distinct_keys_within_five_percent(spark, data_root):
    data = f"{data_root}/sf0.01"
    exact = dict(
        (r[0], (r[1], r[2]))
        for r in duckdb.connect()
        .execute(
            f"SELECT region_code, count(DISTINCT (area_code, year, icd10_code, diagnosis_type, metric, coalesce(sex, '<null>'))),"
            f" count(*) FROM '{data}/death_records.parquet' GROUP BY 1"
        )
        .fetchall()
    )
    got = {r.Region_Code: (r.distinct_keys, r.rows) for r in quality.approx_distinct_keys_by_region(spark, data).collect()}
    assert set(got) == set(exact)
    for region, (keys, rows) in got.items():
        assert rows == exact[region][1]
        assert abs(keys - exact[region][0]) <= 0.05 * exact[region][0]


def test_approx_quartiles_are_actual_totals_near_their_ranks(spark, small_dir):
    totals = {}
    for r in panel.build_panel(spark, small_dir).select("Year", "Total_Number_of_Deaths").collect():
        if r[1] is not None:
            totals.setdefault(r[0], []).append(r[1])
    for r in panel_analytics.approx_death_quartiles(spark, small_dir).collect():
        values = sorted(totals[r.Year])
        n = len(values)
        assert r.n == n and r.q1 <= r.median <= r.q3
        for q, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
