"""Reusable operators against brute-force results on invented rows."""

import datetime as dt
import os
import random

import pandas as pd

from ashpanel.operators.columns import normalize_names, numeric_columns, select_by_type, select_numeric
from ashpanel.operators.ranking import global_position
from ashpanel.operators.reshape import long_form, pivot_unique, widen
from ashpanel.operators.stats import column_profile, correlation_matrix, null_counts, target_correlations
from ashpanel.operators.versions import latest_per_key, latest_pivot, upsert_latest
from ashpanel.sources.csv import read_csv, schema_report
from ashpanel.functions import strict_int


def _version_rows(n=400, seed=3):
    """Made-up figures with revisions, null sexes and exact copies, for the tests."""
    rng = random.Random(seed)
    rows = []
    for rid in range(n):
        key = (rng.choice(["A", "B", "C"]), rng.choice([1, 2]), rng.choice(["Male", "Female", None]))
        loaded = dt.datetime(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 5))
        rows.append((rid, *key, loaded, str(rng.randint(0, 99))))
        if rng.random() < 0.2:  # an exact copy, as deliveries repeat rows
            rows.append((rid, *key, loaded, rows[-1][-1]))
    return rows


def test_latest_per_key_matches_brute_force(spark):
    rows = _version_rows()
    df = spark.createDataFrame(rows, "record_id long, area string, year int, sex string, loaded_at timestamp_ntz, value string")
    got = latest_per_key(df, ["area", "year", "sex"], ["loaded_at", "record_id"], ["value"], versions_of="record_id")
    got = {(r.area, r.year, r.sex): (r.record_id, r.value, r.versions) for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["record_id", "area", "year", "sex", "loaded_at", "value"])
    pdf["sex"] = pdf["sex"].fillna("<null>")
    expected = {}
    for key, g in pdf.groupby(["area", "year", "sex"]):
        best = g.sort_values(["loaded_at", "record_id"]).iloc[-1]
        sex = None if key[2] == "<null>" else key[2]
        expected[(key[0], key[1], sex)] = (best.record_id, best.value, g.record_id.nunique())
    assert got == expected


def test_latest_pivot_equals_latest_then_pivot(spark):
    rows = _version_rows()
    df = spark.createDataFrame(rows, "record_id long, area string, year int, sex string, loaded_at timestamp_ntz, value string")
    wide = latest_pivot(df, ["area", "year"], "sex", {"Male": "m", "Female": "f", None: "p"}, ["loaded_at", "record_id"], "value")
    latest = latest_per_key(df, ["area", "year", "sex"], ["loaded_at", "record_id"], ["value"])
    expect = {}
    for r in latest.collect():
        expect.setdefault((r.area, r.year), {})[r.sex] = r.value
    for r in wide.collect():
        cell = expect[(r.area, r.year)]
        assert (r.m, r.f, r.p) == (cell.get("Male"), cell.get("Female"), cell.get(None))
        assert (r._has_m, r._has_f, r._has_p) == ("Male" in cell, "Female" in cell, None in cell)


def test_upsert_is_idempotent_and_ignores_older_rows(spark):
    schema = "k string, loaded_at long, record_id long, value string, versions int"
    current = spark.createDataFrame([("a", 5, 1, "x", 2), ("b", 3, 2, "y", 1)], schema)
    updates = spark.createDataFrame([("a", 4, 9, "old", 1), ("c", 1, 3, "z", 1)], schema)
    once = upsert_latest(current, updates, ["k"], ["loaded_at", "record_id"], "versions")
    twice = upsert_latest(once, updates, ["k"], ["loaded_at", "record_id"], "versions")
    expected = [("a", 5, 1, "x", 2), ("b", 3, 2, "y", 1), ("c", 1, 3, "z", 1)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_widen_has_inner_join_semantics(spark):
    rows = [(1, "A", "10"), (1, "B", "5"), (1, None, "15"), (2, "A", "7"), (3, "A", "n/a"), (3, "B", "4"),
            (4, "A", "1"), (4, "A", "2"), (4, "B", "3")]
    df = spark.createDataFrame(rows, "key int, category string, value string").withColumn("value", strict_int("value"))
    out = widen(df, ["key"], "category", "value", {"A": "a", "B": "b"})
    assert sorted(tuple(r) for r in out.collect()) == [(1, 10, 5), (3, None, 4), (4, 1, 3), (4, 2, 3)]


def test_pivot_unique_requires_presence_not_value(spark):
    rows = [(1, "A", None), (1, "B", 5), (2, "A", 7)]
    df = spark.createDataFrame(rows, "key int, category string, value int")
    out = pivot_unique(df, ["key"], "category", "value", {"A": "a", "B": "b"})
    assert [tuple(r) for r in out.collect()] == [(1, None, 5)]


def test_long_form_keeps_nulls(spark):
    df = spark.createDataFrame([(1, 2, None)], "id int, x int, y int")
    out = long_form(df, ["id"], ["x", "y"], "name", "value", names={"x": "X"})
    assert sorted((tuple(r) for r in out.collect()), key=str) == [(1, "X", 2), (1, "y", None)]


def test_correlations_skip_null_pairs_and_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, None, 5.0), (3.0, 3.0, 5.0), (4.0, 4.0, 5.0)], "a double, b double, c double")
    cells = {(r.column_a, r.column_b): (r.pairs, r.correlation) for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert cells[("a", "b")][0] == 3 and abs(cells[("a", "b")][1] - 1.0) < 1e-12
    assert cells[("a", "c")] == (4, None)
    screen = {r.column_name: r.correlation for r in target_correlations(df, "a").collect()}
    assert abs(screen["a"] - 1.0) < 1e-12 and screen["c"] is None


def test_column_profile_and_null_counts(spark):
    df = spark.createDataFrame([(1, None), (3, "x"), (None, "y")], "n int, s string")
    prof = {r.column_name: r for r in column_profile(df, ["n"], cast="bigint").collect()}
    assert prof["n"]["count"] == 2 and prof["n"]["mean"] == 2.0 and prof["n"]["min"] == 1 and prof["n"]["max"] == 3
    single = column_profile(spark.createDataFrame([(1,)], "n int"), ["n"]).first()
    assert single["stddev"] is None
    assert sorted(tuple(r) for r in null_counts(df, "t").collect()) == [("t", "n", 1), ("t", "s", 1)]


def test_type_selection_reads_the_schema(spark):
    df = spark.createDataFrame([(1, 2, 3.0, None)], "i int, l long, d double, s string")
    assert select_by_type(df, ["int"]).columns == ["i"]
    assert select_numeric(df).columns == ["i", "l", "d"]
    assert numeric_columns(df) == ["i", "l", "d"]


def test_normalize_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, c int")
    assert normalize_names(df).columns == ["a_b", "c"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, a_b int")
    try:
        normalize_names(clash)
    except ValueError:
        return
    raise AssertionError("expected a collision error")


def test_global_position_matches_a_full_sort(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 20) * 1.0, f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "label double, key string")
    from pyspark.sql import functions as F

    for parts in (1, 7):
        got = global_position(df.repartition(parts), [F.col("label"), F.col("key")], partitions=parts + 2)
        got = sorted((r.position, r.label, r.key) for r in got.collect())
        expected = [(i + 1, *row) for i, row in enumerate(sorted(rows))]
        assert got == expected


def test_read_csv_with_crlf_spaces_and_bad_number(spark, scratch):
    path = os.path.join(scratch, "metrics.csv")
    # a made-up file: CRLF ends, a spaced header, an empty last field, one bad number
    with open(path, "w", newline="") as fh:
        fh.write("Year,Price Index,Share\r\n2015,100,3\r\n2014,bad,\r\n")
    df = read_csv(spark, path)
    report = {r.column_name: r.data_type for r in schema_report(df).collect()}
    assert report == {"Year": "int", "Price Index": "string", "Share": "int"}
    assert df.filter("Year = 2014").first()["Share"] is None


def test_version_choice_with_a_hot_key_spread_over_partitions(spark):
    # made-up rows: one key holds a third of all rows, in copies and revisions
    rows = []
    for rid in range(3000):
        hot = rid % 3 == 0
        key = ("HOT", 1) if hot else (f"k{rid % 97}", rid % 5)
        loaded = dt.datetime(2020, 1, 1) + dt.timedelta(seconds=rid % 50)
        rows.append((rid, *key, loaded, str(rid)))
        if hot and rid % 2 == 0:
            rows.append((rid, *key, loaded, str(rid)))
    df = spark.createDataFrame(rows, "record_id long, area string, year int, loaded_at timestamp_ntz, value string").repartition(7)
    got = latest_per_key(df, ["area", "year"], ["loaded_at", "record_id"], ["value"], versions_of="record_id")
    hot = got.filter("area = 'HOT'").first()
    hot_rows = [r for r in rows if r[1] == "HOT"]
    best = max(hot_rows, key=lambda r: (r[3], r[0]))
    assert (hot.record_id, hot.value) == (best[0], best[4])
    assert hot.versions == len({r[0] for r in hot_rows})
    pivot = latest_pivot(df, ["year"], "area", {"HOT": "hot"}, ["loaded_at", "record_id"], "value").first()
    assert pivot.hot == best[4]


def test_packed_order_sorts_like_the_pair(spark):
    from ashpanel.operators.versions import packed_order

    rng = random.Random(13)
    rows = []
    for _ in range(300):
        ts = dt.datetime(1900, 1, 1) + dt.timedelta(seconds=rng.randint(0, 300 * 365 * 86400), microseconds=rng.randint(0, 999999))
        rows.append((ts, rng.choice([-(2**63), -5, 0, 1, 7, 2**62, 2**63 - 1, rng.randint(-(10**12), 10**12)])))
    df = spark.createDataFrame(rows, "ts timestamp_ntz, id long").withColumn("k", packed_order("ts", "id"))
    got = [(r.ts, r.id) for r in df.orderBy("k").collect()]
    assert got == sorted(rows)
