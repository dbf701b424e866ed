import datetime as dt
import os
import random

import pytest

from ashpanel.operators.asof import join_as_of
from ashpanel.operators.spelling import closest_names
from ashpanel.plans.linkage import match_unknown_areas, panel_as_known
from ashpanel.plans.linkage_sql import PANEL_AS_KNOWN_SQL
from ashpanel.sources import load
from tests.helpers import duck_rows, rows_of


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


# made-up versions with equal times, and events before, at and after them
def test_as_of_join_takes_the_latest_earlier_version(spark):
    day = lambda n: dt.datetime(2020, 1, n)
    versions = spark.createDataFrame([("a", day(3), 1), ("a", day(3), 2), ("a", day(5), 1), ("b", day(1), 9)], "k string, since timestamp_ntz, v int")
    events = spark.createDataFrame([("a", day(n)) for n in (2, 3, 4, 5, 9)] + [("c", day(9))], "k string, at timestamp_ntz")
    found = {(r.k, r.at.day): r.v for r in join_as_of(events, "at", versions, ["since", "v"], ["k"]).collect()}
    assert found == {("a", 2): None, ("a", 3): 2, ("a", 4): 2, ("a", 5): 1, ("a", 9): 1, ("c", 9): None}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_panel_as_known(spark, data_root, tables):
    data = os.path.join(data_root, tables)
    assert rows_of(panel_as_known(spark, data)) == duck_rows(data, PANEL_AS_KNOWN_SQL)


# made-up names with no, one and several close partners, empty and long ones
def test_closest_names_equal_those_of_all_pairs(spark):
    draw = random.Random(2)
    name = lambda: "".join(draw.choices("abcé ", k=draw.randrange(9)))
    wanted, known = {name() for _ in range(60)} | {"x" * 80, "", "zzzzzzzzz"}, {name() for _ in range(40)} | {"x" * 79 + "y", "é"}
    found = closest_names(spark.createDataFrame([(w,) for w in wanted], "name string"), spark.createDataFrame([(k,) for k in known], "known_name string"))
    expected = set()
    for w in wanted:
        distance = {k: edits(w, k) for k in known}
        least = min(distance.values())
        expected |= {(w, k, d) for k, d in distance.items() if d == least}
    assert {tuple(r) for r in found.collect()} == expected


def test_unknown_areas_get_the_closest_name(spark, data_root):
    data = os.path.join(data_root, "odd")
    areas = [(r.area_code, r.area_name, r.region_code) for r in load(spark, data, "areas").collect()]
    codes = {a[0] for a in areas}
    plain = lambda name: (name or "").strip(" \t\n\r\x0b\x0c").lower()
    expected, known = set(), {}
    for r in load(spark, data, "death_records").select("record_id", "area_code", "area_name", "region_code").distinct().collect():
        if r.area_code in codes:
            continue
        if r.area_name not in known:
            distance = [edits(plain(r.area_name), plain(a[1])) for a in areas]
            known[r.area_name] = min(distance), [a for a, d in zip(areas, distance) if d == min(distance)]
        least, close = known[r.area_name]
        best = min(close, key=lambda a: (a[2] != r.region_code or r.region_code is None, a[0]))
        expected.add((*r, best[0], best[1], least, len(close)))
    assert expected and {tuple(r) for r in match_unknown_areas(spark, data).collect()} == expected
