"""Exact quantiles and trend breaks against plain versions."""

import math
import os
import random
from fractions import Fraction
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ashpanel.operators.breaks import trend_breaks
from ashpanel.operators.quantiles import exact_quantiles
from ashpanel.plans.profiling import exact_death_quartiles
from ashpanel.plans.profiling_sql import EXACT_DEATH_QUARTILES_SQL
from ashpanel.plans.series import death_series_breaks
from tests.helpers import duck_rows, rows_of


# made-up values of very different size, with ties, a single value and nulls
def test_quantiles_are_values_that_occur(spark):
    draw = random.Random(8)
    groups = {
        "a": [draw.choice([1.0, 2.0, draw.random() * 10 ** draw.randrange(-5, 300)]) for _ in range(999)],
        "b": [7.0], "c": [-1.7e308, 1.7e308, 0.1, 0.1 + 1e-16, 0.1], None: [3.0, 4.0],
    }
    rows = [(g, v) for g, values in groups.items() for v in values] + [("a", None), ("d", None)]
    fractions = [0.0, 0.1, 0.5, 0.75, 1.0]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", fractions)
    expected = {g: (len(v), [sorted(v)[max(math.ceil(f * len(v)), 1) - 1] for f in fractions]) for g, v in groups.items()}
    assert {r.g: (r.n, r.quantiles) for r in found.collect()} == expected


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_exact_death_quartiles(spark, data_root, tables):
    data = os.path.join(data_root, tables)
    assert rows_of(exact_death_quartiles(spark, data)) == duck_rows(data, EXACT_DEATH_QUARTILES_SQL)


@cache
def line(points):
    n = len(points)
    mx, my = (Fraction(sum(p[i] for p in points), n) for i in (0, 1))
    slope = sum((x - mx) * (y - my) for x, y in points) / sum((x - mx) ** 2 for x, _ in points)
    return sum((y - my - slope * (x - mx)) ** 2 for x, y in points), slope


def plain_breaks(points, shortest):
    """The best of all cuts, one by one."""
    n, best = len(points), None
    for k in range(1, n // shortest + 1):
        for cut in combinations(range(shortest, n), k - 1):
            runs = [tuple(points[a:b]) for a, b in zip((0, *cut), (*cut, n))]
            if all(len(r) >= shortest for r in runs):
                error = sum(line(r)[0] for r in runs)
                score = n * math.log1p(error / n) + 3 * k * math.log(n), k, cut
                best = min(best or score, score)
    if best is None:
        return []
    runs = [tuple(points[a:b]) for a, b in zip((0, *best[2]), (*best[2], n))]
    return [(b[0][0], float(line(a)[1]), float(line(b)[1])) for a, b in zip(runs, runs[1:])]


def test_breaks_are_those_of_the_best_cut():
    draw, broken = random.Random(1), 0
    for trial in range(100):
        n, shortest = draw.randrange(0, 17), draw.choice([3, 5])
        years, slope, level = sorted(draw.sample(range(1995, 2025), n)), 0, 500
        series = []
        for year in years:
            slope = draw.randrange(-40, 40) if draw.random() < 0.2 else slope
            level += slope
            series.append((year, level + draw.choice([0, 0, trial % 3])))
        found = trend_breaks(*(zip(*series) if series else ((), ())), shortest)
        expected = plain_breaks(series, shortest)
        assert [f[0] for f in found] == [e[0] for e in expected]
        assert [s for f in found for s in f[1:]] == pytest.approx([s for e in expected for s in e[1:]])
        broken += bool(found)
    assert broken > 30


def test_series_breaks_of_areas(spark, small_dir):
    found = death_series_breaks(spark, small_dir)
    assert found.columns == ["Area_Code", "break_year", "slope_before", "slope_after"]
    rows = found.collect()
    assert rows and len({(r.Area_Code, r.break_year) for r in rows}) == len(rows)
    assert found.where(F.col("break_year") < 2000).count() == 0
