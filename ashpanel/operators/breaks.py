"""Where the trend of a series changes: the best cut into runs with a straight line each."""

from __future__ import annotations

import math
from collections.abc import Sequence

SHORTEST_RUN = 5
PENALTY = 3.0
"""Weight of the logarithm of the series' length, for each run."""


def _lines(x: Sequence[int], y: Sequence[int], shortest: int) -> dict[tuple[int, int], tuple[float, float]]:
    """(squared error, slope) of the least-squares line of each run [start, end).

    Sums are whole numbers of any size, so runs that fit alike get equal errors.
    """
    lines = {}
    for start in range(len(x)):
        n = sx = sy = sxx = sxy = syy = 0
        for end in range(start + 1, len(x) + 1):
            a, b = x[end - 1], y[end - 1]
            n, sx, sy, sxx, sxy, syy = n + 1, sx + a, sy + b, sxx + a * a, sxy + a * b, syy + b * b
            if n >= shortest:
                spread, both = n * sxx - sx * sx, n * sxy - sx * sy
                lines[start, end] = ((n * syy - sy * sy) * spread - both * both) / (n * spread), both / spread
    return lines


def trend_breaks(x: Sequence[int], y: Sequence[int], shortest: int = SHORTEST_RUN) -> list[tuple[int, float, float]]:
    """(first x, slope before, slope after) of every run but the first in the best cut of a series.

    ``x`` ascends without repeats.  Of all cuts into k runs of at least ``shortest`` values,
    the one with the least n ln(1 + SSE/n) + 3 k ln(n) wins, SSE being the squared error of
    all runs' lines; ties go to fewer runs, then to the earlier break.
    """
    n = len(x)
    if n < 2 * shortest:
        return []
    lines = _lines(x, y, shortest)
    # best[start]: least error of the values from start on in k runs, and where the first of them ends
    best = {start: (lines[start, n][0], n) for start in range(n - shortest + 1)}
    cuts, tables = [], [best]
    for k in range(1, n // shortest + 1):
        cuts.append((n * math.log1p(best[0][0] / n) + PENALTY * k * math.log(n), k))
        best = {
            start: min((lines[start, end][0] + best[end][0], end) for end in range(start + shortest, n) if end in best)
            for start in range(n - (k + 1) * shortest + 1)
        }
        tables.append(best)
    runs, start = [], 0
    for table in tables[min(cuts)[1] - 1 :: -1]:
        end = table[start][1]
        runs.append((start, end))
        start = end
    return [(x[b[0]], lines[a][1], lines[b][1]) for a, b in zip(runs, runs[1:])]
