"""Least squares from sums of products, which add up over any parts of the rows.

Columns are standardised by the mean and deviation of all rows first, so that sums of
products stay exact enough for indices near a hundred beside spending in millions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEPENDENT = 1e-10
"""Share of a feature's variance below which the others are taken to determine it."""


class Products:
    """Sums of products of 1, the features and the label, over rows of ``rows``.

    ``columns`` are the features and, last, the label.  ``self.rows`` has these terms,
    standardised, in further columns; the sums are taken over it or a part of it.
    """

    def __init__(self, rows: DataFrame, columns: dict[str, Column]):
        stats = rows.agg(*[f(c) for c in columns.values() for f in (F.avg, F.stddev_pop)]).first()
        self.mean = np.array([v or 0.0 for v in stats[0::2]])
        self.scale = np.array([v or 1.0 for v in stats[1::2]])
        terms = [(c - float(m)) / float(s) for c, m, s in zip(columns.values(), self.mean, self.scale, strict=True)]
        self.terms = [f"term{i}" for i in range(len(terms) + 1)]
        self.rows = rows.withColumns(dict(zip(self.terms, [F.lit(1.0), *terms], strict=True)))
        self.size = len(self.terms)
        self.upper = np.triu_indices(self.size)
        self.names = [f"p{i}_{j}" for i, j in zip(*self.upper)]

    def sums(self, where: Column | None = None) -> list[Column]:
        """One aggregate for each pair of terms, over the rows ``where`` holds."""
        pairs = [F.col(self.terms[i]) * F.col(self.terms[j]) for i, j in zip(*self.upper)]
        return [F.sum(p if where is None else F.when(where, p).otherwise(0.0)).alias(n) for p, n in zip(pairs, self.names, strict=True)]

    def matrix(self, sums: Sequence[float]) -> np.ndarray:
        out = np.zeros((self.size, self.size))
        out[self.upper] = [s or 0.0 for s in sums]
        return out + np.triu(out, 1).T

    def fit(self, matrix: np.ndarray) -> np.ndarray | None:
        """Intercept and coefficients of the standardised label; None if the rows do not determine them."""
        n, mean = matrix[0, 0], matrix[0, 1:] / max(matrix[0, 0], 1.0)
        spread = matrix[1:, 1:] / max(n, 1.0) - np.outer(mean, mean)
        deviation = np.sqrt(np.clip(np.diag(spread)[:-1], 0, None))
        if n < self.size - 1 or (deviation < 1e-6).any():
            return None
        likeness = spread[:-1, :-1] / np.outer(deviation, deviation)
        if np.linalg.eigvalsh(likeness)[0] < DEPENDENT:
            return None
        slopes = np.linalg.solve(likeness, spread[:-1, -1] / deviation) / deviation
        return np.array([mean[-1] - slopes @ mean[:-1], *slopes])

    def coefficients(self, fitted: np.ndarray) -> np.ndarray:
        """The same line in the columns' own units."""
        slopes = fitted[1:] * self.scale[-1] / self.scale[:-1]
        return np.array([self.mean[-1] + self.scale[-1] * fitted[0] - slopes @ self.mean[:-1], *slopes])


def huber_fit(products: Products, bend: float = 1.345, steps: int = 200) -> tuple[np.ndarray, float] | None:
    """Coefficients and scale of the line that minimises Huber's loss of the residuals.

    The loss is squared up to ``bend`` times the scale and grows linearly beyond; the scale is
    the median absolute residual of this same line, over 0.6745.  Each step reads the
    rows twice: for the median, and for the sums over rows on either side of the bend.
    """
    *inputs, label = map(F.col, products.terms)
    rows = products.rows.select(*products.terms).checkpoint()

    def with_residual(fitted: np.ndarray) -> DataFrame:
        return rows.withColumn("residual", label - sum((float(b) * x for b, x in zip(fitted, inputs, strict=True)), F.lit(0.0)))

    def scale_of(fitted: np.ndarray) -> float:
        return with_residual(fitted).agg(F.median(F.abs("residual"))).first()[0] / 0.6745

    fitted = products.fit(products.matrix(rows.agg(*products.sums()).first()))
    if fitted is None:
        return None
    scale, tried = scale_of(fitted), None
    for _ in range(steps):
        near = F.abs("residual") <= bend * scale
        pulls = [F.sum(F.when(near, 0.0).otherwise(F.signum("residual") * x)) for x in inputs]
        found = with_residual(fitted).agg(*products.sums(near), *pulls).first()
        matrix = products.matrix(found[: len(products.names)])
        pull = np.array([p or 0.0 for p in found[len(products.names) :]])
        before = fitted
        fitted = np.linalg.lstsq(matrix[:-1, :-1], matrix[:-1, -1] + bend * scale * pull, rcond=None)[0]
        measured = scale_of(fitted)
        if np.abs(fitted - before).max() < 1e-11 and abs(measured - scale) <= 1e-11 * scale:
            break
        # near the solution, the line's own scale is linear in the scale it was fitted with: go where they meet
        following = measured
        if tried and tried[0] != scale:
            slope = (measured - tried[1]) / (scale - tried[0])
            meeting = scale + (measured - scale) / (1 - slope) if slope < 0.95 else measured
            following = meeting if 0.5 * measured < meeting < 2 * measured else measured
        tried, scale = (scale, measured), following
    return products.coefficients(fitted), measured * products.scale[-1]
