"""How much each feature adds to a prediction of tree ensembles: exact Shapley values.

The worth of a set of known features is the expected prediction when a split on any other
feature goes both ways, in the shares of the training rows that did.  A leaf's part in it
is a product with one factor per feature on its path, so each leaf's values follow from the
few features on the way to it, and a prediction's values are their sum.
"""

from __future__ import annotations

from itertools import combinations
from math import factorial, inf
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Condition(NamedTuple):
    """What a leaf's path asks of one feature, and the share of training rows that went its way."""

    above: float = -inf
    up_to: float = inf
    share: float = 1.0


class Leaf(NamedTuple):
    value: float
    conditions: dict[int, Condition]


def ensemble_leaves(model, folder: str, spark: SparkSession) -> list[Leaf]:
    """The leaves of a fitted ensemble of regression trees, which is saved in the new ``folder`` and read back."""
    model.save(folder)
    nodes = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").collect()
    trees = {(n.treeID, n.id): n for n in nodes}
    leaves = []

    def follow(tree: int, node, conditions: dict[int, Condition]) -> None:
        if node.leftChild < 0:
            leaves.append(Leaf(model.treeWeights[tree] * node.prediction, conditions))
            return
        feature, threshold = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
        before = conditions.get(feature, Condition())
        for child, goes in ((node.leftChild, {"up_to": min(before.up_to, threshold)}), (node.rightChild, {"above": max(before.above, threshold)})):
            child = trees[tree, child]
            share = before.share * child.rawCount / node.rawCount
            follow(tree, child, conditions | {feature: before._replace(share=share, **goes)})

    for tree in range(len(model.treeWeights)):
        follow(tree, trees[tree, 0], {})
    return leaves


def base_value(leaves: list[Leaf]) -> float:
    """The expected prediction when no feature is known."""
    return float(sum(leaf.value * np.prod([c.share for c in leaf.conditions.values()]) for leaf in leaves))


def contributions(leaves: list[Leaf], features: np.ndarray) -> np.ndarray:
    """The Shapley value of every feature (column) for the prediction of every row."""
    out = np.zeros(features.shape)
    for value, conditions in leaves:
        met = {f: ((features[:, f] > c.above) & (features[:, f] <= c.up_to)).astype(float) for f, c in conditions.items()}
        n = len(conditions)
        for feature in conditions:
            others = [f for f in conditions if f != feature]
            total = np.zeros(len(features))
            for size in range(n):
                weight = factorial(size) * factorial(n - size - 1) / factorial(n)
                for known in combinations(others, size):
                    part = np.full(len(features), weight)
                    for f in others:
                        part *= met[f] if f in known else conditions[f].share
                    total += part
            out[:, feature] += value * (met[feature] - conditions[feature].share) * total
    return out


def with_contributions(rows: DataFrame, features: str, leaves: list[Leaf]) -> DataFrame:
    """``rows`` with the column ``contributions``: the value of each element of the array ``features``."""

    def explained(values: pd.Series) -> pd.Series:
        return pd.Series(list(contributions(leaves, np.stack(values.to_list()))))

    return rows.withColumn("contributions", F.pandas_udf(explained, "array<double>")(features))
