"""Shapley values of boosted trees against the definition, over all sets of features."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest

from ashpanel.operators.regression import fit_gbt, with_vector
from ashpanel.operators.shapley import contributions, ensemble_leaves
from ashpanel.plans.models import gbt_contributions


def worth(node, trees, tree, x, known):
    """The expected prediction of one tree when only some features are known, down from a node."""
    if node.leftChild < 0:
        return node.prediction
    sides = [trees[tree, node.leftChild], trees[tree, node.rightChild]]
    if node.split.featureIndex in known:
        side = sides[int(x[node.split.featureIndex] > node.split.leftCategoriesOrThreshold[0])]
        return worth(side, trees, tree, x, known)
    return sum(s.rawCount / node.rawCount * worth(s, trees, tree, x, known) for s in sides)


# made-up rows with two features that work together and one that does nothing
def test_values_follow_the_definition(spark, scratch):
    draw = np.random.default_rng(3)
    x = draw.integers(0, 12, (200, 4)).astype(float)
    y = x[:, 0] * x[:, 1] + 5 * (x[:, 2] > 6)
    rows = with_vector(spark.createDataFrame([(r.tolist(), float(t)) for r, t in zip(x, y)], "features array<double>, label double"))
    model = fit_gbt(rows, rounds=4)
    found = contributions(ensemble_leaves(model, f"{scratch}/model", spark), x[:12])
    trees = {(n.treeID, n.id): n for n in spark.read.parquet(f"{scratch}/model/data").select("treeID", "nodeData.*").collect()}
    for row, values in zip(x[:12], found):
        total = lambda known: sum(w * worth(trees[t, 0], trees, t, row, known) for t, w in enumerate(model.treeWeights))
        for f in range(4):
            others = [i for i in range(4) if i != f]
            expected = sum(
                factorial(k) * factorial(3 - k) / 24 * (total({*known, f}) - total(known)) for k in range(4) for known in combinations(others, k)
            )
            assert values[f] == pytest.approx(expected, abs=1e-9)


def test_contributions_add_up_to_predictions(spark, small_dir):
    rows = {}
    for r in gbt_contributions(spark, small_dir).collect():
        rows.setdefault((r.Area_Code, r.Year), []).append(r)
    for parts in rows.values():
        assert len(parts) == 8 and parts[0].base + sum(p.contribution for p in parts) == pytest.approx(parts[0].prediction)
    assert parts[0].base == pytest.approx(np.mean([p[0].prediction for p in rows.values()]))
