import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ashpanel.llm.language_model import LanguageModel, document_scores, learn_from_all, score_texts
from ashpanel.llm.recurrent import RecurrentModel


def test_gradients_equal_differences():
    model = RecurrentModel(np.array([0, 1, 2, 1, 2, 2]), np.array([1, 0.3, 0.2, 0.7, 0.5, 0.3]), hidden=4)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    rng = np.random.default_rng(1)
    model.weights["token"] = rng.normal(size=(6, 4))
    read, target = rng.integers(0, 6, (2, 6, 3))
    fresh = np.zeros((6, 3), dtype=bool)
    fresh[0], fresh[3, 1] = True, True
    used, state = np.ones((6, 3)), np.zeros((3, 4))

    def loss():
        states = state
        total = 0.0
        for t in range(6):
            out, _ = model.run(read[t : t + 1], fresh[t : t + 1], states)
            states = out[0].astype(np.float64)
            total -= model.log_likelihood(out.astype(np.float64), target[t : t + 1]).sum()
        return total / 18

    found, _ = model.gradients(read, target, fresh, used, state)
    for name, weight in model.weights.items():
        place = tuple(rng.integers(0, n) for n in weight.shape)
        kept = weight[place]
        weight[place] = kept + 1e-2
        above = loss()
        weight[place] = kept - 1e-2
        assert abs((above - loss()) / 2e-2 - found[name][place]) < 1e-3
        weight[place] = kept


def test_probabilities_of_all_tokens_sum_to_one():
    model, rng = RecurrentModel(np.array([0, 1, 1, 2, 2, 2]), np.array([1, 0.9, 0.1, 0.2, 0.2, 0.6])), np.random.default_rng(3)
    model.weights["token"] = rng.normal(size=(6, 24)).astype(np.float32)
    state = rng.uniform(-1, 1, 24)
    assert abs(np.exp(model.log_likelihood(np.tile(state, (6, 1)), np.arange(6))).sum() - 1) < 1e-6


def test_a_text_scores_the_same_alone_and_in_lanes():
    model, rng = RecurrentModel(np.arange(9) // 2, np.array([0.5] * 8 + [1])), np.random.default_rng(2)
    model.weights["token"] = rng.normal(size=(9, 24)).astype(np.float32)
    texts = [np.append(rng.integers(1, 9, n), 0) for n in [0, 1, 5, 33, 200, 64, 31]]
    together = model.score(texts, lanes=2)
    assert np.allclose(together, [model.score([t])[0] for t in texts], atol=1e-3)


def plain_base(rows):
    counts = Counter()
    for _, text, train in rows:
        if train:
            counts.update([*(text or "").encode().lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    found = {}
    for key, text, _ in rows:
        tokens = [*(text or "").encode().lower().split(), None]
        score = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        found[key] = (len(tokens), sum(counts[t] > 0 for t in tokens), total, score)
    return found


def check_base(rows, found):
    expected = plain_base(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_tokens, r.n_known, r.train_tokens) == expected[r.doc_id][:3]
        assert abs(r.base_score - expected[r.doc_id][3]) < 1e-6 * r.n_tokens
        assert r.score < 0 and math.isfinite(r.score)


# made-up texts with odd rows
def test_base_scores_and_odd_rows(spark, scratch):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["a", "The", "the", "é", "house", "x1"], k=rng.randrange(40))), i % 5 != 1) for i in range(60)]
    rows += [(100, None, True), (101, "", None), (102, "unseen words\x0b only", False), (103, "the " * 30_000, False)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, train boolean").withColumn("word", F.lit(1))
    check_base(rows, score_texts(frame, scratch).collect())
    untrained = [(k, t, False) for k, t, _ in rows]
    check_base(untrained, score_texts(frame.withColumn("train", F.lit(False)), scratch).collect())
    assert score_texts(frame.limit(0), scratch).count() == 0


# made-up texts, in one group of rows that several tasks read
def test_words_of_a_group_read_in_parts_count_once(spark, scratch):
    rng = random.Random(5)
    rows = [(i, " ".join(str(rng.randrange(3000)) for _ in range(40)) + " the", i % 5 != 1) for i in range(1000)]
    small = {"parquet.block.size": "20000", "spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "0"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        frame = spark.createDataFrame(rows, "doc_id long, text string, train boolean").coalesce(1)
        check_base(rows, score_texts(frame, scratch).collect())
    finally:
        for name in small:
            spark.conf.unset(name)


# made-up texts, more and longer ones than the first fit takes
def test_learns_from_every_word(spark):
    texts = ["on in " * 700] * 450
    model = LanguageModel([(1, 10, 1)], [], 450)
    before = model.network.weights["bias"].copy()
    assert learn_from_all(spark.createDataFrame([(t,) for t in texts], "text string"), model) == 450 * 1401
    assert not np.allclose(before, model.network.weights["bias"])


def test_model_beats_word_frequencies_on_held_out_texts(spark, data_root):
    path = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    found = document_scores(spark, path).collect()
    check_base([(r.doc_id, texts[r.doc_id], not r.held_out) for r in found], found)
    held_out = [r for r in found if r.held_out]
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)
