import random

import pytest
from pyspark.sql import functions as F

from ashpanel.llm import shingle_join
from ashpanel.llm.components import connected_components
from ashpanel.llm.shingle_join import Likeness, near_duplicates


def plain_components(texts, words, part, whole):
    """Compare every pair of texts and follow the links."""
    sets = {}
    for key, text in texts.items():
        found = (text or "").encode().lower().split()
        sets[key] = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set())
    root = {k: k for k in texts}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(texts)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            shared = len(sets[a] & sets[b])
            if shared and whole * shared >= part * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {k: (len(sets[k]), top(k)) for k in texts}


# made-up texts: families of copies with few or many edits, of all lengths, and a passage that many share
def made_texts(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts, key = {}, 0
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 5, 9, 20, 60, 200, 600]))
        if rng.random() < 0.3:
            base = base + passage
        for _ in range(rng.choice([1, 2, 3, 8])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, len(base) // 60, len(base) // 40])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary).upper()
            texts[key] = " ".join(copy[rng.choice([0, 0, 1]) :])
            key += 1
    return texts | {1000: None, 1001: "", 1002: " \n", 1003: "éa"}


@pytest.mark.parametrize("like", [(4, 85, 100), (5, 80, 100), (1, 50, 100)])
def test_no_link_is_lost(spark, scratch, like):
    texts = made_texts(sum(like))
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("set_id", F.lit("x"))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame, scratch, Likeness(*like)).collect()}
    assert found == plain_components(texts, *like)


def test_links_across_parts_of_a_group(spark, scratch, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 300)
    texts = made_texts(3)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame, scratch, Likeness(4, 85, 100)).collect()}
    assert found == plain_components(texts, 4, 85, 100)


def test_repeated_rows_and_empty_table(spark, scratch):
    frame = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "A b c d e f")], "doc_id long, text string")
    found = [tuple(r) for r in near_duplicates(frame, scratch).orderBy("doc_id").collect()]
    assert found == [(None, 2, 1), (1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert near_duplicates(frame.limit(0), scratch).count() == 0


def test_real_documents(spark, data_root, scratch):
    frame = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    texts = {r.doc_id: r.text for r in frame.collect()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame, scratch).collect()}
    assert found == plain_components(texts, 5, 80, 100)


def test_components_of_paths_and_stars(spark, scratch):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7), (None, 3), (108, 60), (60, 50)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long"), scratch).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 50 for i in [50, 60, *range(100, 109)]}}
