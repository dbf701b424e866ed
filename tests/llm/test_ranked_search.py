import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from ashpanel.llm import ranked_search
from ashpanel.llm.ranked_search import Best, GridTreap, benchmark_matches, rank_documents, search_grid

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERMS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranking(documents, queries, top=20):
    """The same ranks, by scoring every document for every query."""
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in documents]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = defaultdict(list)
    for i, (_, count) in enumerate(counts):
        for term in count:
            holding[term].append(i)
    out = []
    for item_id, text in set(queries):
        score = Counter()
        for term in terms_of(text):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * len(holding[term]) + 1)))
            for i in holding[term]:
                times, longer = counts[i][1][term], 75 + 25 * sum(counts[i][1].values()) * n_docs // n_terms
                score[i] += weight * (1_000_000_000 * times // (1000 * times + 12 * longer))
        found = sorted((-s, counts[i][0]) for i, s in score.items() if s > 0 and counts[i][0] is not None)
        out += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(found[:top], 1)]
    return sorted(out)


def ranking(frame):
    return sorted(map(tuple, frame.select("item_id", "rank", "doc_id", "score").collect()))


def test_treap_finds_the_best_columns():
    draw = np.random.default_rng(4)
    for columns in (1, 5, 300):
        dense = draw.integers(0, 50, (70, columns)) * (draw.random((70, columns)) < 0.2)
        row, column = np.nonzero(dense)
        if not len(row):
            continue
        grid = GridTreap(row, column, dense[row, column], 9)
        for _ in range(20):
            rows = draw.choice(70, draw.integers(1, 12), replace=False)
            weights, best = draw.integers(0, 9, len(rows)), Best(7)
            search_grid(grid, np.arange(columns) * 3, rows, weights, best)
            score = weights @ dense[rows]
            expected = sorted((-s, 3 * i) for i, s in enumerate(score.tolist()) if s > 0)[:7]
            assert list(zip((-best.score).tolist(), best.document.tolist())) == expected


# made-up rows with equal documents, null and empty texts, null and repeated ids, and one very long text
def test_ranks_equal_those_of_a_full_comparison(spark, scratch, monkeypatch):
    monkeypatch.setattr(ranked_search, "RANGE_DOCUMENTS", 64)
    draw = random.Random(6)
    words = ["the", "The", "house", "élan", "Élan", "x1", "snake_case", "a", "zebra", "中文", "ÉCOLE", "b\x7fc"]
    text = lambda most: " ".join(draw.choices(words, weights=range(len(words), 0, -1), k=draw.randrange(most)))
    documents = [(i, text(40)) for i in range(500)] + [(i, "the house of élan") for i in range(1000, 1200)]
    documents += [(2000, None), (2001, ""), (2002, "house " * 50_000), (None, "zebra zebra"), (3, "the zebra"), (3, "the zebra")]
    queries = [(i, text(9)) for i in range(30)] + [(40, None), (41, "unseen"), (42, "house house the"), (42, "house house the"), (43, "")]
    docs = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "'x' AS terms", "1 AS score").repartition(5)
    items = spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "2 AS doc_id")
    expected = plain_ranking(documents, [q for q in queries if q[1] is not None])
    assert ranking(rank_documents(docs, items, scratch)) == expected
    monkeypatch.setattr(ranked_search, "PACK_CHARS", 200)
    assert ranking(rank_documents(docs, items, scratch)) == expected
    assert rank_documents(docs.limit(0), items, scratch).count() == 0
    assert rank_documents(docs, items.limit(0), scratch).count() == 0


def test_all_documents_and_benchmark_items(spark, small_dir):
    rows = [[tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))]
    assert ranking(benchmark_matches(spark, small_dir)) == plain_ranking(*rows)
