import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ashpanel.llm.mixing import BLOCK_WORDS, WEIGHTS, mix_sources, mixed_documents


def fair_targets(sizes, weights, repeats=3):
    """Share by weight, cap, and share the excess again until nothing is above its cap."""
    total, capped = sum(sizes), {}
    while True:
        rest = total - sum(capped.values())
        free = [i for i in range(len(sizes)) if i not in capped]
        share = {i: rest * weights[i] / sum(weights[j] for j in free) for i in free}
        over = [i for i in free if share[i] > repeats * sizes[i]]
        if not over:
            return [capped.get(i, share.get(i)) for i in range(len(sizes))]
        capped.update({i: repeats * sizes[i] for i in over})


# made-up documents: one large source, small ones, a null source, null and empty texts, a repeated row
def made_documents():
    rng = random.Random(5)
    rows = [(i, f"s{min(int(rng.expovariate(0.8)), 6)}", "w " * rng.randrange(1, 900)) for i in range(400)]
    rows += [(1000, None, "a b c"), (1001, None, None), (1002, "empty", ""), (1003, "s6", "one"), (1003, "s6", "one"), (None, "s5", "x y"), (1004, "Z", "w " * 40_000)]
    return rows


def test_targets_are_met(spark, scratch):
    rows = made_documents()
    frame = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, source string, text string, size long")
    mix = mix_sources(frame, scratch, WEIGHTS)
    names = sorted({r[1] for r in rows if r[1] is not None}) + [None]
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    expected = dict(zip(names, fair_targets([sizes[n] for n in names], [(5, 2, 1)[i % 3] for i in range(len(names))]), strict=True))
    found = mix.sizes.collect()
    assert len(found) == len(rows)
    assert all(abs(r.target - expected[r.source]) < 1e-6 * r.target + 1e-9 and r.source_size == sizes[r.source] for r in found)
    pieces = mix.pieces.collect()
    taken, by_row, by_slot = Counter(), Counter(), Counter()
    for p in pieces:
        taken[p.source] += p.end_word - p.first_word
        by_row[p.row_no] += p.end_word - p.first_word
        by_slot[p.slot, p.source] += p.end_word - p.first_word
    assert all(abs(taken[n] - expected[n]) <= 0.5 for n in names)
    assert all(by_row[r.row_no] <= 3 * r.size for r in found)
    assert max(by_slot.values()) <= BLOCK_WORDS
    again = mix_sources(frame.orderBy(F.rand(3)), scratch, WEIGHTS).pieces.drop("row_no")
    assert sorted(map(str, again.collect())) == sorted(map(str, mix.pieces.drop("row_no").collect()))


def test_sources_are_spread_evenly(spark, scratch):
    rows = [(i, "ab"[i % 2], "w " * 512) for i in range(400)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), scratch, "1")
    order = [p.source for p in mix.pieces.groupBy("slot", "source").count().orderBy("slot").collect()]
    assert all(40 <= order[i : i + 100].count("a") <= 60 for i in range(0, 300, 50))


def test_no_documents_and_no_words(spark, scratch):
    frame = spark.createDataFrame([(1, "a", None), (2, None, " ")], "doc_id long, source string, text string")
    mix = mix_sources(frame, scratch, WEIGHTS)
    assert mix.pieces.count() == 0 and [r.target for r in mix.sizes.collect()] == [0.0, 0.0]
    assert mix_sources(frame.limit(0), scratch, WEIGHTS).sizes.count() == 0


def test_every_document_is_counted(spark, data_root):
    path = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    found = mixed_documents(spark, path).collect()
    assert {r.doc_id: r.size for r in found} == {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in texts.items()}
    assert all(r.taken <= 3 * r.size for r in found)
