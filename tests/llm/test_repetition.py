import re

import pytest

from ashpanel.llm.repetition import document_quality, repetition_coverage

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = SPACE.findall(text or "")
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if SPACE.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(x in lines[:i] for i, x in enumerate(lines)),
        len(inside),
    )


# made-up texts
TEXTS = [
    None,
    "",
    " \n\t\x0b ",
    "one",
    "a b c d e f g h a b c d e f g h",
    "é ü ß #|# line\nline\nline\n\n\nline \n",
    "x " * 500,
    "\n".join(f"row {i} of many | rows" for i in range(60)),
    "the same eight words stand here and here\n" + " ".join(f"w{i}" for i in range(300)) + "\nthe same eight words stand here and here",
    "long" * 50_000,
]


def test_counts_equal_plain_reading(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "again")]
    found = repetition_coverage(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row)[1:6] == plain_counts(TEXTS[row.doc_id]), row.doc_id
    verdict = {r.doc_id: r.repetitive for r in found}
    assert verdict[6] and not verdict[0] and verdict[7] and not verdict[8]


def test_empty_table(spark):
    assert repetition_coverage(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("size", ["sf0.001"])
def test_document_quality_keeps_most_documents(spark, data_root, size):
    rows = document_quality(spark, f"{data_root}/{size}").collect()
    assert all(not r.kept for r in rows if r.base_failed)
    assert sum(r.kept for r in rows) > 0.8 * len(rows)
