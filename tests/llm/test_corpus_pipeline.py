import re

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def outputs(spark, data_root):
    """What each stage returns for the same folder, each on the one before."""
    path = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    found = {"documents": docs}
    for name, stage in STAGES:
        docs = found[name] = stage(spark, docs, path).cache()
    return found


def ids(frame):
    return {r.doc_id for r in frame.select("doc_id").collect()}


def test_stages_keep_columns_and_clean_documents(outputs):
    names = list(outputs)
    for before, after in zip(names, names[1:-1], strict=False):
        assert outputs[after].columns == outputs[before].columns
        assert ids(outputs[after]) <= ids(outputs[before])
        assert len(ids(outputs[after])) > 0.75 * len(ids(outputs[before]))


def test_personal_data_is_gone(outputs):
    texts = [r.text for r in outputs["personal_data"].collect()]
    assert any("<email>" in t for t in texts)
    assert not any(re.search(r"[\w.]+@[\w-]+\.\w+|AKIA[A-Z0-9]{16}", t) for t in texts)


def test_the_mix_names_its_slots(outputs):
    for row in outputs["mix"].collect():
        assert row.taken == sum(s.end_word - s.first_word for s in row.slots) > 0


# made-up rows: nulls in every column, a repeated row, an extra column with an operator's column name
def test_stages_take_odd_rows_and_no_rows(spark, data_root):
    path = f"{data_root}/sf0.001"
    rows = [(1, "the house and the dog are old", "en", "a", 29)] * 2 + [(2, None, "en", None, None), (3, "", None, "b", 0), (None, "the street of the town", None, None, 9), (4, "123 456", "en", "a", 7)]
    for frame in (spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)):
        docs = frame.withColumn("score", F.lit(1))
        for name, stage in STAGES:
            docs = stage(spark, docs, path)
            if name != "mix":
                assert docs.columns == [*frame.columns, "score"]
        assert sorted(r.doc_id or 0 for r in docs.collect()) == ([0, 1] if frame.count() else [])


# made-up rows without a doc_id: a copy of a row with one, a benchmark passage, and a text of their own
def test_documents_without_an_id_pass_all_stages(spark, data_root):
    path = f"{data_root}/sf0.001"
    words = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    item = max((r.text or "" for r in spark.read.parquet(f"{path}/benchmark.parquet").collect()), key=len)
    rows = [(7, words, "en", "a", 0), (None, words + " end", "en", "a", 0), (None, f"they asked: {item}", "en", "a", 0), (None, "a text of its own about the sea", "en", "a", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in STAGES:
        docs = stage(spark, docs, path)
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == [(0, rows[3][1]), (7, words)]


def test_run(spark, data_root):
    assert run(spark, f"{data_root}/sf0.001").count() > 0
