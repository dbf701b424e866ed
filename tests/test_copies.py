"""Copies are dropped by id; only rows whose id may occur twice are moved."""

import contextlib
import datetime as dt
import io
import re

from ashpanel.operators import copies
from ashpanel.plans.ingest import CLEAN_RECORD_COLUMNS, validate_records
from ashpanel.sources import load
from tests.helpers import rows_of


def test_drops_the_same_rows_as_a_distinct(spark, monkeypatch):
    rows = [(i, f"v{i % 7}") for i in range(300)] + [(i, f"v{i % 7}") for i in range(0, 300, 9)] * 2
    rows += [(None, "a"), (None, "a"), (5, "another"), (-(2**63), None), (-(2**63), None)]
    df = spark.createDataFrame(rows, "id long, v string")
    for words in (copies.WORDS, 1):  # with one word, ids share their marks
        monkeypatch.setattr(copies, "WORDS", words)
        assert rows_of(copies.drop_copies(df, "id")) == rows_of(df.distinct())
        assert copies.drop_copies(df, "id", ["id"]).count() == 302
    assert copies.drop_copies(df.limit(0), "id").count() == 0


def test_validation_moves_ids_and_leaves_single_rows_in_place(spark, small_dir):
    checked = validate_records(load(spark, small_dir, "death_records").select(*CLEAN_RECORD_COLUMNS))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        checked.explain()
    single, marked = re.split(r"\n   \+- (?=\*?\(?\d*\)? ?HashAggregate|HashAggregate)", out.getvalue(), maxsplit=1)
    assert "Exchange hashpartitioning(record_id" in single and "Exchange hashpartitioning(record_id" in marked
    assert not re.search(r"Exchange hashpartitioning\([^)]*area_code", single)


def test_ids_are_counted_in_the_configured_number_of_parts(spark, capsys):
    copies.drop_copies(spark.range(10), "id").explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_rows_that_share_a_key_stay_together(spark, monkeypatch):
    df = spark.createDataFrame([(n % 90, n) for n in range(100)] + [(None, 1), (None, 2), (200, 3)], "k long, n long")
    for words in (copies.WORDS, 1):  # with one word, keys share their marks
        monkeypatch.setattr(copies, "WORDS", words)
        alone, others = copies.split_by_repeats(df, "k")
        assert rows_of(alone.unionByName(others)) == rows_of(df)
        assert not {r.k for r in alone.collect()} & {*range(10), None}
