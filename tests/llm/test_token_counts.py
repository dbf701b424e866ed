import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ashpanel.llm import token_counts
from ashpanel.llm.token_counts import PieceCounts, TokenTree, count_tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PARTS = st.lists(st.sampled_from(["a", "house", " ", "  ", "\n", "'", "'re", "re", "12", "!", "é", "\t", " b"]), max_size=30).map("".join)


@pytest.fixture(scope="module")
def pieces():
    return PieceCounts(RANKS)


@settings(max_examples=400, deadline=None)
@given(PARTS, st.lists(st.tuples(st.integers(0, 60), st.integers(0, 12), PARTS), max_size=4), st.integers(1, 3))
def test_counts_after_edits_equal_a_fresh_count(pieces, text, edits, leaf):
    token_counts.LEAF, kept = leaf, token_counts.LEAF
    try:
        tree = TokenTree(text, pieces.__getitem__)
        for at, removed, inserted in edits:
            tree.edit(at, removed, inserted)
            at = min(at, len(text))
            text = text[:at] + inserted + text[at + removed :]
            assert tree.text == text
            assert tree.tokens == len(pieces._encode(text))
    finally:
        token_counts.LEAF = kept


def test_an_edit_encodes_little_of_a_long_text(pieces):
    text = "some words that go on and on, " * 5000
    tree = TokenTree(text, pieces.__getitem__)
    tree.edit(70_000, 3, "new")
    assert tree.encoded < 4 * token_counts.LEAF
    assert tree.tokens == len(pieces._encode(text[:70_000] + "new" + text[70_003:]))


# made-up rows with nulls, a repeated row and a very long text
def test_odd_rows(spark, pieces):
    rows = [(1, None, None), (2, "", [(5, 2, "abc")]), (3, "one two", [(None, None, None), None, (3, 1, "")]), (3, "one two", None), (4, "ab " * 100_000, [(1, 10**9, "")])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<at:long,removed:long,inserted:string>>").withColumn("n_tokens", F.lit("x"))
    found = sorted((r.doc_id, r.n_tokens, r.n_tokens_edited) for r in count_tokens(frame, RANKS).collect())
    size = lambda text: len(pieces._encode(text))
    assert found == [
        (1, 0, 0), (2, 0, size("abc")), (3, 2, size("onetwo")), (3, 2, 2), (4, size("ab " * 100_000), size("a")),
    ]
    assert count_tokens(frame.limit(0), RANKS).count() == 0
