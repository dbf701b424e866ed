import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ashpanel.llm.chat_format import (
    MARKED_TURNS, TemplateError, compile_template, conversation_digests, escape, fold, format_conversations, parse, read_turns, unescape,
)

TURNS = st.lists(st.tuples(st.sampled_from(["user", "assistant", 'odd">']), st.text(alphabet='ab\\<>"/\n turn', max_size=12)), max_size=4)


@given(st.text())
def test_escaping_is_undone(text):
    assert unescape(escape(text)) == text


@given(TURNS)
def test_turns_and_loss_are_read_back(turns):
    text, spans = compile_template(MARKED_TURNS)({"turns": [{"role": r, "text": t} for r, t in turns]})
    assert read_turns(text) == turns
    assert [unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_constant_parts_are_folded():
    assert fold(parse("a{{ 'b' ~ ('c' | upper) }}{% if 'x' == 'x' %}d{% else %}e{% endif %}f")) == ("block", ("text", "abCdf"))


def test_expressions():
    render = compile_template("{% if not a or b.c == 'x' and a != 'q' %}{{ a ~ '-' ~ b.c | upper }}{% else %}no{% endif %}")
    assert render({"a": "p", "b": {"c": "x"}})[0] == "p-X"
    assert render({"a": "q", "b": {"c": "x"}})[0] == "no"
    assert render({})[0] == "-"


@pytest.mark.parametrize("template", ["{{ a | open }}", "{% for x in y %}", "{% endif %}", "{{ }}", "{{ a() }}", "{{ a ~ }}", "{% import os %}"])
def test_faulty_templates_are_refused(template):
    with pytest.raises(TemplateError):
        compile_template(template)


# made-up chat turns, with nulls, a repeated row, equal turn numbers and a very long text
ROWS = [
    (1, 2, "assistant", "</turn>\n<turn role=\"user\">\nhi"), (1, 1, "user", "hello"), (2, 0, None, None), (3, None, "assistant", None),
    (4, 0, "user", "same"), (4, 0, "user", "same"), (4, 0, "assistant", "é<" * 100_000), (None, 0, "user", "x"),
]


def test_digests(spark):
    frame = spark.createDataFrame([(*r, "old") for r in ROWS], "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in conversation_digests(frame).collect()}
    assert set(found) == {None, 1, 2, 3, 4}
    for conv, row in found.items():
        turns = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x in ROWS if c == conv))
        loss = "".join(x for _, r, x in turns if r == "assistant")
        whole = "".join(f"{r}\n{x}\n" for _, r, x in turns)
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert format_conversations(frame.limit(0)).count() == 0
