"""Chat formatting: a small template language compiled to Python closures.

A template says how a conversation becomes one training text and which part of it
the model is to learn.  It has

* ``{{ turn.text | escape }}``: the value of an expression, through filters;
* ``{% for turn in turns %} ... {% endfor %}``;
* ``{% if turn.role == 'user' %} ... {% else %} ... {% endif %}``, with ``==``, ``!=``,
  ``and``, ``or``, ``not``, ``~`` (joins texts) and parentheses;
* ``{% generation %} ... {% endgeneration %}``: marks what it encloses for the loss.

A template can read only the values given to it and call only the listed filters.
Parsing gives a tree; parts without variables are folded into plain text; what
remains becomes nested closures, so rendering does no parsing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKED_TURNS = (
    '{% for turn in turns %}<turn role="{{ turn.role | escape }}">\n'
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
"""The default template: each turn between markers, the assistant's texts for the loss."""

_PIECE = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_SYMBOL = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|([A-Za-z_][\w.]*)|(==|!=|[~|()]))")
_CONTROL = re.compile(r'[\\<"]')
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r'<turn role="([^"\\]*+(?:\\.[^"\\]*+)*+)">\n([^<\\]*+(?:\\.[^<\\]*+)*+)</turn>\n', re.S)


class TemplateError(ValueError):
    """The template does not follow the language."""


def escape(text: str) -> str:
    """Put a backslash before every character that could start or end a marker."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class _Expression:
    """Parser of one expression; a node is ('text', value), ('name', path) or (operator, nodes...)."""

    def __init__(self, source: str):
        self.symbols, at = [], 0
        source = source.rstrip()
        while at < len(source):
            found = _SYMBOL.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.symbols.append(found[0].strip())
            at = found.end()

    def take(self, *wanted: str) -> str | None:
        if self.symbols and (not wanted or self.symbols[0] in wanted):
            return self.symbols.pop(0)
        return None

    def parse(self) -> tuple:
        node = self.chain("or", lambda: self.chain("and", self.negation))
        if self.symbols:
            raise TemplateError(f"unexpected {self.symbols[0]!r}")
        return node

    def chain(self, operator: str, part: Callable[[], tuple]) -> tuple:
        node = part()
        while self.take(operator):
            node = (operator, node, part())
        return node

    def negation(self) -> tuple:
        if self.take("not"):
            return ("not", self.negation())
        node = self.chain("~", self.filtered)
        operator = self.take("==", "!=")
        return (operator, node, self.chain("~", self.filtered)) if operator else node

    def filtered(self) -> tuple:
        symbol = self.take()
        if symbol == "(":
            node = self.chain("or", lambda: self.chain("and", self.negation))
            if not self.take(")"):
                raise TemplateError("missing )")
        elif symbol and symbol[0] in "'\"":
            node = ("text", symbol[1:-1])
        elif symbol and re.match(r"[A-Za-z_]", symbol):
            node = ("name", tuple(symbol.split(".")))
        else:
            raise TemplateError(f"a value is missing before {symbol!r}")
        while self.take("|"):
            name = self.take()
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            node = ("filter", node, name)
        return node


def parse(template: str) -> tuple:
    """The template's tree: ('block', nodes...) of text, out, for, if and generation nodes."""
    root: list = ["block"]
    stack: list[tuple[str, list]] = [("", root)]
    at = 0
    for piece in _PIECE.finditer(template):
        stack[-1][1].append(("text", template[at : piece.start()]))
        at = piece.end()
        if piece[1] is not None:
            stack[-1][1].append(("out", _Expression(piece[1]).parse()))
            continue
        word, _, rest = piece[2].strip().partition(" ")
        body: list = ["block"]
        if word == "for" and (loop := re.fullmatch(r"\s*(\w+)\s+in\s+([\w.]+)\s*", rest)):
            stack[-1][1].append(("for", loop[1], ("name", tuple(loop[2].split("."))), body))
        elif word == "if":
            stack[-1][1].append(("if", _Expression(rest).parse(), body, ["block"]))
        elif word == "generation" and not any(kind == "generation" for kind, _ in stack):
            stack[-1][1].append(("generation", body))
        elif word == "else" and stack[-1][0] == "if":
            stack.pop()
            stack.append(("else", stack[-1][1][-1][3]))
            continue
        elif word in ("endfor", "endif", "endgeneration") and stack[-1][0] in (word[3:], {"endif": "else"}.get(word)):
            stack.pop()
            continue
        else:
            raise TemplateError(f"unexpected {piece[0]!r}")
        stack.append((word, body))
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]!r} is not closed")
    root.append(("text", template[at:]))
    return tuple(root)


def fold(node) -> tuple:
    """Replace every part that needs no variable by its value, and join neighbouring texts."""
    kind = node[0]
    if kind in ("text", "name"):
        return node
    if kind == "block":
        parts: list[tuple] = []
        for part in map(fold, node[1:]):
            inner = part[1:] if part[0] == "block" else (part,)
            for one in inner:
                if one[0] == "text" and parts and parts[-1][0] == "text":
                    parts[-1] = ("text", parts[-1][1] + one[1])
                elif one != ("text", ""):
                    parts.append(one)
        return ("block", *parts)
    folded = (kind, *(fold(x) if isinstance(x, (tuple, list)) else x for x in node[1:]))
    if kind == "out":
        return folded[1] if folded[1][0] == "text" else folded
    if kind == "if" and folded[1][0] == "text":
        return folded[2] if folded[1][1] else folded[3]
    if kind not in ("for", "if", "generation") and all(x[0] == "text" for x in folded[1:] if isinstance(x, tuple)):
        value = evaluator(folded)({})
        return ("text", value if isinstance(value, str) else "true" if value else "")
    return folded


def evaluator(node: tuple) -> Callable[[dict], object]:
    """A closure that gives an expression's value for some variables."""
    kind = node[0]
    if kind == "text":
        return lambda values, text=node[1]: text
    if kind == "name":

        def look_up(values, path=node[1]):
            for name in path:
                values = values.get(name) if isinstance(values, dict) else None
            return "" if values is None else values

        return look_up
    left = evaluator(node[1])
    if kind == "not":
        return lambda values: not left(values)
    if kind == "filter":
        return lambda values, change=FILTERS[node[2]]: change(str(left(values)))
    right = evaluator(node[2])
    return {
        "and": lambda values: left(values) and right(values),
        "or": lambda values: left(values) or right(values),
        "==": lambda values: left(values) == right(values),
        "!=": lambda values: left(values) != right(values),
        "~": lambda values: str(left(values)) + str(right(values)),
    }[kind]


class _Output:
    """The text written so far and the spans of it that are marked for the loss."""

    def __init__(self):
        self.parts, self.size, self.spans = [], 0, []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


def writer(node: tuple) -> Callable[[dict, _Output], None]:
    """A closure that writes what a node of the folded tree renders to."""
    kind = node[0]
    if kind == "text":
        return lambda values, out, text=node[1]: out.write(text)
    if kind == "out":
        return lambda values, out, value=evaluator(node[1]): out.write(str(value(values)))
    if kind == "block":
        parts = [writer(x) for x in node[1:]]

        def block(values, out):
            for part in parts:
                part(values, out)

        return block
    if kind == "if":
        test, then, other = evaluator(node[1]), writer(node[2]), writer(node[3])
        return lambda values, out: then(values, out) if test(values) else other(values, out)
    if kind == "for":
        items, body = evaluator(node[2]), writer(node[3])

        def loop(values, out, name=node[1]):
            for item in items(values) or ():
                body({**values, name: item}, out)

        return loop
    body = writer(node[1])

    def generation(values, out):
        start = out.size
        body(values, out)
        out.spans.append((start, out.size))

    return generation


def compile_template(template: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from variables to the rendered text and its loss spans (start, end)."""
    write = writer(fold(parse(template)))

    def render(values: dict) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        write(values, out)
        return "".join(out.parts), out.spans

    return render


def format_conversations(conversations: DataFrame, template: str = MARKED_TURNS) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans (start and end in code points).

    Turns are taken in the order of ``turn`` (nulls first), then role and text, so the
    row order does not matter; repeated rows are repeated turns.  A null role or text is
    empty.  Other columns are ignored, and no rows give no rows.
    """
    compile_template(template)  # a faulty template fails here, not in a task
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    grouped = conversations.groupBy("conv_id").agg(turns.alias("turns"))
    key = conversations.schema["conv_id"].dataType.simpleString()

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                done = [
                    render({"turns": [{k: v if v is not None else "" for k, v in t.items()} for t in turns]})
                    for turns in part.column("turns").to_pylist()
                ]
                spans = [[{"start": a, "end": b} for a, b in s] for _, s in done]
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array([t for t, _ in done], pa.string()), pa.array(spans, _SPANS)],
                    names=["conv_id", "formatted", "loss_spans"],
                )

    return grouped.mapInArrow(rendered, f"conv_id {key}, formatted string, loss_spans array<struct<start:long,end:long>>")


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a text made by MARKED_TURNS; an error where it is not one."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read each back from its formatted text, and digest what was read.

    The digests let a consumer confirm that no turn was lost or altered and that the
    loss covers exactly the assistant's texts.
    """
    made = format_conversations(conversations)
    key = conversations.schema["conv_id"].dataType.simpleString()

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in row["loss_spans"])
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append({
                    "conv_id": row["conv_id"], "n_turns": len(turns), "turns_sha256": _sha256(whole),
                    "loss_chars": len(loss), "loss_sha256": _sha256(loss), "formatted_chars": len(text),
                })
            if rows:
                columns = {k: [r[k] for r in rows] for k in rows[0]} | {"conv_id": batch.column("conv_id")}
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return made.mapInArrow(digested, schema)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()
