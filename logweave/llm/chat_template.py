"""Chat formatting with compiled templates, and reading the result back.

A template is text with ``{{ expression }}``, ``{% for x in xs %}``,
``{% if %}``, ``{% elif %}``, ``{% else %}``, ``{% set x = ... %}`` and
``{% generation %}`` blocks, each closed by its ``end`` tag. It is parsed into a
syntax tree, whose constant parts are folded, and turned into Python closures.
Expressions know strings, whole numbers, names, ``a.b`` and ``a['b']`` (keys of
mappings only), ``+``, ``==``, ``!=``, ``not``, ``and``, ``or`` and the listed
filters: a template reaches no attribute, function or file.

What is written inside ``generation`` is reported as character spans: the
loss mask for training.

Defined results: conversations may have any number of turns; null roles and
texts are empty, repeated turns are all kept, and ties are ordered by role and
text. A conversation is one row, so it must fit in a task's memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turn markers around escaped roles and texts; what the assistant says is learned.
TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | escape }}<|im_sep|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.S)


def escape(text: str) -> str:
    r"""Break up every ``<|`` with a backslash, and add one where there are some already."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"<\1|", text)


FILTERS: dict[str, Callable[[Any], Any]] = {
    "escape": lambda x: escape(str(x)), "trim": lambda x: str(x).strip(), "upper": lambda x: str(x).upper(),
    "lower": lambda x: str(x).lower(), "length": len,
}


class TemplateError(ValueError):
    """The template is not written in the language."""


class _Output:
    """Written text, and the spans of it that are generated."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


_TOKEN = re.compile(r"""\s*(?:(?P<string>'[^']*'|"[^"]*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[.+|()\[\]]))""")


class _Expression:
    """Parses one expression into a tree of tuples, with an operator first."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        source = source.strip()
        while at < len(source):
            if not (m := _TOKEN.match(source, at)):
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()
        self.tokens.append(("end", ""))

    def parse(self) -> tuple:
        tree = self._either()
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return tree

    def _take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0)[1] if self.tokens[0][0] != "string" and self.tokens[0][1] in wanted else None

    def _need(self, kind: str) -> str:
        found, value = self.tokens.pop(0)
        if kind not in (found, value):
            raise TemplateError(f"expected {kind} in {self.source!r}")
        return value

    def _chain(self, signs: tuple[str, ...], below: Callable[[], tuple]) -> tuple:
        tree = below()
        while sign := self._take(*signs):
            tree = (sign, tree, below())
        return tree

    def _either(self) -> tuple:
        return self._chain(("or",), lambda: self._chain(("and",), self._negation))

    def _negation(self) -> tuple:
        return ("not", self._negation()) if self._take("not") else self._chain(("==", "!="), lambda: self._chain(("+",), self._filtered))

    def _filtered(self) -> tuple:
        tree = self._item()
        while self._take("|"):
            if (name := self._need("name")) not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            tree = ("filter", tree, name)
        return tree

    def _item(self) -> tuple:
        kind, value = self.tokens.pop(0)
        if kind == "string":
            tree = ("constant", value[1:-1])
        elif kind == "number":
            tree = ("constant", int(value))
        elif kind == "name":
            tree = ("name", value)
        elif value == "(":
            tree = self._either()
            self._need(")")
        else:
            raise TemplateError(f"unexpected {value!r} in {self.source!r}")
        while sign := self._take(".", "["):
            key = ("constant", self._need("name")) if sign == "." else self._either()
            if sign == "[":
                self._need("]")
            tree = ("item", tree, key)
        return tree


def _item_of(value: Any, key: Any) -> Any:
    if isinstance(value, dict):
        return value.get(key, "")
    if isinstance(value, (list, tuple)) and isinstance(key, int):
        return value[key]
    raise TemplateError(f"no item {key!r}")


_OPERATIONS: dict[str, Callable[..., Any]] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "item": _item_of, "not": lambda a: not a,
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else str(a) + str(b),
    "and": lambda a, b: a and b, "or": lambda a, b: a or b,
}


def _fold(tree: tuple) -> tuple:
    """The expression with all parts computed that depend on no name."""
    if tree[0] in ("constant", "name"):
        return tree
    if tree[0] == "filter":
        inner = _fold(tree[1])
        return ("constant", FILTERS[tree[2]](inner[1])) if inner[0] == "constant" else ("filter", inner, tree[2])
    parts = [_fold(part) for part in tree[1:]]
    if all(part[0] == "constant" for part in parts):
        return ("constant", _OPERATIONS[tree[0]](*(part[1] for part in parts)))
    return (tree[0], *parts)


def _evaluator(tree: tuple) -> Callable[[dict], Any]:
    kind = tree[0]
    if kind == "constant":
        return lambda names: tree[1]
    if kind == "name":
        return lambda names: names.get(tree[1], "")
    inner = _evaluator(tree[1])
    if kind == "filter":
        change = FILTERS[tree[2]]
        return lambda names: change(inner(names))
    operation = _OPERATIONS[kind]
    if kind == "not":
        return lambda names: operation(inner(names))
    other = _evaluator(tree[2])
    return lambda names: operation(inner(names), other(names))


def _parse(source: str) -> list[tuple]:
    """The template as a tree: constant text, expressions and blocks."""
    pieces = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S)
    root: list[tuple] = []
    open_blocks: list[tuple[str, list]] = [("", root)]
    for piece in pieces:
        into = open_blocks[-1][1]
        if piece.startswith("{{"):
            into.append(("write", _fold(_Expression(piece[2:-2]).parse())))
        elif piece.startswith("{%"):
            word, _, rest = piece[2:-2].strip().partition(" ")
            if word == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip(), re.S)):
                body: list = []
                into.append(("for", m[1], _fold(_Expression(m[2]).parse()), body))
                open_blocks.append((word, body))
            elif word == "if":
                choices = [(_fold(_Expression(rest).parse()), [])]
                into.append(("if", choices))
                open_blocks.append((word, choices[0][1]))
            elif word in ("elif", "else") and open_blocks[-1][0] == "if":
                open_blocks.pop()
                choices = open_blocks[-1][1][-1][1]
                choices.append((_fold(_Expression(rest).parse()) if word == "elif" else ("constant", True), []))
                open_blocks.append(("if", choices[-1][1]))
            elif word == "set" and (m := re.fullmatch(r"(\w+)\s*=(?!=)(.+)", rest.strip(), re.S)):
                into.append(("set", m[1], _fold(_Expression(m[2]).parse())))
            elif word == "generation":
                into.append(("generation", []))
                open_blocks.append((word, into[-1][1]))
            elif word.startswith("end") and len(open_blocks) > 1 and word[3:] == open_blocks[-1][0]:
                open_blocks.pop()
            else:
                raise TemplateError(f"unexpected {piece!r}")
        elif piece:
            into.append(("write", ("constant", piece)))
    if len(open_blocks) > 1:
        raise TemplateError(f"{open_blocks[-1][0]!r} is not closed")
    return root


def _renderer(nodes: list[tuple]) -> Callable[[dict, _Output], None]:
    steps: list[Callable[[dict, _Output], None]] = []
    text = ""
    for node in [*nodes, ("end",)]:
        # Neighbouring constants become one.
        if node[0] == "write" and node[1][0] == "constant":
            text += str(node[1][1])
            continue
        if text:
            steps.append(lambda names, out, text=text: out.write(text))
            text = ""
        if node[0] == "write":
            steps.append(lambda names, out, value=_evaluator(node[1]): out.write(str(value(names))))
        elif node[0] == "set":
            steps.append(lambda names, out, name=node[1], value=_evaluator(node[2]): names.__setitem__(name, value(names)))
        elif node[0] == "if":
            steps.append(_choice([(_evaluator(test), _renderer(body)) for test, body in node[1]]))
        elif node[0] == "for":
            steps.append(_loop(node[1], _evaluator(node[2]), _renderer(node[3])))
        elif node[0] == "generation":
            steps.append(_generation(_renderer(node[1])))

    def render(names: dict, out: _Output) -> None:
        for step in steps:
            step(names, out)

    return render


def _choice(choices: list) -> Callable[[dict, _Output], None]:
    def choose(names: dict, out: _Output) -> None:
        for test, body in choices:
            if test(names):
                return body(names, out)

    return choose


def _loop(name: str, values: Callable, body: Callable) -> Callable[[dict, _Output], None]:
    def loop(names: dict, out: _Output) -> None:
        items = list(values(names))
        for i, item in enumerate(items):
            inner = {**names, name: item, "loop": {"index": i + 1, "first": i == 0, "last": i == len(items) - 1}}
            body(inner, out)

    return loop


def _generation(body: Callable) -> Callable[[dict, _Output], None]:
    def generate(names: dict, out: _Output) -> None:
        start = out.length
        body(names, out)
        out.spans.append((start, out.length))

    return generate


@lru_cache(maxsize=16)
def compile_template(source: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's names that gives the text and its generated spans."""
    render = _renderer(_parse(source))

    def fill(**names: Any) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        render(names, out)
        return "".join(out.parts), out.spans

    return fill


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Per ``conv_id``: the ``formatted`` text, and the ``learned`` spans of it (``start``, ``end`` excluded)."""
    compile_template(template)

    @F.arrow_udf("formatted string, learned array<struct<start:int,end:int>>")
    def render(conversations: pa.Array) -> pa.Array:
        fill = compile_template(template)
        made = [fill(messages=[{k: v or "" for k, v in m.items() if k != "turn"} for m in c]) for c in conversations.to_pylist()]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        spans = [[{"start": a, "end": b} for a, b in found] for _, found in made]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in made], pa.string()), pa.array(spans, kind)], ["formatted", "learned"])

    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"))
    return grouped.select("conv_id", render("messages").alias("made")).select("conv_id", "made.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """Adds what the formatted text holds: ``turns`` (``role``, ``text``), and ``answers``, the texts under the loss mask."""

    @F.arrow_udf("turns array<struct<role:string,text:string>>, answers array<string>")
    def read(texts: pa.Array, learned: pa.Array) -> pa.Array:
        turns, answers = [], []
        for text, spans in zip(texts.to_pylist(), learned.to_pylist()):
            turns.append([{"role": unescape(m[1]), "text": unescape(m[2])} for m in _TURN.finditer(text)])
            answers.append([unescape(text[s["start"] : s["end"]]) for s in spans])
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(turns, kind), pa.array(answers, pa.list_(pa.string()))], ["turns", "answers"])

    return formatted.withColumn("read", read("formatted", "learned")).select(*formatted.columns, "read.*")


def conversation_digests(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Per conversation, read back from its formatted text: turns and their digest, learned text and its digest, and length."""
    read = read_back(format_conversations(turns, template))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("answers", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
