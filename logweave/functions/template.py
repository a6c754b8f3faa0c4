"""Message templates compiled into Spark column expressions.

Syntax:

* ``${NAME}`` -- any NAME up to the next ``}``;
* ``$NAME`` -- the longest run of letters, digits and ``_``;
* ``$(fn arg ...)`` -- a template function; arguments are templates, separated
  by spaces unless in double quotes;
* any other text is copied.

``HOST``, ``PROGRAM``, ``SOURCE`` and ``MESSAGE`` (also ``MSG``) name message
columns; ``ISODATE``/``UNIXTIME`` derive from the message time (``ts``, or the
receive time when it is NULL) and ``R_ISODATE``/``R_UNIXTIME`` from the receive
time. Every other name is the current value of that dynamic field. A NULL or
absent value renders as ''.

``$(// a b)`` divides two numbers. ``$(format-json --scope nv-pairs --key glob
--pair name=template)`` gives a JSON object of a message's pairs: those of the
scope, those whose names match a glob, and added ones, which replace others of
the same name. Each option may be repeated.

The template is parsed once on the driver into a ``concat`` of literals and
``coalesce(value, '')`` expressions, so rendering runs inside generated code.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions import fields as fl
from logweave.functions import numbers, text

Resolver = Callable[[str], Column]

_NAME_RUN = re.compile(r"[A-Za-z0-9_]+")

# Well-known names and the message columns they read.
COLUMN_MACROS = {"HOST": "host", "PROGRAM": "program", "SOURCE": "source", "MESSAGE": "message", "MSG": "message"}


def message_time() -> Column:
    return F.coalesce(F.col("ts"), F.col("received_ts"))


class MessageResolver:
    """Resolves names against the message columns and a pairs map.

    ``pairs`` defaults to the current values of the ``fields`` column.
    """

    def __init__(self, pairs: Column | None = None):
        self.pairs = pairs if pairs is not None else fl.current_pairs("fields")

    def __call__(self, name: str) -> Column:
        if name in COLUMN_MACROS:
            return F.col(COLUMN_MACROS[name])
        if name == "ISODATE":
            return text.iso_date(message_time())
        if name == "R_ISODATE":
            return text.iso_date(F.col("received_ts"))
        if name == "UNIXTIME":
            return text.epoch_seconds(message_time()).cast("string")
        if name == "R_UNIXTIME":
            return text.epoch_seconds(F.col("received_ts")).cast("string")
        return fl.map_value(self.pairs, name)


def message_pairs(pairs: Column) -> Column:
    """Map of HOST, PROGRAM, SOURCE, MESSAGE (when not NULL) overlaid by the current pairs."""
    own = {name: column for name, column in COLUMN_MACROS.items() if name != "MSG"}
    base = F.create_map(*(c for name, column in own.items() for c in (F.lit(name), F.col(column))))
    return fl.merge_pairs(F.map_filter(base, lambda name, value: value.isNotNull()), pairs)


#: Named sets of a message's pairs, as globs over their names.
SCOPES = {"nv-pairs": "*", "dot-nv-pairs": ".*"}


class TemplateError(ValueError):
    pass


def value_pairs(pairs: Column, scopes: list[str], globs: list[str], added: dict[str, Column]) -> Column:
    """The pairs of a message in any of ``scopes`` or matching any of ``globs``, with those in ``added`` put over them."""
    if unknown := set(scopes) - set(SCOPES):
        raise TemplateError(f"unknown scope {min(unknown)!r}; use one of {', '.join(SCOPES)}")
    wanted = [*(SCOPES[scope] for scope in scopes), *globs]
    chosen = message_pairs(pairs)
    if "*" not in wanted:
        chosen = fl.select_pairs(chosen, wanted)
    return fl.override_pairs(chosen, added) if added else chosen


def parse(template: str) -> list:
    """Parse into a list of ('lit', s) | ('var', name) | ('fn', name, [args]) nodes."""
    return _parse(template, 0, "")[0]


def _parse(template: str, pos: int, stop: str) -> tuple[list, int]:
    """Nodes from ``pos`` up to the end or a character of ``stop``, which only arguments of functions have."""
    nodes: list = []
    buf: list[str] = []

    def flush() -> None:
        if buf:
            nodes.append(("lit", "".join(buf)))
            buf.clear()

    n = len(template)
    while pos < n:
        ch = template[pos]
        if ch in stop:
            break
        if stop and ch == '"' and (end := template.find('"', pos + 1)) > 0:
            flush()
            nodes += parse(template[pos + 1 : end])
            pos = end + 1
            continue
        if ch != "$" or pos + 1 >= n:
            buf.append(ch)
            pos += 1
            continue
        nxt = template[pos + 1]
        if nxt == "{":
            end = template.find("}", pos + 2)
            if end < 0:
                buf.append(template[pos:])
                pos = n
                continue
            flush()
            nodes.append(("var", template[pos + 2 : end]))
            pos = end + 1
        elif nxt == "(":
            flush()
            fn_end = pos + 2
            while fn_end < n and template[fn_end] not in " )":
                fn_end += 1
            name = template[pos + 2 : fn_end]
            args = []
            pos = fn_end
            while pos < n and template[pos] == " ":
                pos += 1
                if pos < n and template[pos] in " )":
                    continue
                arg, pos = _parse(template, pos, " )")
                args.append(arg)
            if pos >= n or template[pos] != ")":
                raise TemplateError(f"unterminated function call in template {template!r}")
            nodes.append(("fn", name, args))
            pos += 1
        else:
            m = _NAME_RUN.match(template, pos + 1)
            if m is None:
                buf.append(ch)
                pos += 1
                continue
            flush()
            nodes.append(("var", m.group(0)))
            pos = m.end()
    flush()
    return nodes, pos


def _build(nodes: list, resolve: Resolver) -> Column:
    parts: list[Column] = []
    for node in nodes:
        kind = node[0]
        if kind == "lit":
            parts.append(F.lit(node[1]))
        elif kind == "var":
            parts.append(F.coalesce(resolve(node[1]).cast("string"), F.lit("")))
        else:
            parts.append(_call(node[1], node[2], resolve))
    if not parts:
        return F.lit("")
    if len(parts) == 1:
        return parts[0]
    return F.concat(*parts)


def _call(name: str, args: list[list], resolve: Resolver) -> Column:
    if name == "//":
        if len(args) != 2:
            return F.lit("NaN")
        return numbers.float_divide(*(_build(arg, resolve) for arg in args))
    if name == "format-json" and isinstance(resolve, MessageResolver):
        return _format_json(args, resolve)
    raise TemplateError(f"unknown template function {name!r}")


def _format_json(args: list[list], resolve: MessageResolver) -> Column:
    scopes, globs, added = [], [], {}
    if len(args) % 2:
        raise TemplateError("format-json takes options with a value each")
    for option, value in zip(args[::2], args[1::2]):
        # The value starts with literal text: a scope, a glob, or the name of a pair.
        text_part = value[0][1] if value and value[0][0] == "lit" else ""
        if option == [("lit", "--pair")] and "=" in text_part:
            pair, _, rest = text_part.partition("=")
            added[pair] = _build([("lit", rest), *value[1:]] if rest else value[1:], resolve)
        elif option == [("lit", "--scope")]:
            scopes += text_part.split(",")
        elif option == [("lit", "--key")]:
            globs.append(text_part)
        else:
            raise TemplateError(f"format-json does not take {option[0][1] if option else ''!r} with this value")
    return text.json_object(value_pairs(resolve.pairs, scopes, globs, added))


def render(template: str, resolve: Resolver | None = None) -> Column:
    """Compile ``template`` into a string column."""
    return _build(parse(template), resolve or MessageResolver())
