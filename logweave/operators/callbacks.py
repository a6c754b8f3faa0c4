"""User callbacks ("script destinations") run over a DataFrame.

A script is a Python object with an optional ``init()``, a required
``queue(item)`` and an optional ``deinit()``. ``run_script`` streams each
partition through it, calling ``init`` once before the first row of a task and
``deinit`` once after the last. What ``queue`` gets is made from the row by a
``receive`` function: the row itself, a dict of plain Python values; a whole
``Message`` that it may read, change and render; or the typed pairs of
``typed_pairs``.

``queue`` returns a dict of output values, ``None``/``True`` for success, or a
false value to refuse the row; an exception concerns only that row. Tasks may be
retried, so scripts with external side effects must be idempotent.
"""

from __future__ import annotations

import datetime
import re
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from logweave.functions import template
from logweave.functions.numbers import SIZE_SUFFIXES, SIZED_TEXT, strict_int32

OUTCOME_SUCCESS = "success"
OUTCOME_DROP = "drop"
OUTCOME_ERROR = "error"
OUTCOME_CAST = "cast"


class Script:
    """Base class of a script destination; subclasses override ``queue``."""

    def init(self) -> None:
        pass

    def queue(self, item):
        raise NotImplementedError

    def deinit(self) -> None:
        pass


class NotCastable(ValueError):
    """A value that a script wants typed is not of that type; the message is dropped without calling the script."""


def send_by_value(*objs) -> None:
    """Pickle this module and the modules of ``objs`` by value.

    Python workers then need not import this package, so scripts run even
    where the package is installed only on the machine that defines the job.
    """
    names = {__name__}
    for obj in objs:
        module = getattr(obj, "__module__", None)
        if module and module.split(".")[0] == __name__.split(".")[0]:
            names.add(module)
    for name in names:
        module = sys.modules.get(name)
        if module is not None:
            cloudpickle.register_pickle_by_value(module)


def run_script(
    df: DataFrame,
    make_script: Callable[[], Script],
    output_schema: T.StructType,
    receive: Callable[[dict], object] = dict,
    keep_dropped: bool = False,
) -> DataFrame:
    """Apply a script to every row; one output row per kept input row.

    ``output_schema`` lists the output columns; values come from the input row
    (same name), overridden by the dict that ``queue`` returns, plus ``outcome``
    when the schema has that column: ``success``, ``drop`` when the script
    refused the row, ``error`` when it failed, ``cast`` when it was not called
    because of an untyped value. All but the first are left out unless
    ``keep_dropped`` is set.
    """
    return run_scripts(df, {None: (make_script, receive)}, output_schema, keep_dropped)


def run_scripts(
    df: DataFrame,
    scripts: dict[str | None, tuple[Callable[[], Script], Callable[[dict], object]]],
    output_schema: T.StructType,
    keep_dropped: bool = False,
) -> DataFrame:
    """Like ``run_script`` for several scripts in one pass; the column ``destination`` has the name of each."""
    kinds = to_arrow_schema(output_schema)
    for make_script, _ in scripts.values():
        send_by_value(make_script)

    def call(script: Script, receive: Callable[[dict], object], row: dict) -> tuple[str, object]:
        try:
            result = script.queue(receive(row))
        except NotCastable:
            return OUTCOME_CAST, None
        except Exception:
            return OUTCOME_ERROR, None
        return (OUTCOME_SUCCESS if result is None or result else OUTCOME_DROP), result

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = [(name, make_script(), receive) for name, (make_script, receive) in scripts.items()]
        for _, script, _ in running:
            script.init()
        try:
            for batch in batches:
                out = []
                for row in batch.to_pylist(maps_as_pydicts="lossy"):
                    for name, script, receive in running:
                        outcome, result = call(script, receive, row)
                        if outcome == OUTCOME_SUCCESS or keep_dropped:
                            made = result if isinstance(result, dict) else {}
                            out.append({**row, "destination": name, **made, "outcome": outcome})
                columns = [pa.array([row.get(kind.name) for row in out], kind.type) for kind in kinds]
                yield pa.RecordBatch.from_arrays(columns, schema=kinds)
        finally:
            for _, script, _ in running:
                script.deinit()

    return df.mapInArrow(run, output_schema)


# ---------------------------------------------------------------------------
# Whole messages

_EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)


class Message:
    """A whole message, made from its row: values that a script reads and sets by name, as text.

    ``HOST``, ``PROGRAM``, ``SOURCE`` and ``MESSAGE`` (also ``MSG``) are the
    message's own; every other name is the current field of that name. What is
    NULL or absent reads as ''.
    """

    def __init__(self, row: dict):
        self.row = row
        self._values = {pair["name"]: pair["value"] for pair in row.get("fields") or ()}
        self._values |= {name: row.get(column) for name, column in template.COLUMN_MACROS.items() if name != "MSG"}

    def __getitem__(self, name: str) -> str:
        value = self._values.get("MESSAGE" if name == "MSG" else name)
        return "" if value is None else value

    def __setitem__(self, name: str, value: object) -> None:
        self._values["MESSAGE" if name == "MSG" else name] = str(value)

    @property
    def received_epoch(self) -> int:
        """The receive time in whole seconds, rounded down."""
        return (self.row["received_ts"] - _EPOCH) // datetime.timedelta(seconds=1)

    def render(self, text: str) -> str:
        """A template over the message as it is now; the syntax is that of ``functions.template``."""
        return _compiled(text)(self)

    def _macro(self, name: str) -> str:
        received = name.startswith("R_")
        if name.removeprefix("R_") not in ("ISODATE", "UNIXTIME"):
            return self[name]
        time = self.row["received_ts"] if received or self.row.get("ts") is None else self.row["ts"]
        seconds = (time - _EPOCH) // datetime.timedelta(seconds=1)
        return str(seconds) if name.endswith("UNIXTIME") else (_EPOCH + datetime.timedelta(seconds=seconds)).isoformat()


def _sized(text: str) -> int | None:
    match = re.fullmatch(SIZED_TEXT, text)
    if not match:
        return None
    value = int(match[1]) * SIZE_SUFFIXES[match[2] or ""]
    return value if -(2**63) <= min(value, int(match[1])) and max(value, int(match[1])) < 2**63 else None


def _quotient(*args: str) -> str:
    numbers = [_sized(arg) for arg in args]
    if len(numbers) != 2 or None in numbers or not numbers[1]:
        return "NaN"
    return "%.6f" % (float(numbers[0]) / float(numbers[1]))


@lru_cache(maxsize=1000)
def _compiled(text: str) -> Callable[[Message], str]:
    """The template as a function of a message."""

    def build(nodes: list) -> Callable[[Message], str]:
        parts: list[Callable[[Message], str]] = []
        for kind, value, *args in nodes:
            if kind == "lit":
                parts.append(lambda message, value=value: value)
            elif kind == "var":
                parts.append(lambda message, name=value: message._macro(name))
            elif value == "//":
                built = [build(arg) for arg in args[0]]
                parts.append(lambda message, built=built: _quotient(*(part(message) for part in built)))
            else:
                raise template.TemplateError(f"scripts cannot call template function {value!r}")
        return lambda message: "".join(part(message) for part in parts)

    return build(template.parse(text))


# ---------------------------------------------------------------------------
# Typed pairs

ON_ERROR = ("drop-message", "drop-property", "fallback-to-string")


def with_typed_pairs(df: DataFrame, pairs: Column, ints: list[str]) -> DataFrame:
    """``df`` with what ``typed_pairs`` needs: a map of text values, and those of ``ints`` that are 32-bit integers."""
    if not ints:
        return df.withColumns({"pairs": pairs, "ints": F.create_map().cast("map<string,int>")})
    with_pairs = df.withColumn("pairs", pairs)
    cast = F.create_map(*(c for name in ints for c in (F.lit(name), strict_int32(F.try_element_at("pairs", F.lit(name))))))
    return with_pairs.withColumn("ints", F.map_filter(cast, lambda name, value: value.isNotNull()))


def typed_pairs(ints: list[str], on_error: str = "drop-message") -> Callable[[dict], dict]:
    """What a script receives under an error policy: one dict of pairs under their own names, ``ints`` as integers."""
    if on_error not in ON_ERROR:
        raise ValueError(f"unknown error policy {on_error!r}; use one of {', '.join(ON_ERROR)}")

    def receive(row: dict) -> dict:
        pairs = row["pairs"] | row["ints"]
        for name in ints:
            if pairs.get(name) is None:
                pairs.pop(name, None)
            elif name not in row["ints"] and on_error == "drop-message":
                raise NotCastable(f"{name} is not a 32-bit integer")
            elif name not in row["ints"] and on_error == "drop-property":
                del pairs[name]
        return pairs

    return receive
