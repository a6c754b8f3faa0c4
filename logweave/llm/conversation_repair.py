"""Repair of conversations: the cheapest edits after which the speakers take turns.

A repaired conversation is empty, or an optional system message followed by
pairs of a user's and an assistant's message; roles go by their initial. The
edits and their costs are ``Keep`` (0), ``Rerole`` to user or assistant (3),
``Delete`` (4) and ``Insert`` of an empty user's or assistant's message (3).
Blank and repeated messages must be deleted, and a truncated one that stays
costs 3 more. Of equally cheap edits, those win whose initials come first.

Whether a message is kept depends on all that follow it. What the rest of a
conversation costs from each of the four states of the grammar is a vector; less
its smallest entry, it is one of a few dozen. So the method of the Four Russians
applies: a table says, for every such vector and every block of ``BLOCK``
messages, which vector stands before the block and how much the costs grow. A
conversation is read from its end block by block, and only the vectors between
blocks are kept. Then it is traced from its start, where each block is expanded
backward from the vector behind it, so that ties are settled exactly.

Conversations are dealt out by id and sorted. Each message comes twice, first
without its text, so a task decides on the edits before it reads the texts.
Texts are passed on one by one and never gathered, whatever the length.

Defined results: messages go by turn, nulls first, and those of one turn by role
and content. A null role or text counts as empty; messages without an id form one
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK = 4

# States: what the repaired conversation ends with so far.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state behind the next user's or assistant's message that the grammar takes.
_NEXT = (USER, USER, ASSISTANT, USER)

# Messages as symbols: 0 must be deleted, the others say role and whether the text is truncated.
_INITIALS = "sua"
_SYMBOLS = 1 + 2 * (len(_INITIALS) + 1)


def symbol(role: str, truncated: bool) -> int:
    """The symbol of a message that may stay."""
    return 1 + 2 * (_INITIALS.find(role[:1] or "?") % 4) + truncated


def _kept(state: int, message: int) -> int | None:
    """The state behind a kept message, if the grammar takes it."""
    initial = (message - 1) // 2
    if message == 0 or initial > 2:
        return None
    if initial == 0:
        return SYSTEM if state == START else None
    return _NEXT[state] if _NEXT[state] == (USER, ASSISTANT)[initial - 1] else None


def _choices(state: int, message: int, after: tuple[int, ...]) -> Iterator[tuple[int, str, int]]:
    """Cost of the rest, initial and next state for each edit that deals with ``message``, by initial."""
    yield DELETE + after[state], "D", state
    if message:
        extra = TRUNCATED * ((message - 1) % 2)
        if (kept := _kept(state, message)) is not None:
            yield extra + after[kept], "K", kept
        yield REROLE + extra + after[_NEXT[state]], "R", _NEXT[state]


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in costs:
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


#: Costs behind the last message: only an empty conversation or an assistant's message may end it.
_END = _with_inserts([0, 99, 99, 0])


def _before(message: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost of the rest from each state before ``message``, given those behind it."""
    return _with_inserts([min(_choices(state, message, after))[0] for state in range(4)])


@lru_cache(maxsize=1)
def _tables() -> tuple[list[tuple[int, ...]], list[list[int]], list[list[int]], list[list[int]], list[list[int]]]:
    """All vectors, and for each one the vector and the added cost before every message, and before every block."""
    vectors, numbers = [_END], {_END: 0}
    moves, costs = [], []
    for vector in vectors:  # grows while it is read
        moves.append([])
        costs.append([])
        for message in range(_SYMBOLS):
            found = _before(message, vector)
            least = min(found)
            found = tuple(c - least for c in found)
            if found not in numbers:
                numbers[found] = len(vectors)
                vectors.append(found)
            moves[-1].append(numbers[found])
            costs[-1].append(least)
    move, cost = np.array(moves), np.array(costs)
    to, added = move, cost
    for _ in range(BLOCK - 1):
        # A block one message longer: first what follows that message, then the message itself.
        added = (added[:, None, :] + cost[to].transpose(0, 2, 1)).reshape(len(vectors), -1)
        to = move[to].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, moves, costs, to.tolist(), added.tolist()


def cheapest_edits(messages: bytes) -> tuple[int, str]:
    """The least cost of repairing a sequence of symbols, and the initials of the edits."""
    vectors, moves, costs, to, added = _tables()
    head = len(messages) % BLOCK
    at, total, behind = 0, 0, []
    for end in range(len(messages), head, -BLOCK):
        behind.append(at)
        code = 0
        for message in messages[end - BLOCK : end]:
            code = code * _SYMBOLS + message
        total += added[at][code]
        at = to[at][code]
    behind.append(at)
    for message in reversed(messages[:head]):
        total += costs[at][message]
        at = moves[at][message]
    total += vectors[at][START]

    state, edits = START, []
    begin, end = 0, head
    while behind:
        some, state = _traced(messages[begin:end], behind.pop(), state)
        edits.append(some)
        begin, end = end, end + BLOCK
    while _END[state]:
        edits.append("I")
        state = _NEXT[state]
    return total, "".join(edits)


@lru_cache(maxsize=100_000)
def _traced(block: bytes, behind: int, state: int) -> tuple[str, int]:
    """The first of the cheapest edits of a block from ``state``, given the number of the vector behind it; the state they lead to."""
    costs = [_tables()[0][behind]]
    for message in reversed(block):
        costs.append(_before(message, costs[-1]))
    edits = ""
    for message in block:
        here, edit = costs.pop(), "I"
        while edit == "I":
            options = [*_choices(state, message, costs[-1]), (INSERT + here[_NEXT[state]], "I", _NEXT[state])]
            edit, state = min((initial, to_state) for cost, initial, to_state in options if cost == here[state])
            edits += edit
    return edits, state


def _prepared(messages: DataFrame, known: DataFrame | None) -> DataFrame:
    """Every message twice, in the order in which a task reads them: first without its text, then with it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*+\z", 1)
    rows = messages.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.unhex(F.md5(F.concat(role, F.lit("\0"), text))).alias("content"),
        F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").alias("fault"),
        F.explode(F.array(F.lit(None).cast("string"), text)).alias("text"),
    )
    if known is not None:
        rows = rows.unionByName(known.select("conv_id").distinct(), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("text").isNotNull(), "turn", "role", "content")


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, dict, Iterator[tuple[str, str, str]]]]:
    """Per conversation: its id, what was found, and the repaired messages as edit, role and text."""
    columns = ("conv_id", "turn", "role", "content", "fault", "text")
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        parts = groupby(group, key=lambda row: row[5] is not None)
        _, outline = next(parts)
        found = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        symbols, seen, before = bytearray(), set(), None
        first = last = None
        turns = 0
        for _, turn, role, content, fault, _ in outline:
            if content is None:  # only says that the conversation exists
                continue
            if turn is not None and turn != last:
                turns, first, last = turns + 1, turn if first is None else first, turn
            if fault != "blank" and content in seen:
                fault = "duplicate"
            seen.add(content)
            if fault:
                found[fault] += 1
            found["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            symbols.append(0 if fault in ("blank", "duplicate") else symbol(role, fault == "truncated"))
        if turns:
            found["gaps"] = last - first + 1 - turns
        found["cost"], found["audit"] = cheapest_edits(bytes(symbols))
        texts = next(parts, (True, iter(())))[1]
        yield conv_id, found, _edited(found["audit"], texts)


def _edited(audit: str, messages: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    previous = ""
    for edit in audit:
        role, text = ("assistant" if previous == "u" else "user"), ""
        if edit != "I":
            _, _, own, _, _, text = next(messages)
            if edit == "D":
                continue
            role = own if edit == "K" else role
        previous = role[:1]
        yield edit, role, text


def _read(messages: DataFrame, known: DataFrame | None, results: Callable[[Iterable], Iterator[tuple]], columns: StructType) -> DataFrame:
    """``results`` of all repaired conversations, each a tuple that starts with the id."""
    schema = StructType([messages.schema["conv_id"], *columns])
    kinds = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(results(_repaired(batches)), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*some), kinds.types)], schema=kinds)

    return _prepared(messages, known).mapInArrow(run, schema)


def repaired_messages(messages: DataFrame) -> DataFrame:
    """The messages of all repaired conversations: ``conv_id``, ``place`` from 0, the initial of the ``edit``, ``role`` and ``text``."""

    def results(conversations: Iterable) -> Iterator[tuple]:
        for conv_id, _, kept in conversations:
            for place, message in enumerate(kept):
                yield conv_id, place, *message

    columns = StructType().add("place", "long").add("edit", "string").add("role", "string").add("text", "string")
    return _read(messages, None, results, columns)


def repair_report(messages: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per conversation: faults found, and cost, initials and outcome of the repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the messages with that first fault, and ``illegal`` neighbours
    whose roles do not follow each other. ``repaired_sha256`` is the digest of
    all repaired messages as ``role:text``, joined by line breaks. Conversations
    that only ``known`` lists by ``conv_id`` are reported as empty ones.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def results(conversations: Iterable) -> Iterator[tuple]:
        for conv_id, found, kept in conversations:
            digest, between = hashlib.sha256(), ""
            for _, role, text in kept:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv_id, *(found[c] for c in counts), found["audit"], digest.hexdigest()

    columns = StructType()
    for name in counts:
        columns = columns.add(name, "long")
    return _read(messages, known, results, columns.add("audit", "string").add("repaired_sha256", "string"))
