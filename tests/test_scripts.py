"""Script destinations: what scripts receive, what they may do, and what becomes of the messages."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions import template
from logweave.operators.callbacks import Message, Script, run_script, typed_pairs, with_typed_pairs
from logweave.sources.tables import SCHEMAS

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0, 999_999, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def messages(spark):
    """Made-up messages with repeated, null and odd fields."""
    fields = [
        [("a", "1"), ("a", "2"), ("some-int", " 42")], None, [("some-int", "4x2"), (None, "x")], [("a", None), ("some-int", "-7")], [("HOST", "field"), ("b", "1Ki")],
    ]
    rows = [(i, None if i == 1 else T0, T0, "h1", None if i == 2 else "p", "s", 3, ["m", None, "", "é <&>\n", "x"][i], f, []) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, SCHEMAS["log_messages"])


class Typing(Script):
    """Reports the names and types that it gets."""

    def queue(self, pairs):
        return {"seen": " ".join(f"{name}:{type(value).__name__}" for name, value in sorted(pairs.items()))}


@pytest.mark.parametrize("policy, last", [("drop-message", None), ("drop-property", "a-b:str"), ("fallback-to-string", "a-b:str some-int:str")])
def test_scripts_get_true_types_under_the_names_of_the_pairs(messages, policy, last):
    pairs = F.create_map(F.lit("a-b"), F.lit("c"), F.lit("some-int"), F.element_at(F.col("fields"), -1)["value"])
    typed = with_typed_pairs(messages.where("seq in (0, 1, 2)"), pairs, ["some-int"])
    schema = T.StructType().add("seq", "long").add("seen", "string").add("outcome", "string")
    # The last pair of the third message has no number, but neither has it a name.
    typed = typed.withColumn("pairs", F.when(F.col("seq") == 2, F.create_map(F.lit("a-b"), F.lit("c"), F.lit("some-int"), F.lit("4x2"))).otherwise(F.col("pairs")))
    found = {r.seq: (r.seen, r.outcome) for r in run_script(typed, Typing, schema, typed_pairs(["some-int"], policy), keep_dropped=True).collect()}
    assert found[0] == ("a-b:str some-int:int", "success") and found[1] == ("a-b:str", "success")
    assert found[2] == ((last, "success") if last else (None, "cast"))
    with pytest.raises(ValueError):
        typed_pairs([], "ignore")


TEMPLATES = ["$HOST ${a}-$b ${MSG}", "$(// ${b} 3) $(// $a 0) $(// 1)", "$ISODATE $R_ISODATE ${UNIXTIME} $R_UNIXTIME", "${HOST", "$$ $"]


class Rendering(Script):
    def queue(self, message):
        return {"lines": [message.render(t) for t in TEMPLATES]}


def test_templates_in_scripts_equal_those_in_columns(messages):
    schema = T.StructType().add("seq", "long").add("lines", T.ArrayType(T.StringType()))
    found = {r.seq: r.lines for r in run_script(messages, Rendering, schema, Message).collect()}
    expected = messages.select("seq", F.array(*map(template.render, TEMPLATES)).alias("lines")).collect()
    assert found == {r.seq: r.lines for r in expected} and len(found) == 5


class Changing(Script):
    """Changes a message and fails on one."""

    def queue(self, message):
        before = message["a"]
        message["a"], message["HOST"] = message["MSG"] * 2, 7
        if message["b"]:
            raise KeyError("b")
        return {"line": f"{before}|{message.received_epoch}|" + message.render("$HOST $a")} if message["MESSAGE"] else False


def test_a_script_changes_messages_and_fails_alone(messages):
    schema = T.StructType().add("seq", "long").add("outcome", "string").add("line", "string")
    found = sorted(map(tuple, run_script(messages, Changing, schema, Message, keep_dropped=True).collect()))
    second = int(T0.timestamp())
    assert found == [
        (0, "success", f"2|{second}|7 mm"), (1, "drop", None), (2, "drop", None), (3, "success", f"|{second}|7 é <&>\né <&>\n"), (4, "error", None)
    ]


def test_json_in_templates(messages):
    render = lambda t: [r[0] for r in messages.orderBy("seq").select(template.render(t)).collect()]
    assert render('$(format-json --scope nv-pairs --pair a="x ${PROGRAM}" --pair @t=1)')[0] == (
        '{"@t":"1","HOST":"h1","MESSAGE":"m","PROGRAM":"p","SOURCE":"s","a":"x p","some-int":" 42"}'
    )
    assert render("[$(format-json --key some-* --key b)]")[3:] == ['[{"some-int":"-7"}]', '[{"b":"1Ki"}]']
    for bad in ("$(format-json --scope none)", "$(format-json --scope)", "$(format-json --pair a)", "$(nothing)"):
        with pytest.raises(template.TemplateError):
            render(bad)
