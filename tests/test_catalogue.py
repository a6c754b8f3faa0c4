"""Rules looked up in a catalogue, against trying every one as a regular expression."""

import random
import re

from logweave.operators.catalogue import first_rules, line_rules


def tried_in_order(message, samples):
    shapes = {}
    for rule_id, line in sorted(samples):
        if line:
            shapes.setdefault("[0-9]+".join(f"({re.escape(t)})" for t in re.split("[0-9]+", line)), rule_id)
    for pattern, rule_id in shapes.items():
        if found := re.search(pattern.replace("[0-9]+", "([0-9]+)"), message or ""):
            return rule_id, list(found.groups()[1::2])
    return None, []


def test_the_first_rule_found_anywhere_wins(spark):
    draw = random.Random(3)
    parts = ["a", "b", "12", "7", " ", ".", "[x]", "\n", "é", "٣", "𝄞", "port 22 closed by peer "]
    line = lambda most: "".join(draw.choice(parts) for _ in range(draw.randint(0, most)))
    samples = [(f"{i:04x}", line(9)) for i in range(40, 1000, 3)] + [("zz", "5"), ("y", None), ("x", "")]
    messages = [(i, line(14)) for i in range(400)] + [(1000, None), (1001, ""), (1, "again 1"), (1002, "q" * 50_000 + " 3")]
    rules = line_rules(spark.createDataFrame(samples, "id string, line string"), "id", "line")
    found = first_rules(spark.createDataFrame(messages, "seq long, message string"), rules).collect()
    result = sorted((r.seq, r.message or "", r.rule_id, r.numbers) for r in found)
    assert result == sorted((seq, m or "", *tried_in_order(m, samples)) for seq, m in messages)
    assert len({r.rule_id for r in found}) > 20


def test_without_rules_all_messages_stay(spark):
    rules = line_rules(spark.createDataFrame([], "id string, line string"), "id", "line")
    messages = spark.createDataFrame([(1, "a 1"), (1, "a 1"), (2, None)], "seq long, message string")
    assert sorted(tuple(r) for r in first_rules(messages, rules).select("seq", "rule_id", "numbers").collect()) == [
        (1, None, []), (1, None, []), (2, None, [])
    ]
