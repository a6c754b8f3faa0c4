"""The grok jobs against a plain-Python implementation on the test tables."""

import collections
import os
import re

import duckdb
import pytest

from logweave.plans import parsing

REF = re.compile(r"%\{([A-Za-z0-9_]+)(?::([^}]*))?\}")


def python_rules(tables, rule_set, custom=None):
    con = duckdb.connect()
    lines = con.execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{tables}/pattern_lines.parquet') ORDER BY file_name, line_no"
    ).fetchall()
    patterns = {}
    for _, _, line in lines:
        text = line.rstrip()
        if not text or text.startswith("#"):
            continue
        parts = text.split(None, 1)
        if len(parts) == 2:
            patterns[parts[0]] = parts[1]
    patterns.update(custom or {})

    def expand(name):
        return REF.sub(lambda m: "(?:" + expand(m.group(1)) + ")", patterns[name])

    rules = []
    for order, pattern, tags in con.execute(
        f"SELECT rule_order, pattern, tags FROM read_parquet('{tables}/grok_rules.parquet') "
        f"WHERE rule_set = '{rule_set}' ORDER BY rule_order"
    ).fetchall():
        keys = []

        def capture(m):
            keys.append(m.group(2) if m.group(2) is not None else m.group(1))
            return f"(?P<g{len(keys)}>" + expand(m.group(1)) + ")"

        rules.append((order, re.compile(REF.sub(capture, pattern)), keys, tags))
    return rules


def match(rules, message):
    for order, rx, keys, tags in rules:
        m = rx.search(message or "")
        if m:
            return order, {k: m.group(f"g{i + 1}") for i, k in enumerate(keys)}, tags
    return None, {}, []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_grok_file_export_matches_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rules = python_rules(tables, "edge")
    con = duckdb.connect()
    expected = collections.Counter()
    for seq, message, fields, tags in con.execute(
        f"SELECT seq, message, fields, tags FROM read_parquet('{tables}/log_messages.parquet')"
    ).fetchall():
        order, caps, rule_tags = match(rules, message)
        pairs = {}
        for p in fields or []:
            if p["name"] is not None:
                pairs[p["name"]] = p["value"]
        pairs.update(caps)
        expected[(seq, order, tuple(sorted(pairs.items())), tuple(sorted(set((tags or []) + list(rule_tags)))))] += 1
    got = collections.Counter(
        (r.seq, r.rule_order, tuple(sorted(r.fields.items())), tuple(r.tags))
        for r in parsing.grok_file_export(spark, tables).collect()
    )
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_custom_patterns_override_directory(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rules = python_rules(tables, "tiny", {"LETTERS": "[a-z]+"})
    con = duckdb.connect()
    expected = collections.Counter()
    for seq, message in con.execute(f"SELECT seq, message FROM read_parquet('{tables}/log_messages.parquet')").fetchall():
        order, caps, _ = match(rules, message)
        expected[(seq, order, tuple(sorted(caps.items())))] += 1
    got = collections.Counter(
        (r.seq, r.rule_order, tuple(sorted(r.captures.items())))
        for r in parsing.grok_custom_patterns(spark, tables).collect()
    )
    assert got == expected
