"""JSON jobs against plain-Python versions on the test tables."""

import collections
import json
import os

import duckdb
import pytest

from logweave.plans import messages


def escape(text):
    out = []
    for ch in text:
        if ch in '"\\':
            out.append("\\" + ch)
        elif ch == "\n":
            out.append("\\n")
        elif ch == "\r":
            out.append("\\r")
        elif ch == "\t":
            out.append("\\t")
        elif ord(ch) < 0x20:
            out.append("\\u%04X" % ord(ch))
        else:
            out.append(ch)
    return "".join(out)


def json_object(pairs):
    return "{" + ",".join(f'"{escape(k)}":"{escape(v)}"' for k, v in sorted(pairs.items())) + "}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_format_json_matches_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected = collections.Counter()
    for seq, host, program, source, message, fields in duckdb.connect().execute(
        f"SELECT seq, host, program, source, message, fields FROM read_parquet('{tables}/log_messages.parquet')"
    ).fetchall():
        pairs = {k: v for k, v in [("HOST", host), ("PROGRAM", program), ("SOURCE", source), ("MESSAGE", message)] if v is not None}
        for p in fields or []:
            if p["name"] is not None:
                pairs[p["name"]] = p["value"]
        expected[(seq, json_object(pairs))] += 1
    got = collections.Counter((r.seq, r.json) for r in messages.format_json(spark, tables).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_probe_results_match_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected = collections.Counter()
    for seq, message in duckdb.connect().execute(
        f"SELECT seq, message FROM read_parquet('{tables}/log_messages.parquet') WHERE program = 'app' AND message IS NOT NULL"
    ).fetchall():
        try:
            value = json.loads(message, object_pairs_hook=dict)
        except ValueError:
            value = None
        if isinstance(value, dict):
            for k, v in value.items():
                if isinstance(v, bool):
                    expected[(seq, k, "true" if v else "false")] += 1
                elif isinstance(v, (str, int, float)):
                    expected[(seq, k, v if isinstance(v, str) else str(v))] += 1
        else:
            expected[(seq, "MESSAGE", message)] += 1
    got = collections.Counter(tuple(r) for r in messages.probe_results_to_messages(spark, tables).collect())
    assert got == expected
