"""Field-map, bulk-body, quantile and callback jobs against plain-Python versions."""

import collections
import fnmatch
import json
import os
import re

import duckdb
import pytest

from logweave.plans import delivery, messages, parsing, reports, scripts
from tests.test_grok_bruteforce import REF
from tests.test_json_bruteforce import json_object


def rows(tables):
    return duckdb.connect().execute(
        f"SELECT seq, host, program, source, message, fields, pri, received_ts, ts "
        f"FROM read_parquet('{tables}/log_messages.parquet')"
    ).fetchall()


def current(fields):
    out = {}
    for p in fields or []:
        if p["name"] is not None:
            out.pop(p["name"], None)
            out[p["name"]] = p["value"]
    return out


def glob(name, pattern):
    return re.fullmatch(fnmatch.translate(pattern), name) is not None


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_field_map_jobs(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected_get, expected_sel, expected_rekey = collections.Counter(), collections.Counter(), collections.Counter()
    for seq, host, _, source, _, fields, *_ in rows(tables):
        pairs = current(fields)
        updated = dict(pairs, **{"ingest.stage": "parsed"})
        expected_get[(seq, pairs.get("session.user"), tuple(sorted(updated.items())))] += 1
        kept = {k: v for k, v in pairs.items() if glob(k, "session.*") or glob(k, ".eventv1.*")}
        kept["origin"] = f"{host}/{source}"
        expected_sel[(seq, tuple(sorted(kept.items())))] += 1
        renamed = {k[9:]: v for k, v in pairs.items() if glob(k, ".eventv1.*")}
        rekeyed = {k: v for k, v in pairs.items() if not glob(k, ".eventv1.*") and k not in renamed}
        rekeyed.update(renamed)
        expected_rekey[(seq, tuple(sorted(rekeyed.items())))] += 1
    got = collections.Counter(
        (r.seq, r.user, tuple(sorted(r.fields.items()))) for r in messages.get_set_fields(spark, tables).collect()
    )
    assert got == expected_get
    got = collections.Counter((r.seq, tuple(sorted(r.pairs.items()))) for r in messages.select_value_pairs(spark, tables).collect())
    assert got == expected_sel
    got = collections.Counter((r.seq, tuple(sorted(r.fields.items()))) for r in messages.rekey_fields(spark, tables).collect())
    assert got == expected_rekey


@pytest.mark.parametrize("folder", FOLDERS)
def test_grok_extract_matches_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    lines = duckdb.connect().execute(
        f"SELECT line FROM read_parquet('{tables}/pattern_lines.parquet') ORDER BY file_name, line_no"
    ).fetchall()
    patterns = {}
    for (line,) in lines:
        text = line.rstrip()
        if text and not text.startswith("#") and len(text.split(None, 1)) == 2:
            name, regex = text.split(None, 1)
            patterns[name] = regex

    def expand(name):
        return REF.sub(lambda m: "(?:" + expand(m.group(1)) + ")", patterns[name])

    keys = []

    def capture(m):
        keys.append(m.group(2) if m.group(2) is not None else m.group(1))
        return f"(?P<g{len(keys)}>" + expand(m.group(1)) + ")"

    rx = re.compile(REF.sub(capture, parsing.ACCESS_LINE_PATTERN))
    expected = collections.Counter()
    for seq, _, _, _, message, *_ in rows(tables):
        m = rx.search(message or "")
        if m:
            expected[(seq, tuple(sorted((k, m.group(f"g{i + 1}")) for i, k in enumerate(keys))))] += 1
    got = collections.Counter((r.seq, tuple(sorted(r.captures.items()))) for r in parsing.grok_extract(spark, tables).collect())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_bulk_bodies_match_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    ordered = sorted(rows(tables), key=lambda r: (r[7], r[0]))
    expected = {}
    for start in range(0, len(ordered), 100):
        docs = []
        for seq, host, program, source, message, fields, _, received, _ in ordered[start:start + 100]:
            doc = {k: v for k, v in [("HOST", host), ("PROGRAM", program), ("SOURCE", source), ("MESSAGE", message)] if v is not None}
            doc.update(current(fields))
            doc["@timestamp"] = received.strftime("%Y-%m-%dT%H:%M:%S+00:00")
            doc["@message"] = message or ""
            docs.append('\n{"create":null}\n' + json_object(doc))
        expected[start // 100] = (len(docs), "/logs/message/_bulk", "".join(docs) + "\n")
    got = {r.batch_no: (r.n_docs, r.path, r.body) for r in delivery.elasticsearch_bulk_export(spark, tables).collect()}
    assert got.keys() == expected.keys()
    # Equal copies may swap places, so compare each body's documents as a multiset.
    for b, (n, path, body) in expected.items():
        assert got[b][:2] == (n, path)
        assert sorted(got[b][2].split('\n{"create":null}\n')) == sorted(body.split('\n{"create":null}\n'))


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_bounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    values = collections.defaultdict(list)
    for _, _, program, _, _, fields, *_ in rows(tables):
        v = current(fields).get("elapsed_ms")
        if v is not None and re.fullmatch(r"-?[0-9]+", v):
            values[program].append(int(v))
    got = {r.program: r for r in reports.approx_elapsed_quantiles(spark, tables).collect()}
    assert got.keys() == values.keys()
    for program, vals in values.items():
        vals.sort()
        n = len(vals)
        r = got[program]
        assert r.n == n
        for q, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_callback_params(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected = collections.Counter(
        (seq, message or "", (("host", host), ("prio", "" if pri is None else str(pri))), 100, "logs")
        for seq, host, _, _, message, _, pri, *_ in rows(tables)
    )
    got = collections.Counter(
        (r.seq, r.text, tuple(sorted(r.params.items())), r.batch_size, r["index"])
        for r in scripts.callback_params(spark, tables).collect()
    )
    assert got == expected
