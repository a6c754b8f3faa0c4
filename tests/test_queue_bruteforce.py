"""Queue-record jobs against plain-Python versions (zlib CRC-32, Python failover)."""

import collections
import json
import os
import zlib

import duckdb
import pytest

from logweave.plans import delivery, parsing, scripts
from tests.test_grok_bruteforce import match, python_rules


def topic_status(tables, topic):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT partition, available FROM read_parquet('{tables}/partition_status.parquet') WHERE topic = '{topic}'"
    ).fetchall()
    return {p: a for p, a in rows}


def failover(status, target):
    n = len(status)
    for step in range(n - 1):
        candidate = (target + step) % n
        if status[candidate]:
            return candidate
    return (target + n - 1) % n


def messages(tables):
    return duckdb.connect().execute(
        f"SELECT seq, host, program, message, tags, fields, ts, received_ts FROM read_parquet('{tables}/log_messages.parquet')"
    ).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_grok_kafka_export_matches_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rules = python_rules(tables, "edge")
    status = topic_status(tables, "logs.parsed")
    expected = collections.Counter()
    for seq, host, _, message, tags, _, _, _ in messages(tables):
        order, _, rule_tags = match(rules, message)
        crc = zlib.crc32(host.encode("utf-8"))
        expected[(seq, "logs.parsed", crc, failover(status, crc % len(status)), order,
                  tuple(sorted(set((tags or []) + list(rule_tags)))), message or "")] += 1
    got = collections.Counter(
        (r.seq, r.topic, r.key_crc, r.partition, r.rule_order, tuple(r.tags), r.payload)
        for r in parsing.grok_kafka_export(spark, tables).collect()
    )
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_partition_jobs_match_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    audit = topic_status(tables, "audit")
    parsed = topic_status(tables, "logs.parsed")
    rows = messages(tables)
    expected = collections.Counter()
    load = collections.Counter()
    for seq, host, program, *_ in rows:
        crc = zlib.crc32(f"{host}/{program or ''}".encode("utf-8"))
        expected[(seq, crc, crc.to_bytes(4, "little"), crc % len(audit))] += 1
        load[failover(parsed, zlib.crc32(host.encode("utf-8")) % len(parsed))] += 1
    got = collections.Counter(
        (r.seq, r.key_crc, bytes(r.key_bytes), r.target) for r in delivery.partition_by_crc32(spark, tables).collect()
    )
    assert got == expected
    got_load = {r.partition: (r.available, r.n) for r in parsing.partition_load(spark, tables).collect()}
    assert got_load == {p: (a, load.get(p, 0)) for p, a in parsed.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivery_stats_match_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    import re

    parsed = topic_status(tables, "logs.parsed")
    expected = collections.Counter()
    for _, host, _, _, _, fields, _, _ in messages(tables):
        raw = None
        for p in fields or []:
            if p["name"] == "some-int":
                raw = p["value"]
        ok = raw is None or (re.fullmatch(r"\s*[+-]?[0-9]+", raw) and -2**31 <= int(raw) < 2**31)
        expected[("typed", "success" if ok else "drop")] += 1
        chosen = failover(parsed, zlib.crc32(host.encode("utf-8")) % len(parsed))
        expected[("queue", "success" if parsed[chosen] else "error")] += 1
    got = {(r.destination, r.outcome): r.n for r in scripts.delivery_stats(spark, tables).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_logstash_envelopes(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    status = topic_status(tables, "logs.raw")
    first = delivery.logstash_kafka_export(spark, tables).collect()
    again = {(r.seq, r.partition) for r in delivery.logstash_kafka_export(spark, tables).collect()}
    assert {(r.seq, r.partition) for r in first} == again
    assert all(status[r.partition] for r in first) and len(first) == len(messages(tables))
    by_seq = {r.seq: json.loads(r.value) for r in first}
    for seq, host, _, message, _, fields, ts, received in messages(tables):
        doc = by_seq[seq]
        current = {p["name"]: p["value"] for p in (fields or [])}
        assert doc["host"] == host and doc["@version"] == "1"
        stamp = (ts or received).astimezone(__import__("datetime").timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+00:00")
        assert doc["@timestamp"] == (current.get(".eventv1.@timestamp") or stamp)
        assert doc["message"] == (current.get(".eventv1.message") or (message or ""))
        assert doc["type"] == (current.get(".eventv1.type") or "generic")
        assert list(doc) == sorted(doc)
