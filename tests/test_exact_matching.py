"""Results that prefilters, limits or shortcuts could change: grok matches, quotients, probe values, dates."""

import dataclasses
import datetime
import random

import pytest
from pyspark.sql import functions as F

from logweave.functions import numbers, text
from logweave.operators import grok
from logweave.plans import messages, sources
from logweave.sources.tables import SCHEMAS


@pytest.mark.parametrize("pattern, message, captures", [
    ("(?si)failed login", "FAILED LOGIN x", {}),
    ("[[:alpha:]]xy", "axy", {}),
    ("[]a]bc", "]bc", {}),
    ("[^[:alpha:][]z", "5z", {}),
    ("user %{W}", "user xyz", {"W": "xyz"}),
    ("a(?: %{N:n})?", "a b", {}),
    ("a(?: %{N:n})?", "a 5", {"n": "5"}),
    ("x%{E:e}", "xy", {"e": ""}),
    ("%{N:v}|%{W:v}", "abc", {"v": "abc"}),
])
def test_matches_are_equal_with_and_without_the_prefilter(spark, pattern, message, captures):
    compiled = grok.compile_pattern(pattern, {"W": "[[:alpha:]]+", "N": "[0-9]+", "E": "[0-9]*"})
    plain = dataclasses.replace(compiled, literal=None)
    for rule in (compiled, plain):
        row = spark.range(1).select(rule.matches(F.lit(message)).alias("found"), rule.capture_map(F.lit(message)).alias("captures")).first()
        assert (row.found, row.captures) == (True, captures)


def test_long_reference_chains_are_followed_to_their_end(spark):
    lines = [("f", i, f"P{i:02} %{{P{i + 1:02}}}") for i in range(70)] + [("f", 70, "P70 x")]
    found = {r.name: r for r in grok.pattern_expansion(spark.createDataFrame(lines, SCHEMAS["pattern_lines"])).collect()}
    assert found["P00"].depth == 70 and found["P00"].status == "ok" and len(found["P00"].refs) == 70


def test_large_dividends_round_like_c(spark):
    rng = random.Random(5)
    cases = [(18775130583, 2000000), (-(2**63), -1), (2**63 - 1, 3), (1999999, 2000000), (0, 7)]
    cases += [(rng.randrange(10**9, 10**13) * 2 + 1, 2000000) for _ in range(3000)]
    rows = spark.createDataFrame([(str(a), str(b)) for a, b in cases], "a string, b string")
    for r in numbers.with_float_divide(rows, F.col("a"), F.col("b"), "r").collect():
        assert r.r == "%.6f" % (float(int(r.a)) / float(int(r.b)))


@pytest.mark.parametrize("value, pairs", [
    ('{"a":1} {"b":2}', None),
    ("{'a':1}", None),
    ('{"a":1}garbage}', None),
    ('{"a":1},{"b":2}', None),
    ('{"a":1},"b":{"c":2}', None),
    ('\n{"a":1}\n', {"a": "1"}),
    ('{"a":1,"a":2}', {"a": "2"}),
    ('{"n":0.12345678901234567891,"o":{},"l":[1],"z":null,"t":true}', {"n": "0.12345678901234567891", "t": "true"}),
    ('{"a":1.50,"b":[1.0],"c":"1.50 \\" 2","d":-0,"e":1E5}', {"a": "1.50", "c": '1.50 " 2', "d": "-0", "e": "1E5"}),
    ("{1:2}", None),
    ("[1]", None),
    ("", None),
])
def test_probe_values_are_parsed_strictly(spark, value, pairs):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    found = spark.createDataFrame([(value,)], "m string").select(messages.probe_pairs(F.col("m")).alias("p")).first().p
    assert {p.name: p.value for p in found} == (pairs if pairs is not None else {"MESSAGE": value})


def test_document_dates_may_have_any_number_of_digits(spark):
    rows = [("a", "1772000000000"), ("b", "0001772000000"), ("c", "9" * 30), ("d", "12x"), ("e", "")]
    docs = spark.createDataFrame([(i, d, "h", "s", "p", "m") for i, d in rows], "doc_id string, DATE string, HOST string, SOURCE string, PROGRAM string, MESSAGE string")
    found = {r.doc_id: r.s for r in sources.project_documents(docs).select("doc_id", F.unix_seconds("ts").alias("s")).collect()}
    assert found == {"a": 1772000000000, "b": 1772000000, "c": None, "d": None, "e": None}


def test_dates_do_not_depend_on_the_session_zone(spark):
    moment = spark.range(1).select(F.timestamp_seconds(F.lit(1772937000)).alias("t"))
    expected = datetime.datetime.fromtimestamp(1772937000, datetime.timezone.utc).isoformat()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert moment.select(text.iso_date(F.col("t")).alias("d")).first().d == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_ticks_of_one_host_come_from_several_tasks(spark):
    start = datetime.datetime(2026, 3, 1)
    spans = spark.createDataFrame([("h", start, start + datetime.timedelta(days=7))], "host string, first timestamp, last timestamp")
    tasks = sources.heartbeat_ticks(spans).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 7 * 8640
