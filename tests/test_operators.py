"""Operators on small rows built by each test, checked against literal values
and brute-force Python versions."""

import datetime
import random
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

from logweave.functions import color, numbers, template, text
from logweave.operators import grok, state
from logweave.operators.partitioning import failover_remap
from logweave.plans import delivery, sources
from logweave.sources.tables import SCHEMAS

T0 = datetime.datetime(2026, 3, 1, 0, 0, 0)


def write_table(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def message_row(seq, host="h", received=0, message="m", program="p", source="s", fields=None, ts=None):
    recv = T0 + datetime.timedelta(seconds=received)
    return (seq, ts, recv, host, program, source, 6, message, fields, [])


# --- grok -------------------------------------------------------------------

TEST_PATTERNS = {"STRING": "[a-zA-Z]+", "NUMBER": "[0-9]+"}


def annotate(spark, rules, messages):
    ruleset = grok.RuleSet.compile(rules, TEST_PATTERNS)
    df = spark.createDataFrame([(m,) for m in messages], "message string")
    return ruleset.annotate(df).collect()


def test_single_pattern_captures_named_field(spark):
    row = annotate(spark, [(1, "%{STRING:field}", [])], ["value"])[0]
    assert row.rule_order == 1 and row.captures == {"field": "value"}


def test_falls_through_to_second_rule(spark):
    row = annotate(spark, [(1, "%{STRING:field}", []), (2, "%{NUMBER:field2}", [])], ["123"])[0]
    assert row.rule_order == 2 and row.captures == {"field2": "123"}


def test_unmatched_row_passes_through(spark):
    row = annotate(spark, [(1, "%{STRING:field}", ["a"]), (2, "%{NUMBER:field2}", [])], ["!!!"])[0]
    assert row.rule_order is None and row.captures == {} and row.rule_tags == []


def test_reference_without_key_uses_pattern_name(spark):
    row = annotate(spark, [(1, "%{NUMBER}", [])], ["123"])[0]
    assert row.captures == {"NUMBER": "123"}


def test_key_is_text_after_first_colon_and_nested_refs_do_not_capture(spark):
    patterns = dict(TEST_PATTERNS, PAIR="%{STRING}=%{NUMBER}")
    ruleset = grok.RuleSet.compile([(1, "x %{PAIR:kv} rows=%{NUMBER:rows:int}", ["t"])], patterns)
    df = spark.createDataFrame([("x ab=12 rows=7",), (None,)], "message string")
    rows = ruleset.annotate(df).collect()
    assert rows[0].captures == {"kv": "ab=12", "rows:int": "7"} and rows[0].rule_tags == ["t"]
    assert rows[1].rule_order is None


def test_cycle_and_undefined_patterns_fail_at_compile_time():
    with pytest.raises(grok.GrokPatternError):
        grok.RuleSet.compile([(1, "%{A}", [])], {"A": "a%{B}", "B": "b%{A}"})
    with pytest.raises(grok.GrokPatternError):
        grok.RuleSet.compile([(1, "%{MISSING:x}", [])], TEST_PATTERNS)


def test_capture_groups_in_literal_text_are_counted():
    compiled = grok.compile_pattern("(a|b)(?:c)(?<n>d)[(]%{NUMBER:n}", TEST_PATTERNS)
    assert [c[:2] for c in compiled.captures] == [("n", 3)]


def test_pattern_directory_later_file_wins(spark):
    lines = spark.createDataFrame(
        [("10.p", 1, "# comment"), ("10.p", 2, "A [a]+   "), ("20.p", 1, "A [b]+"), ("20.p", 2, "ONLYNAME"),
         ("20.p", 3, "B %{A}x"), ("30.p", 1, "   ")],
        SCHEMAS["pattern_lines"],
    )
    rows = {r.name: (r.regex, r.file_name, r.line_no) for r in grok.pattern_dictionary(lines).collect()}
    assert rows == {"A": ("[b]+", "20.p", 1), "B": ("%{A}x", "20.p", 3)}


def test_pattern_expansion_status_and_depth(spark):
    lines = spark.createDataFrame(
        [("f", 1, "A x"), ("f", 2, "B %{A}%{A:k}"), ("f", 3, "C %{B}"), ("f", 4, "L1 %{L2}"), ("f", 5, "L2 %{L1}"),
         ("f", 6, "U %{NOPE}"), ("f", 7, "V %{L1}")],
        SCHEMAS["pattern_lines"],
    )
    got = {r.name: (r.status, r.depth, r.refs) for r in grok.pattern_expansion(lines).collect()}
    assert got["A"] == ("ok", 0, [])
    assert got["C"] == ("ok", 2, ["A", "B"])
    assert got["L1"] == ("cycle", None, ["L1", "L2"])
    assert got["U"] == ("undefined", None, ["NOPE"])
    assert got["V"] == ("cycle", None, ["L1", "L2"])


# --- numbers and text -------------------------------------------------------


def test_float_divide_literal_cases(spark):
    df = spark.createDataFrame([("1", "3"), ("1", "128"), ("1", "0"), ("x", "2"), ("3", "2k"), ("-1", "128")], "a string, b string")
    got = [r.r for r in numbers.with_float_divide(df, F.col("a"), F.col("b"), "r").collect()]
    assert got == ["0.333333", "0.007812", "NaN", "NaN", "0.001500", "-0.007812"]


def test_float_divide_matches_c_printf_on_random_quotients(spark):
    rng = random.Random(7)
    cases = [(str(rng.randint(-10**7, 10**7)), str(rng.choice([2, 5, 8, 16, 20, 128, 200, 1000, 20000000, 3, 7])))
             for _ in range(500)]
    df = spark.createDataFrame(cases, "a string, b string")
    for r in numbers.with_float_divide(df, F.col("a"), F.col("b"), "r").collect():
        assert r.r == "%.6f" % (int(r.a) / int(r.b))


def test_crc32_key_and_partition(spark):
    row = spark.range(1).select(text.crc32_text(F.lit("host1")).alias("k")).collect()[0]
    assert row.k == 1075791365 == zlib.crc32(b"host1") and row.k % 4 == 1


def test_template_missing_values_render_empty(spark):
    df = spark.createDataFrame([("h", None, None)], "host string, source string, fields array<struct<name:string,value:string>>")
    got = df.select(template.render("${HOST}@${SOURCE} $HOST-${x.y}|").alias("t")).collect()[0].t
    assert got == "h@ h-|"


def test_json_object_escapes_like_spec(spark):
    df = spark.createDataFrame([({"b": 'q"\\\x08\x0c\n\té', "a": "1"},)], "m map<string,string>")
    got = df.select(text.json_object(F.col("m")).alias("j")).collect()[0].j
    assert got == '{"a":"1","b":"q\\"\\\\\\u0008\\u000C\\n\\té"}'


def test_first_colour_key(spark):
    got = spark.range(1).select(color.golden_ratio_color(F.lit(1)).alias("c")).collect()[0].c
    assert got == "0C4FF2"


# --- ordering, state and partitions ----------------------------------------


def test_state_reads_see_latest_earlier_write(spark):
    ops = [(1, T0, "a", None), (2, T0, "a", "1"), (3, T0, "a", None), (4, T0, "a", "2"), (5, T0, "a", None)]
    df = spark.createDataFrame(ops, SCHEMAS["state_ops"])
    got = sorted((r.seq, r.value) for r in state.answer_reads(df).collect())
    assert got == [(1, ""), (3, "1"), (5, "2")]


def test_state_reads_with_hot_key_over_many_partitions(spark):
    rng = random.Random(11)
    ops = []
    for seq in range(2000):
        k = "hot" if rng.random() < 0.5 else rng.choice(["a", " a", "A", "b"])
        v = None if rng.random() < 0.6 else rng.choice(["", "x", "y", str(seq)])
        ops.append((seq, T0 + datetime.timedelta(seconds=rng.randint(0, 300)), k, v))
    ops += ops[:50]  # replayed operations repeat whole rows
    df = spark.createDataFrame(ops, SCHEMAS["state_ops"])
    got = sorted((r.seq, r.value) for r in state.answer_reads(df, stretch_s=40).collect())
    ordered = sorted(ops, key=lambda o: (o[1], o[0]))
    expected = []
    for seq, ts, k, v in ops:
        if v is None:
            earlier = [o for o in ordered if o[2] == k and o[3] is not None and (o[1], o[0]) < (ts, seq)]
            expected.append((seq, earlier[-1][3] if earlier else ""))
    assert got == sorted(expected)


def test_failover_example(spark):
    status = spark.createDataFrame(
        [("t", 0, False), ("t", 1, True), ("t", 2, True), ("t", 3, False), ("one", 0, False)], SCHEMAS["partition_status"]
    )
    got = {(r.topic, r.target): r.partition for r in failover_remap(status).collect()}
    assert got[("t", 3)] == 1 and got[("t", 0)] == 1 and got[("t", 2)] == 2 and got[("one", 0)] == 0


# --- jobs over small tables --------------------------------------------------


def test_feed_keeps_newest_hundred_with_arrival_ids(spark):
    folder = tempfile.mkdtemp(prefix="logweave-feed-")
    write_table(spark, folder, "log_messages", [message_row(i, received=i, message=f"<m{i}> & 'q'") for i in range(105)])
    rows = delivery.feed_rows(spark, folder).collect()
    assert sorted(r.entry_id for r in rows) == list(range(5, 105))
    doc = delivery.atom_feed_export(spark, folder).collect()[0]
    assert doc.n_messages == 105 and doc.document.count("<entry>") == 100
    assert "&lt;m104&gt; &amp; &#39;q&#39;" in doc.document and "<id>5</id>" in doc.document


def test_bulk_batches_are_full_except_the_last(spark):
    folder = tempfile.mkdtemp(prefix="logweave-bulk-")
    write_table(spark, folder, "log_messages", [message_row(i, received=i % 37) for i in range(250)])
    sizes = sorted(r["count"] for r in delivery.bulk_batches(spark, folder).groupBy("batch_no").count().collect())
    assert sizes == [50, 100, 100]
    bodies = delivery.elasticsearch_bulk_export(spark, folder).orderBy("batch_no").collect()
    assert [b.n_docs for b in bodies] == [100, 100, 50]
    assert bodies[0].body.startswith('\n{"create":null}\n{') and bodies[0].body.endswith("}\n")


def test_frames_split_on_newlines(spark):
    # Made-up frames for the test: CRLF, empty lines, no final terminator, NULL.
    frames = spark.createDataFrame(
        [(1, T0, "p", "a\r\nb\n\nc"), (2, T0, "p", "x\n"), (3, T0, "p", None), (1, T0, "p", "a\r\nb\n\nc")],
        SCHEMAS["raw_frames"],
    )
    got = sorted((r.frame_id, r.line_no, r.message) for r in sources.split_frames(frames).collect())
    assert got == [(1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (1, 3, "c"), (1, 3, "c"), (2, 1, "x")]


def test_heartbeat_ticks(spark):
    spans = spark.createDataFrame(
        [("h", T0, T0 + datetime.timedelta(seconds=35)), ("short", T0, T0 + datetime.timedelta(seconds=9))],
        "host string, first timestamp, last timestamp",
    )
    got = sorted((r.host, r.tick_ts) for r in sources.heartbeat_ticks(spans).collect())
    assert got == [("h", T0 + datetime.timedelta(seconds=s)) for s in (10, 20, 30)]


def test_required_literals_occur_in_every_match():
    import re

    rng = random.Random(5)
    pieces = ["a", "b", "c", "(?:", ")", "?", "*", "+", "{2}", ".", "[ab]", "\\.", "|", "x"]
    for _ in range(2000):
        pattern = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 8)))
        try:
            compiled = re.compile(pattern)
        except re.error:
            continue
        literals = grok.required_literals(pattern)
        for _ in range(20):
            candidate = "".join(rng.choice("abcx.{}2") for _ in range(rng.randint(0, 10)))
            if compiled.search(candidate):
                assert all(lit in candidate for lit in literals), (pattern, literals, candidate)


def test_prefilter_literal_of_rules():
    assert grok.prefilter_literal("Accepted %{A:m} for %{B:u}") == "Accepted "
    assert grok.prefilter_literal("x|y") is None and grok.prefilter_literal("(?i)abcd") is None


def test_strict_int32_and_sized_integers_on_odd_values(spark):
    # Made-up field values for the test, shaped like the junk the tables hold.
    values = [" 12 ", "12", " +7", "-2147483648", "2147483647", "2147483648", "", "n/a", "4x2", "900k", "3Mi", "-0", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v", numbers.strict_int32(F.col("v")).alias("i"), numbers.sized_integer(F.col("v")).alias("s")
    ).collect()
    got = {r.v: (r.i, r.s) for r in rows}
    assert got[" 12 "] == (None, None)
    assert got["12"] == (12, 12) and got[" +7"] == (7, None)
    assert got["-2147483648"][0] == -2147483648 and got["2147483647"][0] == 2147483647
    assert got["2147483648"] == (None, 2147483648)
    assert got[""] == (None, None) and got["n/a"] == (None, None) and got["4x2"] == (None, None)
    assert got["900k"] == (None, 900_000) and got["3Mi"] == (None, 3 * 1024 * 1024)
    assert got["-0"] == (0, 0) and got[None] == (None, None)
