"""Per-message projections: templates, field edits, typed casts, JSON and routing.

Each job is a single narrow projection over ``log_messages`` (no shuffle):
every expression is a built-in Spark function, so the scan, the projection
and the output run in one whole-stage-codegen stage per file split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import fields as fl
from logweave.functions import numbers, template, text
from logweave.sources.tables import read_table

# Template of the render job.
RENDER_TEMPLATE = "${HOST}/$PROGRAM: ${session.user} [${some-int}] ${MESSAGE}"
# Field read and field written by the get/set job.
USER_FIELD = "session.user"
STAGE_FIELD, STAGE_VALUE = "ingest.stage", "parsed"
# Globs of the value-pairs selection and the pair it adds.
SELECTED_GLOBS = ["session.*", ".eventv1.*"]
ORIGIN_TEMPLATE = "${HOST}/${SOURCE}"
# Rename rule: names matching the glob lose this many leading characters.
REKEY_GLOB, REKEY_SHIFT = ".eventv1.*", 9
# Typed-field cast: the field and the on-error policies.
INT_FIELD = "some-int"
ON_ERROR_POLICIES = ["drop-message", "drop-property", "fallback-to-string"]
# Destinations of the fan-out job.
FAN_OUT_DESTINATIONS = ["archive", "alerts", "feed"]
# Source override: source name and the host, program and tag it stamps.
OVERRIDE_SOURCE, OVERRIDE_HOST, OVERRIDE_PROGRAM, OVERRIDE_TAG = "s_frames", "frames-gw", "relay", "relayed"
# Division operands of the float-divide job.
DIVIDE_TEMPLATE_ARGS = ("${bytes}", "${elapsed_ms}")
# Program whose messages are probe return values.
PROBE_PROGRAM = "app"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_messages")


def with_pairs(df: DataFrame, name: str = "_pairs") -> DataFrame:
    """Add the current pairs map (later repeat wins) as a column."""
    return df.withColumn(name, fl.current_pairs("fields"))


def render_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the message template for every message; missing values render as ''."""
    df = with_pairs(messages(spark, tables_dir))
    rendered = template.render(RENDER_TEMPLATE, template.MessageResolver(F.col("_pairs")))
    return df.select("seq", rendered.alias("text"))


def get_set_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read 'session.user' and set 'ingest.stage' = 'parsed' in each message's pairs."""
    df = with_pairs(messages(spark, tables_dir))
    pairs = F.col("_pairs")
    return df.select(
        "seq",
        fl.map_value(pairs, USER_FIELD).alias("user"),
        fl.set_pair(pairs, STAGE_FIELD, F.lit(STAGE_VALUE)).alias("fields"),
    )


def apply_assignments(df: DataFrame, pairs: str, assignments: list[tuple[str, str, tuple[str, str] | None]]) -> DataFrame:
    """Apply ordered ``name = template [if left == right]`` assignments to a pairs column.

    Each step is its own projection, so a later condition sees earlier results
    (fill-if-empty chains) without re-expanding the earlier expressions.
    """
    for name, value_template, condition in assignments:
        resolve = template.MessageResolver(F.col(pairs))
        updated = fl.set_pair(F.col(pairs), name, template.render(value_template, resolve))
        if condition is None:
            df = df.withColumn(pairs, updated)
        else:
            left, right = (template.render(t, resolve) for t in condition)
            df = df.withColumn(pairs, F.when(left == right, updated).otherwise(F.col(pairs)))
    return df


# Ordered assignments of the conditional-set job.
CONDITIONAL_ASSIGNMENTS = [
    ("out.user", "${session.user}", None),
    ("out.user", "${HOST}", ("${out.user}", "")),
    ("out.origin", "${SOURCE}", ("${out.user}", "${HOST}")),
]


def conditional_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered conditional assignments; later conditions see earlier results."""
    df = messages(spark, tables_dir).withColumn("_pairs", fl.current_pairs("fields"))
    # 'out.origin' is reported only when the third assignment ran.
    df = df.withColumn("_pairs", F.map_filter("_pairs", lambda k, v: k != F.lit("out.origin")))
    df = apply_assignments(df, "_pairs", CONDITIONAL_ASSIGNMENTS)
    return df.select(
        "seq",
        fl.map_value(F.col("_pairs"), "out.user").alias("out_user"),
        fl.map_value(F.col("_pairs"), "out.origin").alias("out_origin"),
    )


def select_value_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs matching 'session.*' or '.eventv1.*', plus 'origin' = host/source."""
    df = with_pairs(messages(spark, tables_dir))
    kept = fl.select_pairs(F.col("_pairs"), SELECTED_GLOBS)
    origin = template.render(ORIGIN_TEMPLATE, template.MessageResolver(F.col("_pairs")))
    return df.select("seq", fl.set_pair(kept, "origin", origin).alias("pairs"))


def rekey_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names matching '.eventv1.*' lose their first 9 characters; renamed pairs win."""
    df = with_pairs(messages(spark, tables_dir))
    return df.select("seq", fl.rekey_pairs(F.col("_pairs"), REKEY_GLOB, REKEY_SHIFT).alias("fields"))


def typed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast 'some-int' to int32 under each on-error policy, in one pass over the table."""
    df = messages(spark, tables_dir).select("seq", fl.field_value(INT_FIELD).alias("_raw"))
    df = df.withColumn("_int", numbers.strict_int32(F.col("_raw")))
    failed = F.col("_raw").isNotNull() & F.col("_int").isNull()
    policies = F.array(*[F.lit(p) for p in ON_ERROR_POLICIES])
    out = df.select(F.explode(policies).alias("policy"), "seq", "_raw", "_int", failed.alias("_failed"))
    out = out.filter(~((F.col("policy") == "drop-message") & F.col("_failed")))
    return out.select(
        "policy",
        "seq",
        F.col("_int").alias("some_int"),
        F.when((F.col("policy") == "fallback-to-string") & F.col("_failed"), F.col("_raw")).alias("some_int_text"),
    )


def fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message to every destination, from one read of the table."""
    dests = F.array(*[F.lit(d) for d in FAN_OUT_DESTINATIONS])
    return messages(spark, tables_dir).select(F.explode(dests).alias("destination"), "seq", "host", "message")


def float_divide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``$(// ${bytes} ${elapsed_ms})`` per message: six-decimal quotient or 'NaN'."""
    df = with_pairs(messages(spark, tables_dir).select("seq", "fields"))
    resolve = template.MessageResolver(F.col("_pairs"))
    a, b = (template.render(t, resolve) for t in DIVIDE_TEMPLATE_ARGS)
    return numbers.with_float_divide(df, a, b, "result").select("seq", "result")


def receive_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receive time as whole epoch seconds and message time as an ISO 8601 string."""
    df = messages(spark, tables_dir)
    return df.select(
        "seq",
        text.epoch_seconds(F.col("received_ts")).alias("received_epoch"),
        text.iso_date(template.message_time()).alias("isodate"),
    )


def format_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat JSON object per message: standard values and current field pairs."""
    df = with_pairs(messages(spark, tables_dir))
    return df.select("seq", text.json_object(template.message_pairs(F.col("_pairs"))).alias("json"))


def source_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp host, program and a tag on messages of one source; tags sorted and distinct."""
    df = messages(spark, tables_dir)
    hit = F.col("source") == F.lit(OVERRIDE_SOURCE)
    tags = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    return df.select(
        "seq",
        F.when(hit, F.lit(OVERRIDE_HOST)).otherwise(F.col("host")).alias("host"),
        F.when(hit, F.lit(OVERRIDE_PROGRAM)).otherwise(F.col("program")).alias("program"),
        F.array_sort(
            F.array_distinct(F.when(hit, F.concat(tags, F.array(F.lit(OVERRIDE_TAG)))).otherwise(tags))
        ).alias("tags"),
    )


# Variant types whose members become fields; objects, arrays and nulls are skipped.
REPEATED_MEMBERS = "spark.sql.variant.allowDuplicateKeys"
SCALAR_VARIANT_TYPES = r"^(STRING|BOOLEAN)\z"


#: Pieces of a JSON text: a string, what may be a number, and all else.
JSON_PIECE = r"""(?s)("[^"\\]*+(?:\\.[^"\\]*+)*+"|[-0-9][-+.0-9eE]*|[^-0-9"]+|.)"""
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def numbers_as_text(json: Column) -> Column:
    """JSON text with every number in quotes, so that a parser keeps it as written."""
    pieces = F.regexp_extract_all(json, F.lit(JSON_PIECE), F.lit(1))
    return F.array_join(F.transform(pieces, lambda p: F.when(p.rlike(JSON_NUMBER), F.concat(F.lit('"'), p, F.lit('"'))).otherwise(p)), "")


def probe_pairs(message: Column) -> Column:
    """Probe return value -> name/value pairs.

    A whole-text JSON object gives one pair per scalar member (a repeated
    member keeps its last value); any other text gives ``MESSAGE`` = text.
    """
    # Alone, the parser takes text after the first value; inside brackets, only
    # one whole value leaves one element, and inside an object one member.
    wrapped = lambda before, after, kind: F.try_parse_json(F.concat(F.lit(before), message, F.lit(after))).try_cast(kind)
    values = wrapped("[", "]", "array<variant>")
    is_object = (
        (F.size(values) == 1)
        & (F.size(wrapped('{"v":', "}", "map<string,variant>")) == 1)
        & F.schema_of_variant(F.get(values, F.lit(0))).startswith("OBJECT")
    )
    members = F.map_entries(F.try_parse_json(numbers_as_text(message)).try_cast("map<string,variant>"))
    scalars = F.filter(members, lambda m: F.schema_of_variant(m["value"]).rlike(SCALAR_VARIANT_TYPES))
    pairs = F.array_sort(F.transform(scalars, lambda m: F.struct(m["key"].alias("name"), m["value"].cast("string").alias("value"))))
    plain = F.array(F.struct(F.lit("MESSAGE").alias("name"), message.alias("value")))
    return F.when(is_object, pairs).otherwise(plain)


def probe_results_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name/value pairs of probe results (messages of program 'app')."""
    df = messages(spark, tables_dir).filter((F.col("program") == PROBE_PROGRAM) & F.col("message").isNotNull())
    # Of a repeated member, the last value counts. The parser takes the setting over when the query is defined.
    before = spark.conf.get(REPEATED_MEMBERS)
    spark.conf.set(REPEATED_MEMBERS, "true")
    try:
        pairs = df.select("seq", F.explode(probe_pairs(F.col("message"))).alias("p"))
    finally:
        spark.conf.set(REPEATED_MEMBERS, before)
    return pairs.select("seq", F.col("p.name").alias("name"), F.col("p.value").alias("value"))


def gource_file_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One activity-visualisation line per message: epoch|host@source|M|host/program/messages."""
    df = messages(spark, tables_dir)
    line = F.concat(
        text.epoch_seconds(template.message_time()).cast("string"),
        F.lit("|"),
        F.coalesce(F.col("host"), F.lit("")),
        F.lit("@"),
        F.coalesce(F.col("source"), F.lit("")),
        F.lit("|M|"),
        F.coalesce(F.col("host"), F.lit("")),
        F.lit("/"),
        F.coalesce(F.col("program"), F.lit("")),
        F.lit("/messages"),
    )
    return df.select("seq", line.alias("line"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views), used to
# test the jobs above against an independent formulation.

# DuckDB: current values of the fields the message jobs read.
CURRENT_FIELD_VALUES_SQL = r"""
WITH pairs AS (
  SELECT m.*, (SELECT list_last(list_filter(m.fields, lambda x: x.name = 'some-int')).value) AS some_int_raw,
         (SELECT list_last(list_filter(m.fields, lambda x: x.name = 'session.user')).value) AS session_user,
         (SELECT list_last(list_filter(m.fields, lambda x: x.name = 'bytes')).value) AS bytes_raw,
         (SELECT list_last(list_filter(m.fields, lambda x: x.name = 'elapsed_ms')).value) AS elapsed_raw
  FROM log_messages m
)
"""

# DuckDB: receive epoch.
RECEIVE_EPOCH_SQL = r"""
SELECT seq, (epoch_us(received_ts) // 1000000)::BIGINT AS received_epoch,
       strftime(coalesce(ts, received_ts) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S+00:00') AS isodate
FROM log_messages"""

# DuckDB: gource file destination.
GOURCE_FILE_DESTINATION_SQL = r"""
SELECT seq, (epoch_us(coalesce(ts, received_ts)) // 1000000)::VARCHAR || '|' || host || '@' || source || '|M|' || host
       || '/' || coalesce(program, '') || '/messages' AS line
FROM log_messages"""

# DuckDB: fan out.
FAN_OUT_SQL = r"""
SELECT d.destination, m.seq, m.host, m.message FROM log_messages m,
  (VALUES ('archive'), ('alerts'), ('feed')) d(destination)"""

# DuckDB: typed fields.
TYPED_FIELDS_SQL = CURRENT_FIELD_VALUES_SQL + r""",
typed AS (
  SELECT seq, some_int_raw,
         CASE WHEN regexp_full_match(some_int_raw, '\s*[+-]?[0-9]+') THEN try_cast(trim(some_int_raw) AS INTEGER) END AS v
  FROM pairs
)
SELECT p.policy, seq, v AS some_int,
       CASE WHEN p.policy = 'fallback-to-string' AND some_int_raw IS NOT NULL AND v IS NULL THEN some_int_raw END AS some_int_text
FROM typed, (VALUES ('drop-message'), ('drop-property'), ('fallback-to-string')) p(policy)
WHERE NOT (p.policy = 'drop-message' AND some_int_raw IS NOT NULL AND v IS NULL)"""

# DuckDB: render template.
RENDER_TEMPLATE_SQL = CURRENT_FIELD_VALUES_SQL + r"""
SELECT seq, coalesce(host, '') || '/' || coalesce(program, '') || ': ' || coalesce(session_user, '') || ' ['
       || coalesce(some_int_raw, '') || '] ' || coalesce(message, '') AS text
FROM pairs"""

# DuckDB: conditional set.
CONDITIONAL_SET_SQL = CURRENT_FIELD_VALUES_SQL + r""",
s1 AS (SELECT seq, host, source, coalesce(session_user, '') AS u FROM pairs),
s2 AS (SELECT seq, host, source, CASE WHEN u = '' THEN host ELSE u END AS u FROM s1)
SELECT seq, u AS out_user, CASE WHEN u = host THEN source END AS out_origin FROM s2"""

# DuckDB: float divide.
FLOAT_DIVIDE_SQL = CURRENT_FIELD_VALUES_SQL + r""",
parsed_args AS (
  SELECT seq,
    CASE WHEN regexp_full_match(coalesce(bytes_raw, ''), '[+-]?[0-9]+(k|M|G|Ki|Mi|Gi)?')
         THEN try_cast(regexp_extract(bytes_raw, '^([+-]?[0-9]+)', 1) AS HUGEINT) *
              CASE regexp_extract(bytes_raw, '(k|M|G|Ki|Mi|Gi)$', 1) WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000
                   WHEN 'G' THEN 1000000000 WHEN 'Ki' THEN 1024 WHEN 'Mi' THEN 1048576 WHEN 'Gi' THEN 1073741824 ELSE 1 END END AS a,
    CASE WHEN regexp_full_match(coalesce(elapsed_raw, ''), '[+-]?[0-9]+(k|M|G|Ki|Mi|Gi)?')
         THEN try_cast(regexp_extract(elapsed_raw, '^([+-]?[0-9]+)', 1) AS HUGEINT) *
              CASE regexp_extract(elapsed_raw, '(k|M|G|Ki|Mi|Gi)$', 1) WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000
                   WHEN 'G' THEN 1000000000 WHEN 'Ki' THEN 1024 WHEN 'Mi' THEN 1048576 WHEN 'Gi' THEN 1073741824 ELSE 1 END END AS b
  FROM pairs
)
SELECT seq, CASE WHEN a IS NULL OR b IS NULL OR b = 0 OR a > 9223372036854775807 OR a < -9223372036854775808
                      OR b > 9223372036854775807 OR b < -9223372036854775808 THEN 'NaN'
                 ELSE printf('%.6f', a::DOUBLE / b::DOUBLE) END AS result
FROM parsed_args"""

# DuckDB: source overrides.
SOURCE_OVERRIDES_SQL = r"""
SELECT seq,
  CASE WHEN source = 's_frames' THEN 'frames-gw' ELSE host END AS host,
  CASE WHEN source = 's_frames' THEN 'relay' ELSE program END AS program,
  list_sort(list_distinct(CASE WHEN source = 's_frames' THEN list_append(coalesce(tags, []), 'relayed') ELSE coalesce(tags, []) END)) AS tags
FROM log_messages"""
