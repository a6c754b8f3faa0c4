"""Parsing jobs: grok rules over the message table and the reports built on them.

Every job reads ``log_messages`` (and the rule and pattern catalogues) from a
tables folder and returns a DataFrame. Rules are compiled before any message
is read, so an undefined or cyclic pattern fails the job at definition time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.fields import current_pairs, merge_pairs
from logweave.functions.text import little_endian_bytes
from logweave.operators import grok
from logweave.operators.catalogue import first_rules, line_rules
from logweave.operators.partitioning import TopicPartitions, assign_partitions, crc_key
from logweave.sources.tables import read_table

EDGE_RULES = "edge"
PARSED_TOPIC = "logs.parsed"
UNMATCHED_ROUTE = "unmatched"

# The single-pattern extraction job's expression.
ACCESS_LINE_PATTERN = '%{V4ADDR:client.ip} "%{REQLINE:request}" %{DIGITS:status}'
# Rule set and user pattern of the custom-pattern job; the user pattern
# replaces the directory's definition of the same name.
CUSTOM_RULES = "tiny"
CUSTOM_PATTERNS = {"LETTERS": "[a-z]+"}


def rule_set(spark: SparkSession, tables_dir: str, name: str = EDGE_RULES, custom: dict[str, str] | None = None) -> grok.RuleSet:
    return grok.RuleSet.from_tables(
        read_table(spark, tables_dir, "grok_rules"), read_table(spark, tables_dir, "pattern_lines"), name, custom
    )


def parsed_messages(spark: SparkSession, tables_dir: str, with_captures: bool = True) -> DataFrame:
    """``log_messages`` with ``rule_order``, ``rule_tags`` and ``captures`` of the edge rules."""
    rules = rule_set(spark, tables_dir)
    return rules.annotate(read_table(spark, tables_dir, "log_messages"), with_captures=with_captures)


def sorted_tags(tags, extra) -> F.Column:
    base = F.coalesce(tags, F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.concat(base, extra)))


# ---------------------------------------------------------------------------
# Queue export


def kafka_records(parsed: DataFrame, partitions: TopicPartitions) -> DataFrame:
    """One queue record per parsed message, keyed by CRC-32 of the host."""
    keyed = parsed.select(
        "seq",
        F.lit(partitions.topic).alias("topic"),
        crc_key(F.col("host")).alias("key_crc"),
        "rule_order",
        sorted_tags(F.col("tags"), F.col("rule_tags")).alias("tags"),
        F.coalesce(F.col("message"), F.lit("")).alias("payload"),
    )
    assigned = partitions.assign(keyed, F.col("key_crc"))
    return assigned.select(
        "seq", "topic", "key_crc", F.col("partition").cast("int").alias("partition"), "rule_order", "tags", "payload", "chosen_available"
    )


#: Topics of parsed messages: for rules with the tag 'auth', for rules with other tags, and for all others.
AUTH_TAG, AUTH_TOPIC, UNPARSED_TOPIC = "auth", "audit", "logs.raw"


def records_by_rule(parsed: DataFrame, partition_status: DataFrame) -> DataFrame:
    """One keyed queue record per parsed message, for the topic that the tags of its winning rule choose."""
    topic = (
        F.when(F.array_contains("rule_tags", AUTH_TAG), AUTH_TOPIC).when(F.size("rule_tags") > 0, PARSED_TOPIC).otherwise(UNPARSED_TOPIC)
    )
    value = F.coalesce("message", F.lit("")).alias("value")
    keyed = parsed.select("seq", topic.alias("topic"), crc_key(F.col("host")).alias("crc"), value)
    assigned = assign_partitions(keyed, partition_status, {AUTH_TOPIC, PARSED_TOPIC, UNPARSED_TOPIC}, F.col("crc"))
    return assigned.select("seq", "topic", "partition", little_endian_bytes(F.col("crc")).alias("key"), "value")


def grok_kafka_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every message with the edge rules and build one queue record per message.

    Records go to topic 'logs.parsed'; the key is the CRC-32 of the host and the
    partition is ``key mod n`` stepped forward past unavailable partitions.
    Redelivered copies stay as separate records.
    """
    parsed = parsed_messages(spark, tables_dir, with_captures=False)
    partitions = TopicPartitions(read_table(spark, tables_dir, "partition_status"), PARSED_TOPIC)
    return kafka_records(parsed, partitions).drop("chosen_available")


def partition_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per partition of the parsed-message topic, including empty partitions."""
    status = read_table(spark, tables_dir, "partition_status")
    partitions = TopicPartitions(status, PARSED_TOPIC)
    messages = read_table(spark, tables_dir, "log_messages").select("host")
    counts = (
        partitions.assign(messages, crc_key(F.col("host")))
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    topic = status.filter(F.col("topic") == PARSED_TOPIC).dropDuplicates(["partition"])
    return topic.join(F.broadcast(counts), "partition", "left").select(
        F.col("partition").cast("int"), "available", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


# ---------------------------------------------------------------------------
# Enrichment and reports


def grok_file_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the winning edge rule's captures into each message's fields and add its tags."""
    parsed = parsed_messages(spark, tables_dir)
    return parsed.select(
        "seq",
        "rule_order",
        merge_pairs(current_pairs("fields"), F.col("captures")).alias("fields"),
        sorted_tags(F.col("tags"), F.col("rule_tags")).alias("tags"),
    )


def rule_hits_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per host and first-matching edge rule (NULL rule = unmatched)."""
    parsed = parsed_messages(spark, tables_dir, with_captures=False)
    return parsed.groupBy("host", "rule_order").agg(F.count(F.lit(1)).alias("n"))


def unmatched_lines_by_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per program, the messages no edge rule matched: count, empty count, smallest example."""
    parsed = parsed_messages(spark, tables_dir, with_captures=False)
    unmatched = parsed.filter(F.col("rule_order").isNull())
    empty = F.col("message").isNull() | (F.col("message") == "")
    return unmatched.groupBy("program").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(empty).alias("n_empty"),
        F.min(F.when(~empty, F.col("message"))).alias("example"),
    )


def http_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request rows from access-log lines (edge rule 30), with their time of arrival."""
    parsed = parsed_messages(spark, tables_dir).filter(F.col("rule_order") == 30)
    cap = F.col("captures")
    request = F.split(F.try_element_at(cap, F.lit("request")), " ")
    return parsed.select(
        "seq",
        "received_ts",
        "host",
        F.try_element_at(cap, F.lit("client.ip")).alias("client_ip"),
        F.try_element_at(request, F.lit(1)).alias("method"),
        F.try_element_at(request, F.lit(2)).alias("path"),
        F.try_element_at(cap, F.lit("status")).try_cast("int").alias("status"),
        F.try_element_at(cap, F.lit("bytes")).try_cast("bigint").alias("bytes"),
        F.try_element_at(cap, F.lit("elapsed_ms")).try_cast("bigint").alias("elapsed_ms"),
    )


def http_fields_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request rows from access-log lines."""
    return http_requests(spark, tables_dir).drop("received_ts")


def auth_failures_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed password logins per client address (edge rule 20)."""
    parsed = parsed_messages(spark, tables_dir).filter(F.col("rule_order") == 20)
    rows = parsed.select(
        "seq",
        "received_ts",
        F.try_element_at("captures", F.lit("client.ip")).alias("client_ip"),
        F.try_element_at("captures", F.lit("user")).alias("user"),
    )
    return rows.groupBy("client_ip").agg(
        F.count_distinct("seq").alias("n_failures"),
        F.count_distinct("user").alias("n_users"),
        F.min("received_ts").alias("first_seen"),
        F.max("received_ts").alias("last_seen"),
    )


def tag_routed_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per route and message: each distinct tag of the winning rule, else 'unmatched'."""
    parsed = parsed_messages(spark, tables_dir, with_captures=False)
    tags = F.array_distinct(F.col("rule_tags"))
    routes = F.when(F.size(tags) > 0, tags).otherwise(F.array(F.lit(UNMATCHED_ROUTE)))
    return parsed.select(F.explode(routes).alias("route"), "seq", "message")


def grok_custom_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse with the 'tiny' rule set after registering user patterns over the directory."""
    rules = rule_set(spark, tables_dir, CUSTOM_RULES, CUSTOM_PATTERNS)
    parsed = rules.annotate(read_table(spark, tables_dir, "log_messages"))
    return parsed.select("seq", "rule_order", "captures")


def grok_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures of one access-line pattern for every message that contains a match."""
    dictionary = grok.dictionary_from_lines(read_table(spark, tables_dir, "pattern_lines"))
    messages = read_table(spark, tables_dir, "log_messages")
    return grok.grok_extract(messages, ACCESS_LINE_PATTERN, dictionary).select("seq", "captures")


def grok_pattern_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The effective pattern dictionary of the pattern directory."""
    return grok.pattern_dictionary(read_table(spark, tables_dir, "pattern_lines"))


def grok_pattern_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reachable names, chain depth and status (ok, undefined, cycle) per pattern name."""
    return grok.pattern_expansion(read_table(spark, tables_dir, "pattern_lines"))


def grok_catalogue_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse messages with a rule per kind of line in the document store, the first match winning.

    The catalogue grows with the store, so its rules are looked up rather than tried one by one.
    """
    rules = line_rules(read_table(spark, tables_dir, "stored_documents"), "doc_id", "MESSAGE")
    messages = read_table(spark, tables_dir, "log_messages").select("seq", "message")
    return first_rules(messages, rules).select("seq", "rule_id", "numbers")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views), used to
# test the jobs above against an independent formulation.

# DuckDB: expand the edge rules with a recursive CTE and match every message.
EDGE_RULE_MATCH_SQL = r"""
WITH RECURSIVE
pattern_text AS (
  SELECT file_name, line_no, regexp_replace(line, '\s+$', '') AS t FROM pattern_lines
),
pattern_defs AS (
  SELECT regexp_extract(t, '^(\S+)', 1) AS name, regexp_extract(t, '^\S+\s+(.*)$', 1) AS rx, file_name, line_no
  FROM pattern_text WHERE t <> '' AND NOT starts_with(t, '#')
),
dict AS (
  SELECT name, regexp_replace(rx, '%\{(\w+)(:[^}]*)?\}', '(?:%<\1>)', 'g') AS body
  FROM pattern_defs WHERE rx <> '' AND name <> ''
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY file_name DESC, line_no DESC) = 1
),
expanded(rule_order, rx, depth) AS (
  SELECT rule_order, regexp_replace(pattern, '%\{(\w+)(:[^}]*)?\}', '(%<\1>)', 'g'), 0
  FROM grok_rules WHERE rule_set = 'edge'
  UNION ALL
  SELECT e.rule_order, replace(e.rx, '%<' || d.name || '>', d.body), e.depth + 1
  FROM expanded e JOIN dict d ON d.name = regexp_extract(e.rx, '%<(\w+)>', 1)
  WHERE e.depth < 100
),
edge_rules AS (SELECT rule_order, rx FROM expanded WHERE NOT contains(rx, '%<')),
parsed AS (
  SELECT m.*, (SELECT min(r.rule_order) FROM edge_rules r
               WHERE regexp_matches(coalesce(m.message, ''), r.rx)) AS rule_order
  FROM log_messages m
)
"""

# DuckDB: rule hits per host.
RULE_HITS_PER_HOST_SQL = EDGE_RULE_MATCH_SQL + r"""SELECT host, rule_order, count(*) AS n FROM parsed GROUP BY host, rule_order"""

# DuckDB: unmatched lines by program.
UNMATCHED_LINES_BY_PROGRAM_SQL = EDGE_RULE_MATCH_SQL + r"""
SELECT program, count(*) AS n,
       count(*) FILTER (WHERE message IS NULL OR message = '') AS n_empty,
       min(message) FILTER (WHERE message <> '') AS example
FROM parsed WHERE rule_order IS NULL GROUP BY program"""

# DuckDB: http fields typed.
HTTP_FIELDS_TYPED_SQL = EDGE_RULE_MATCH_SQL + r""",
caps AS (
  SELECT p.seq, p.host, regexp_extract(coalesce(p.message,''), r.rx, 1) AS client_ip,
         regexp_extract(coalesce(p.message,''), r.rx, 2) AS request,
         regexp_extract(coalesce(p.message,''), r.rx, 3) AS status,
         regexp_extract(coalesce(p.message,''), r.rx, 4) AS bytes,
         regexp_extract(coalesce(p.message,''), r.rx, 5) AS elapsed_ms
  FROM parsed p JOIN edge_rules r ON r.rule_order = p.rule_order WHERE p.rule_order = 30
)
SELECT seq, host, client_ip, split_part(request, ' ', 1) AS method,
       nullif(split_part(request, ' ', 2), '') AS path,
       try_cast(status AS INTEGER) AS status, try_cast(bytes AS BIGINT) AS bytes,
       try_cast(elapsed_ms AS BIGINT) AS elapsed_ms
FROM caps"""

# DuckDB: auth failures by client.
AUTH_FAILURES_BY_CLIENT_SQL = EDGE_RULE_MATCH_SQL + r""",
caps AS (
  SELECT p.seq, p.received_ts, regexp_extract(coalesce(p.message,''), r.rx, 2) AS client_ip,
         regexp_extract(coalesce(p.message,''), r.rx, 1) AS usr
  FROM parsed p JOIN edge_rules r ON r.rule_order = p.rule_order WHERE p.rule_order = 20
)
SELECT client_ip, count(DISTINCT seq) AS n_failures, count(DISTINCT usr) AS n_users,
       min(received_ts) AS first_seen, max(received_ts) AS last_seen
FROM caps GROUP BY client_ip"""

# DuckDB: tag routed outputs.
TAG_ROUTED_OUTPUTS_SQL = EDGE_RULE_MATCH_SQL + r""",
rule_tags AS (SELECT rule_order, list_distinct(tags) AS tags FROM grok_rules WHERE rule_set = 'edge'),
routed AS (
  SELECT p.seq, p.message,
         CASE WHEN len(coalesce(t.tags, [])) > 0 THEN t.tags ELSE ['unmatched'] END AS routes
  FROM parsed p LEFT JOIN rule_tags t ON t.rule_order = p.rule_order
)
SELECT unnest(routes) AS route, seq, message FROM routed"""

# DuckDB: the effective pattern dictionary.
PATTERN_DICTIONARY_SQL = r"""
WITH RECURSIVE
pattern_text AS (
  SELECT file_name, line_no, regexp_replace(line, '\s+$', '') AS t FROM pattern_lines
),
pattern_defs AS (
  SELECT regexp_extract(t, '^(\S+)', 1) AS name, regexp_extract(t, '^\S+\s+(.*)$', 1) AS regex, file_name, line_no
  FROM pattern_text WHERE t <> '' AND NOT starts_with(t, '#')
),
dict AS (
  SELECT name, regex, file_name, line_no FROM pattern_defs WHERE regex <> '' AND name <> ''
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY file_name DESC, line_no DESC) = 1
)
"""

# DuckDB: grok pattern directory.
GROK_PATTERN_DIRECTORY_SQL = PATTERN_DICTIONARY_SQL + r"""SELECT name, regex, file_name, line_no FROM dict"""

# DuckDB: grok pattern expansion.
GROK_PATTERN_EXPANSION_SQL = PATTERN_DICTIONARY_SQL + r""",
edges AS (
  SELECT DISTINCT name AS src, unnest(regexp_extract_all(regex, '%\{([A-Za-z0-9_]+)(?::[^}]*)?\}', 1)) AS dst FROM dict
),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
),
cyclic AS (SELECT DISTINCT src AS name FROM reach WHERE src = dst),
summary AS (
  SELECT src AS name, list_sort(list(DISTINCT dst)) AS refs,
         bool_or(dst IN (SELECT name FROM cyclic)) AS has_cycle,
         bool_or(dst NOT IN (SELECT name FROM dict)) AS has_undefined
  FROM reach GROUP BY src
),
ok_names AS (
  SELECT d.name FROM dict d LEFT JOIN summary s ON s.name = d.name
  WHERE NOT coalesce(s.has_cycle, false) AND NOT coalesce(s.has_undefined, false)
),
paths(src, dst, len) AS (
  SELECT e.src, e.dst, 1 FROM edges e JOIN ok_names o ON o.name = e.src
  UNION
  SELECT p.src, e.dst, p.len + 1 FROM paths p JOIN edges e ON e.src = p.dst
),
depths AS (SELECT src AS name, max(len) AS depth FROM paths GROUP BY src)
SELECT d.name,
       CASE WHEN coalesce(s.has_cycle, false) THEN 'cycle' WHEN coalesce(s.has_undefined, false) THEN 'undefined' ELSE 'ok' END AS status,
       CASE WHEN NOT coalesce(s.has_cycle, false) AND NOT coalesce(s.has_undefined, false) THEN coalesce(dp.depth, 0) END::INTEGER AS depth,
       coalesce(s.refs, []::VARCHAR[]) AS refs
FROM dict d LEFT JOIN summary s ON s.name = d.name LEFT JOIN depths dp ON dp.name = d.name"""

# DuckDB: the first rule of the line catalogue in each message, every rule tried on every kind of message.
GROK_CATALOGUE_PARSE_SQL = r"""
WITH rules AS (
  SELECT regexp_replace("MESSAGE", '[0-9]+', '0', 'g') AS rule, min(doc_id) AS rule_id FROM stored_documents WHERE "MESSAGE" <> '' GROUP BY 1
),
shaped AS (SELECT seq, coalesce(message, '') AS message, regexp_replace(coalesce(message, ''), '[0-9]+', '0', 'g') AS shape FROM log_messages),
firsts AS (
  SELECT s.shape, min(r.rule_id) AS rule_id, arg_min(r.rule, r.rule_id) AS rule
  FROM (SELECT DISTINCT shape FROM shaped) s JOIN rules r ON contains(s.shape, r.rule) GROUP BY 1
),
places AS (
  SELECT shape, rule_id, len(regexp_extract_all(split_part(shape, rule, 1), '0')) AS skip, len(regexp_extract_all(rule, '0')) AS n FROM firsts
)
SELECT s.seq, p.rule_id,
       CASE WHEN p.rule_id IS NULL THEN []::VARCHAR[] ELSE regexp_extract_all(s.message, '[0-9]+')[p.skip + 1 : p.skip + p.n] END AS numbers
FROM shaped s LEFT JOIN places p ON p.shape = s.shape"""
