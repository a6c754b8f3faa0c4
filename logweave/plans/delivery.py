"""Delivery payloads: queue records, bulk index requests, Atom feeds, frames and
activity-visualisation logs.

Each job builds its payload table with DataFrame operations; thin writers in
``logweave.sinks`` put the table on storage. Order-dependent jobs use
``with_ordinal`` (exact arrival numbers without a single-task window) or a
top-N window that Spark limits per partition before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions import fields as fl
from logweave.functions import template, text
from logweave.functions.color import golden_ratio_color
from logweave.operators.ordinal import with_ordinal
from logweave.operators.partitioning import TopicPartitions, assign_partitions, crc_key, retry_stable_random_key
from logweave.plans import messages as msg
from logweave.plans.parsing import parsed_messages
from logweave.session import temporary_folder
from logweave.sinks.queue import deliver, landed_records
from logweave.sources.tables import read_table

ARRIVAL_ORDER = ["received_ts", "seq"]

# Queue export of JSON event envelopes.
RAW_TOPIC = "logs.raw"
EVENT_PREFIX = ".eventv1."
PARTITION_SEED = "logs.raw"
ENVELOPE_ASSIGNMENTS = [
    (".eventv1.host", "${HOST}", None),
    (".eventv1.@version", "1", None),
    (".eventv1.@timestamp", "${ISODATE}", ("${.eventv1.@timestamp}", "")),
    (".eventv1.message", "${MESSAGE}", ("${.eventv1.message}", "")),
    (".eventv1.type", "generic", ("${.eventv1.type}", "")),
]

# Partition keys by CRC-32 of a template, without failover.
CRC_TEMPLATE_TOPIC = "audit"
CRC_TEMPLATE = "${HOST}/${PROGRAM}"

# Bulk index requests.
BULK_SIZE = 100
BULK_PATH = "/logs/message/_bulk"
BULK_ACTION = '\n{"create":null}\n'

# Atom feed per host.
FEED_SIZE = 100
FEED_TITLE = "Log feed"
FEED_LINK = "http://feeds.example:8192/"

# Outgoing frames.
PUSH_CONSUMERS = ["c0", "c1", "c2"]
PUBLISH_SUBSCRIBERS = [("all", ""), ("auth", "Accepted "), ("net", "10.")]


# ---------------------------------------------------------------------------
# Queue records


def logstash_kafka_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON event envelope per message, sent to 'logs.raw' on a retry-stable random partition."""
    df = msg.messages(spark, tables_dir).withColumn("_pairs", fl.current_pairs("fields"))
    df = msg.apply_assignments(df, "_pairs", ENVELOPE_ASSIGNMENTS)
    envelope = fl.rekey_pairs(fl.select_pairs(F.col("_pairs"), [EVENT_PREFIX + "*"]), EVENT_PREFIX + "*", len(EVENT_PREFIX))
    records = df.select("seq", F.lit(RAW_TOPIC).alias("topic"), text.json_object(envelope).alias("value"))
    partitions = TopicPartitions(read_table(spark, tables_dir, "partition_status"), RAW_TOPIC)
    assigned = partitions.assign(records, retry_stable_random_key(PARTITION_SEED, F.col("seq")))
    return assigned.select("seq", "topic", F.col("partition").cast("int"), "value")


def partition_by_crc32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRC-32 key of '${HOST}/${PROGRAM}', its little-endian bytes and target partition."""
    from logweave.functions import template

    status = read_table(spark, tables_dir, "partition_status")
    n = status.filter(F.col("topic") == CRC_TEMPLATE_TOPIC).select("partition").distinct().count()
    if n == 0:
        raise ValueError(f"topic {CRC_TEMPLATE_TOPIC!r} has no partitions")
    df = msg.messages(spark, tables_dir).select("seq", "host", "program", "source", "message", "fields", "ts", "received_ts")
    keyed = df.select("seq", crc_key(template.render(CRC_TEMPLATE)).alias("key_crc"))
    return keyed.select(
        "seq",
        "key_crc",
        text.little_endian_bytes(F.col("key_crc")).alias("key_bytes"),
        F.pmod(F.col("key_crc"), F.lit(n)).cast("int").alias("target"),
    )


@dataclass(frozen=True)
class QueueDestination:
    """A topic, and templates of what is sent there and of what decides on the partition."""

    topic: str
    payload: str = "$MESSAGE"
    partition: str = "${HOST}"

    def __post_init__(self):
        if not self.topic:
            raise ValueError("a queue destination needs a topic")


QUEUE_DESTINATIONS = {
    "search": QueueDestination(
        "logs.parsed", '$(format-json --scope nv-pairs --pair @timestamp="${ISODATE}")', "${HOST}/${PROGRAM}"
    ),
    "audit": QueueDestination("audit", partition="${session.user}"),
    "rates": QueueDestination("logs.raw", "${HOST} $(// ${bytes} ${elapsed_ms})", "${HOST}"),
}


def kafka_destinations_export(
    spark: SparkSession, tables_dir: str, destinations: dict[str, QueueDestination] = QUEUE_DESTINATIONS
) -> DataFrame:
    """One keyed queue record per destination and message, from a single read of the messages."""
    df = msg.with_pairs(msg.messages(spark, tables_dir))
    names = template.MessageResolver(F.col("_pairs"))
    records = F.array(*(
        F.struct(
            F.lit(name).alias("destination"),
            F.lit(to.topic).alias("topic"),
            crc_key(template.render(to.partition, names)).alias("crc"),
            template.render(to.payload, names).alias("value"),
        )
        for name, to in destinations.items()
    ))
    keyed = df.select("seq", F.explode(records).alias("r")).select("seq", "r.*")
    status = read_table(spark, tables_dir, "partition_status")
    assigned = assign_partitions(keyed, status, {to.topic for to in destinations.values()}, F.col("crc"))
    return assigned.select("destination", "seq", "topic", "partition", text.little_endian_bytes(F.col("crc")).alias("key"), "value")


def queue_records(spark: SparkSession, tables_dir: str, topic: str = RAW_TOPIC) -> DataFrame:
    """Every message as a record of an empty topic, with its place there and whether that is ``available``.

    The key is the CRC-32 of the host. Offsets follow the order of arrival, and
    are known before anything is sent, so a repeated task sends the same again.
    """
    keyed = msg.messages(spark, tables_dir).select(
        "seq", "received_ts", F.lit(topic).alias("topic"), crc_key(F.col("host")).alias("crc"), F.coalesce("message", F.lit("")).alias("value")
    )
    assigned = TopicPartitions(read_table(spark, tables_dir, "partition_status"), topic).assign(keyed, F.col("crc"))
    numbered = with_ordinal(assigned, ARRIVAL_ORDER, arrival_second(), keys=["partition"], name="offset")
    key = text.little_endian_bytes(F.col("crc")).alias("key")
    return numbered.select("topic", "partition", F.col("offset").cast("bigint"), "seq", key, "value", F.col("chosen_available").alias("available"))


def queue_sync_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver every message to its queue topic, await the acknowledgements, and return what landed."""
    folder = temporary_folder(spark, "topic")
    deliver(queue_records(spark, tables_dir), folder)
    return landed_records(spark, folder)


def partition_failover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, the partition used for each hashed target after failover."""
    from logweave.operators.partitioning import failover_remap

    return failover_remap(read_table(spark, tables_dir, "partition_status")).select(
        "topic", F.col("target").cast("int"), "partition"
    )


def arrival_second() -> F.Column:
    """The second a message arrived in: slices of the arrival order."""
    return F.unix_seconds("received_ts")


# ---------------------------------------------------------------------------
# Batches and bulk requests


def bulk_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive batches of 100 messages in arrival order; the last holds the rest."""
    df = msg.messages(spark, tables_dir).select("seq", "received_ts")
    numbered = with_ordinal(df, ARRIVAL_ORDER, arrival_second())
    return numbered.select(
        F.floor(F.col("ordinal") / F.lit(BULK_SIZE)).cast("bigint").alias("batch_no"),
        F.pmod(F.col("ordinal"), F.lit(BULK_SIZE)).cast("int").alias("position"),
        "seq",
    )


def bulk_document(df: DataFrame) -> DataFrame:
    """Add ``doc``: the JSON document of a message for the search index."""
    pairs = template.message_pairs(fl.current_pairs("fields"))
    extra = {
        "@timestamp": text.iso_date(F.col("received_ts")),
        "@message": F.coalesce(F.col("message"), F.lit("")),
    }
    return df.withColumn("doc", text.json_object(fl.override_pairs(pairs, extra)))


def elasticsearch_bulk_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-create request bodies of 100 documents each, in arrival order."""
    raw = msg.messages(spark, tables_dir).select("seq", "received_ts", "host", "program", "source", "message", "fields")
    numbered = bulk_document(with_ordinal(raw, ARRIVAL_ORDER, arrival_second()))
    return bulk_requests(numbered)


def bulk_requests(numbered: DataFrame, first_batch: int = 0) -> DataFrame:
    """Request bodies of up to 100 documents each, from documents with their ``ordinal``; numbered from ``first_batch``."""
    batched = numbered.select(
        (F.floor(F.col("ordinal") / F.lit(BULK_SIZE)) + first_batch).cast("bigint").alias("batch_no"),
        F.struct(F.col("ordinal"), F.col("doc")).alias("entry"),
    )
    # Every group holds at most BULK_SIZE documents.
    grouped = batched.groupBy("batch_no").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    body = F.concat(
        F.array_join(F.transform("entries", lambda e: F.concat(F.lit(BULK_ACTION), e["doc"])), ""),
        F.lit("\n"),
    )
    return grouped.select("batch_no", F.size("entries").cast("int").alias("n_docs"), F.lit(BULK_PATH).alias("path"), body.alias("body"))


# ---------------------------------------------------------------------------
# Feeds


def newest(rows: DataFrame, key: str, size: int) -> DataFrame:
    """The newest ``size`` rows per key, with ``n_messages`` for the sum of the key's ``n`` and ``entry_id`` for a row's arrival number.

    ``row_number() <= size`` over a descending window is planned as a window
    group limit: each task keeps only its newest ``size`` rows per key before
    the shuffle, so a hot key sends at most ``size`` rows per task. The
    totals come from a partial aggregation.
    """
    latest = Window.partitionBy(key).orderBy(F.col("received_ts").desc(), F.col("seq").desc())
    top = rows.drop("n").withColumn("_rank", F.row_number().over(latest)).filter(F.col("_rank") <= size)
    totals = rows.groupBy(key).agg(F.sum("n").alias("n_messages"))
    return top.join(totals, key).withColumn("entry_id", (F.col("n_messages") - F.col("_rank")).cast("bigint")).drop("_rank")


def feed_messages(messages: DataFrame) -> DataFrame:
    """What feeds need of messages; ``n`` is the number of messages that a row stands for."""
    return messages.select("host", "received_ts", "seq", "program", "message", F.lit(1).cast("bigint").alias("n"))


def feed_last_n(spark: SparkSession, tables_dir: str, size: int = FEED_SIZE) -> DataFrame:
    """The newest ``size`` messages per host with their 0-based arrival numbers."""
    return newest(feed_messages(msg.messages(spark, tables_dir)), "host", size)


def feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_last_n(spark, tables_dir).select("host", "entry_id", "seq", "message")


def atom_documents(kept: DataFrame, key: str, feed_title: F.Column, title: F.Column, description: F.Column) -> DataFrame:
    """One Atom document per key from the rows of ``newest``, oldest first; the three texts are escaped here."""
    entry = F.concat(
        F.lit("<entry>\n <title>"), text.xml_escape(title),
        F.lit("</title>\n <description>"), text.xml_escape(description),
        F.lit("</description>\n <id>"), F.col("entry_id").cast("string"),
        F.lit("</id>\n</entry>\n"),
    )
    grouped = kept.select(key, "n_messages", F.struct("entry_id", entry.alias("entry")).alias("entry")).groupBy(key).agg(
        F.max("n_messages").alias("n_messages"), F.array_sort(F.collect_list("entry")).alias("entries")
    )
    document = F.concat(
        F.lit('<?xml version="1.0"?>\n<feed xmlns="http://www.w3.org/2005/Atom">\n<title>'),
        text.xml_escape(feed_title),
        F.lit("</title><link>" + FEED_LINK + "</link>"),
        F.array_join(F.transform("entries", lambda e: e["entry"]), ""),
        F.lit("</feed>\n"),
    )
    return grouped.select(key, F.col("n_messages").cast("bigint"), document.alias("document"))


def host_feeds(kept: DataFrame) -> DataFrame:
    """Per host, an Atom document of its newest messages."""
    title = F.concat(F.coalesce("host", F.lit("")), F.lit(": "), F.coalesce("program", F.lit("")))
    return atom_documents(kept, "host", F.lit(FEED_TITLE), title, F.coalesce("message", F.lit("")))


def atom_feed_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, an Atom document of its newest 100 messages, oldest first."""
    return host_feeds(feed_last_n(spark, tables_dir))


@dataclass(frozen=True)
class FeedTexts:
    """Templates of a feed's texts, all of them needed; the feed title may name ``${TAG}`` only."""

    feed_title: str
    entry_title: str
    entry_description: str

    def __post_init__(self):
        for name, value in vars(self).items():
            if not value:
                raise ValueError(f"a feed needs {name}")


TAG_FEED = FeedTexts("Log feed: ${TAG}", "${HOST} has a new message for you [${ISODATE}]", "${PROGRAM}: ${MESSAGE}")


def tag_feeds_export(spark: SparkSession, tables_dir: str, texts: FeedTexts = TAG_FEED) -> DataFrame:
    """Per tag of the winning edge rules, an Atom document of the newest 100 messages with it."""
    parsed = parsed_messages(spark, tables_dir, with_captures=False)
    columns = ("host", "program", "source", "message", "fields", "ts", "received_ts", "seq")
    tagged = parsed.select(F.explode(F.array_distinct("rule_tags")).alias("tag"), *columns, F.lit(1).alias("n"))
    feed_title = template.render(texts.feed_title, lambda name: F.col("tag") if name == "TAG" else F.lit(""))
    return atom_documents(
        newest(tagged, "tag", FEED_SIZE), "tag", feed_title, template.render(texts.entry_title), template.render(texts.entry_description)
    )


# ---------------------------------------------------------------------------
# Counters and frames


def running_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-based arrival count of each message within its host."""
    df = msg.messages(spark, tables_dir).select("host", "received_ts", "seq")
    numbered = with_ordinal(df, ARRIVAL_ORDER, arrival_second(), keys=["host"])
    return numbered.select("host", (F.col("ordinal") + 1).cast("bigint").alias("counter"), "seq")


def frames_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames ('${MESSAGE}') for push consumers (round robin) and publish subscribers (prefix)."""
    df = msg.messages(spark, tables_dir).select("seq", "received_ts", F.coalesce("message", F.lit("")).alias("frame"))
    numbered = with_ordinal(df, ARRIVAL_ORDER, arrival_second())
    consumers = F.array(*[F.lit(c) for c in PUSH_CONSUMERS])
    push = numbered.select(
        F.lit("push").alias("mode"),
        F.element_at(consumers, (F.pmod(F.col("ordinal"), F.lit(len(PUSH_CONSUMERS))) + 1).cast("int")).alias("consumer"),
        "seq",
        "frame",
    )
    subs = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(p).alias("prefix")) for n, p in PUBLISH_SUBSCRIBERS])
    matched = F.filter(subs, lambda s: F.startswith(F.col("frame"), s["prefix"]))
    publish = df.select(F.explode(matched).alias("s"), "seq", "frame").select(
        F.lit("publish").alias("mode"), F.col("s.name").alias("consumer"), "seq", "frame"
    )
    return push.unionByName(publish)


# ---------------------------------------------------------------------------
# Activity-visualisation export of stored documents

def date_order() -> list[F.Column]:
    """Document order: DATE ascending with NULL first (code point order), then doc_id."""
    return [F.col("DATE").asc_nulls_first(), F.col("doc_id").asc()]


def date_slice(date: str, doc_id: str) -> F.Column:
    """Slices of the document order: some minutes of dates, or for documents without one the second in which their id was made."""
    undated = F.coalesce(F.col(date), F.lit("")) == ""
    return F.struct(F.col(date).isNotNull(), F.substring(date, 1, 7), F.when(undated, F.substring(doc_id, 1, 8)))


def e(name: str) -> F.Column:
    """A document field rendered for a template: NULL as ''."""
    return F.coalesce(F.col(name), F.lit(""))


def color_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Palette: each distinct HOST ranked by first appearance, coloured by golden-ratio hue steps."""
    docs = read_table(spark, tables_dir, "stored_documents")
    return palette(docs)


def palette(docs: DataFrame) -> DataFrame:
    """Rank colour keys by the (DATE, doc_id) order of their first document."""
    keyed = docs.select(
        F.coalesce("HOST", F.lit("")).alias("color_key"),
        F.struct(F.col("DATE").isNotNull().alias("has_date"), F.col("DATE"), F.col("doc_id")).alias("_first"),
    )
    firsts = keyed.groupBy("color_key").agg(F.min("_first").alias("_first"))
    ranked = with_ordinal(firsts, [F.col("_first")], date_slice("_first.DATE", "_first.doc_id"))
    return ranked.select(
        "color_key",
        (F.col("ordinal") + 1).cast("bigint").alias("rank"),
        golden_ratio_color(F.col("ordinal") + 1).alias("color"),
    )


def gource_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted 'time|user|M|file|colour' lines for the stored documents."""
    docs = read_table(spark, tables_dir, "stored_documents")
    colors = palette(docs).select(F.col("color_key"), "color")
    lines = docs.select(
        "doc_id",
        "DATE",
        F.concat(
            e("DATE"), F.lit("|"),
            e("HOST"), F.lit("@"), e("SOURCE"), F.lit("|M|"),
            e("HOST"), F.lit("/"), e("PROGRAM"), F.lit("/msgs|"),
        ).alias("_line"),
        e("HOST").alias("color_key"),
    )
    joined = lines.join(colors, "color_key", "left")
    numbered = with_ordinal(joined, date_order(), date_slice("DATE", "doc_id"))
    return numbered.select(
        (F.col("ordinal") + 1).cast("bigint").alias("line_no"),
        F.concat(F.col("_line"), F.col("color")).alias("line"),
    )


@dataclass(frozen=True)
class ActivityTexts:
    """Templates of a line's parts; lines are sorted by ``time``, a number, and have no colour without ``color``."""

    time: str = "${UNIXTIME}"
    user: str = "${HOST}@${SOURCE}"
    file: str = "${HOST}/${PROGRAM}/msgs"
    color: str | None = None


LOGIN_ACTIVITY = ActivityTexts(user="${client.ip}", file="${HOST}/${PROGRAM}/${user}", color="${user}")
LOGIN_TAG = "auth"


def activity_lines(messages: DataFrame, texts: ActivityTexts, names: template.MessageResolver) -> DataFrame:
    """Numbered 'time|user|M|file|colour' lines; each new colour key, in the order of the lines, gets the next colour."""
    part = lambda text: template.render(text, names)
    line = F.concat(part(texts.time), F.lit("|"), part(texts.user), F.lit("|M|"), part(texts.file))
    color_key = part(texts.color) if texts.color else F.lit(None).cast("string")
    at = part(texts.time).try_cast("bigint")
    lines = messages.select("seq", at.alias("at"), line.alias("line"), color_key.alias("color_key"))
    if texts.color:
        firsts = lines.groupBy("color_key").agg(F.min(F.struct("at", "seq")).alias("first")).select("color_key", "first.*")
        colors = with_ordinal(firsts, ["at", "seq"], F.col("at"), name="rank")
        colors = colors.select("color_key", F.concat(F.lit("|"), golden_ratio_color(F.col("rank") + 1)).alias("color"))
        lines = lines.join(colors, "color_key").withColumn("line", F.concat("line", "color"))
    numbered = with_ordinal(lines, ["at", "seq"], F.col("at"))
    return numbered.select((F.col("ordinal") + 1).cast("bigint").alias("line_no"), "line")


def gource_login_export(spark: SparkSession, tables_dir: str, texts: ActivityTexts = LOGIN_ACTIVITY) -> DataFrame:
    """Logins as activity lines: which address tried which account where, a colour per account."""
    logins = parsed_messages(spark, tables_dir).where(F.array_contains("rule_tags", LOGIN_TAG)).dropDuplicates(["seq"])
    pairs = fl.merge_pairs(fl.current_pairs("fields"), F.col("captures"))
    return activity_lines(logins.withColumn("_pairs", pairs), texts, template.MessageResolver(F.col("_pairs")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views), used to
# test the jobs above against an independent formulation.

# DuckDB: the failover remap of every topic.
FAILOVER_REMAP_SQL = r"""
WITH status AS (SELECT DISTINCT topic, partition, available FROM partition_status),
remap AS (
  SELECT topic, partition AS target, count(*) OVER (PARTITION BY topic) AS n,
         coalesce(
           min(CASE WHEN available THEN partition END) OVER (PARTITION BY topic ORDER BY partition
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
           min(CASE WHEN available THEN partition END) OVER (PARTITION BY topic),
           (partition + count(*) OVER (PARTITION BY topic) - 1) % count(*) OVER (PARTITION BY topic)
         ) AS chosen
  FROM status
)
"""

# DuckDB: partition failover.
PARTITION_FAILOVER_SQL = FAILOVER_REMAP_SQL + r"""SELECT topic, target, chosen AS partition FROM remap"""

# DuckDB: records that land in the raw topic. CRC-32 is not at hand in SQL, so the hosts' keys are a table of their own.
QUEUE_SYNC_DELIVERY_SQL = FAILOVER_REMAP_SQL + r""",
sent AS (
  SELECT m.*, k.crc, r.topic, r.chosen AS partition
  FROM log_messages m JOIN host_keys k USING (host) JOIN remap r ON r.topic = 'logs.raw' AND r.target = k.crc % r.n
)
SELECT s.topic, s.partition, row_number() OVER (PARTITION BY s.partition ORDER BY s.received_ts, s.seq) - 1 AS "offset", s.seq,
       coalesce(s.message, '') AS value
FROM sent s JOIN status USING (topic, partition) WHERE status.available"""

# DuckDB: bulk batches.
BULK_BATCHES_SQL = r"""
WITH o AS (SELECT seq, row_number() OVER (ORDER BY received_ts, seq) - 1 AS ordinal FROM log_messages)
SELECT (ordinal // 100)::BIGINT AS batch_no, (ordinal % 100)::INTEGER AS position, seq FROM o"""

# DuckDB: running counter.
RUNNING_COUNTER_SQL = r"""
SELECT host, row_number() OVER (PARTITION BY host ORDER BY received_ts, seq) AS counter, seq FROM log_messages"""

# DuckDB: feed last n.
FEED_LAST_N_SQL = r"""
WITH o AS (SELECT host, seq, message, row_number() OVER (PARTITION BY host ORDER BY received_ts, seq) - 1 AS entry_id,
                  count(*) OVER (PARTITION BY host) AS n FROM log_messages)
SELECT host, entry_id, seq, message FROM o WHERE entry_id >= n - 100"""

# DuckDB: frames out.
FRAMES_OUT_SQL = r"""
WITH o AS (SELECT seq, coalesce(message, '') AS frame, row_number() OVER (ORDER BY received_ts, seq) - 1 AS ordinal FROM log_messages),
subs(name, prefix) AS (VALUES ('all', ''), ('auth', 'Accepted '), ('net', '10.'))
SELECT 'push' AS mode, 'c' || (ordinal % 3)::VARCHAR AS consumer, seq, frame FROM o
UNION ALL
SELECT 'publish', s.name, o.seq, o.frame FROM o JOIN subs s ON starts_with(o.frame, s.prefix)"""

# DuckDB: the colour palette of the stored documents.
PALETTE_SQL = r"""
WITH firsts AS (
  SELECT coalesce("HOST", '') AS color_key, min(("DATE" IS NOT NULL, "DATE", doc_id)) AS first_doc
  FROM stored_documents GROUP BY 1
),
ranked AS (SELECT color_key, row_number() OVER (ORDER BY first_doc) AS rank FROM firsts),
hues AS (SELECT *, (rank * 0.618033988749895::DOUBLE) - floor(rank * 0.618033988749895::DOUBLE) AS h FROM ranked),
hsv AS (
  SELECT *, floor(h * 6.0)::INTEGER % 6 AS i, h * 6.0 - floor(h * 6.0) AS f,
         0.95::DOUBLE * (1.0 - 0.95::DOUBLE) AS p FROM hues
),
rgb AS (
  SELECT *, 0.95::DOUBLE * (1.0 - 0.95::DOUBLE * f) AS q, 0.95::DOUBLE * (1.0 - 0.95::DOUBLE * (1.0 - f)) AS t FROM hsv
),
palette AS (
  SELECT color_key, rank,
    printf('%02X%02X%02X',
      floor(255.0 * CASE i WHEN 0 THEN 0.95 WHEN 1 THEN q WHEN 2 THEN p WHEN 3 THEN p WHEN 4 THEN t ELSE 0.95 END)::INTEGER,
      floor(255.0 * CASE i WHEN 0 THEN t WHEN 1 THEN 0.95 WHEN 2 THEN 0.95 WHEN 3 THEN q ELSE p END)::INTEGER,
      floor(255.0 * CASE i WHEN 0 THEN p WHEN 1 THEN p WHEN 2 THEN t WHEN 3 THEN 0.95 WHEN 4 THEN 0.95 ELSE q END)::INTEGER
    ) AS color
  FROM rgb
)
"""

# DuckDB: color by key.
COLOR_BY_KEY_SQL = PALETTE_SQL + r"""SELECT color_key, rank, color FROM palette"""

# DuckDB: gource export.
GOURCE_EXPORT_SQL = PALETTE_SQL + r"""
SELECT row_number() OVER (ORDER BY d."DATE" ASC NULLS FIRST, d.doc_id) AS line_no,
       coalesce(d."DATE", '') || '|' || coalesce(d."HOST", '') || '@' || coalesce(d."SOURCE", '') || '|M|'
       || coalesce(d."HOST", '') || '/' || coalesce(d."PROGRAM", '') || '/msgs|' || p.color AS line
FROM stored_documents d JOIN palette p ON p.color_key = coalesce(d."HOST", '')"""

# DuckDB: atom feed export.
ATOM_FEED_EXPORT_SQL = r"""
WITH o AS (
  SELECT host, program, message, row_number() OVER (PARTITION BY host ORDER BY received_ts, seq) - 1 AS p,
         count(*) OVER (PARTITION BY host) AS n
  FROM log_messages
),
esc AS (
  SELECT host, n, p,
    '<entry>' || chr(10) || ' <title>' ||
      replace(replace(replace(replace(replace(host || ': ' || coalesce(program, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;')
    || '</title>' || chr(10) || ' <description>' ||
      replace(replace(replace(replace(replace(coalesce(message, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;')
    || '</description>' || chr(10) || ' <id>' || p::VARCHAR || '</id>' || chr(10) || '</entry>' || chr(10) AS entry
  FROM o WHERE p >= n - 100
)
SELECT host, max(n)::BIGINT AS n_messages,
  '<?xml version="1.0"?>' || chr(10) || '<feed xmlns="http://www.w3.org/2005/Atom">' || chr(10) || '<title>Log feed</title>'
  || '<link>http://feeds.example:8192/</link>' || string_agg(entry, '' ORDER BY p) || '</feed>' || chr(10) AS document
FROM esc GROUP BY host"""
