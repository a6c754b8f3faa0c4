"""Source jobs: framed payloads, exported documents, process captures,
heartbeats and keyed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions import text
from logweave.operators import state
from logweave.sources import probes
from logweave.sources.tables import read_table

# Heartbeat source: period in seconds, message, program override and tag.
HEARTBEAT_PERIOD_S = 10
HEARTBEAT_MESSAGE = "heartbeat"
HEARTBEAT_PROGRAM = "trigger"
HEARTBEAT_TAG = "heartbeat"
# Ticks generated per chunk, so no array grows with a host's active span.
TICKS_PER_CHUNK = 8640

# Monitor source period in seconds.
MONITOR_PERIOD_S = 10
TOP_PROCESSES = 3


# ---------------------------------------------------------------------------
# Framed payloads and documents


def split_frames(frames: DataFrame) -> DataFrame:
    """One message per non-empty line of each newline-framed payload.

    One trailing '\\r' is dropped from each line; a final terminator starts no
    line; NULL payloads give nothing. ``line_no`` counts kept lines from 1.
    """
    lines = F.filter(
        F.transform(F.split(F.col("payload"), "\n", -1), lambda x: text.strip_final_cr(x)),
        lambda x: x != F.lit(""),
    )
    exploded = frames.filter(F.col("payload").isNotNull()).select(
        "frame_id", "received_ts", "peer", F.posexplode(lines).alias("_pos", "message")
    )
    return exploded.select(
        "frame_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "received_ts", "peer", "message"
    )


def frames_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split received frames into one message per line."""
    return split_frames(read_table(spark, tables_dir, "raw_frames"))


# The latest second that a timestamp, held in microseconds, can express.
LAST_SECOND = (2**63 - 1) // 1_000_000


def project_documents(docs: DataFrame) -> DataFrame:
    """Exported documents on the message schema; absent fields read as ''."""
    seconds = F.when(F.col("DATE").rlike(r"^[0-9]+\z"), F.col("DATE").try_cast("bigint"))
    return docs.select(
        "doc_id",
        F.when(seconds <= LAST_SECOND, F.timestamp_seconds(seconds)).alias("ts"),
        *[F.coalesce(F.col(src), F.lit("")).alias(dst) for src, dst in
          [("HOST", "host"), ("SOURCE", "source"), ("PROGRAM", "program"), ("MESSAGE", "message")]],
    )


def document_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project stored documents onto the message schema (no de-duplication)."""
    return project_documents(read_table(spark, tables_dir, "stored_documents"))


# ---------------------------------------------------------------------------
# Process captures


def parse_process_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per process line of every capture."""
    return probes.process_rows(read_table(spark, tables_dir, "process_listings"))


def monitor_process_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One monitor field per process line and column: '<line>.<name>' = text."""
    runs = probes.process_line_runs(read_table(spark, tables_dir, "process_listings"))
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("name"), F.col(f"{name}_text").alias("value"))
            for name in probes.PROCESS_COLUMNS
        ]
    )
    exploded = runs.select("snapshot_id", "host", "ts", "line_no", F.explode(entries).alias("e"))
    return exploded.select(
        "snapshot_id",
        "host",
        "ts",
        F.concat(F.col("line_no").cast("string"), F.lit("."), F.col("e.name")).alias("field"),
        F.col("e.value").alias("value"),
    )


def snapshot_objects(fields: DataFrame) -> DataFrame:
    """One JSON object per snapshot from its monitor fields (bounded by the capture size)."""
    grouped = fields.groupBy("snapshot_id", "host", "ts").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("field", "value")))).alias("fields")
    )
    return grouped.select("snapshot_id", text.json_object(F.col("fields")).alias("json"))


def capture_totals(listing: F.Column) -> F.Column:
    """Process count, CPU sum and resident-memory sum of one capture, computed within the row."""
    lines = probes.listing_lines(listing)
    procs = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    zero_cpu = F.lit(0).cast("decimal(38,10)")
    cpu = F.aggregate(
        procs, zero_cpu,
        lambda acc, line: (
            acc + F.coalesce(probes.decimal_or_null(F.regexp_extract(line, probes.PROCESS_LINE, 2), "decimal(38,10)"), zero_cpu)
        ).cast("decimal(38,10)"),
    )
    rss = F.aggregate(
        procs, F.lit(0).cast("bigint"),
        lambda acc, line: acc + F.coalesce(probes.integer_or_null(F.regexp_extract(line, probes.PROCESS_LINE, 3)), F.lit(0).cast("bigint")),
    )
    return F.struct(F.size(procs).alias("n_proc"), cpu.alias("cpu"), rss.alias("rss"))


def window_captures(listings: DataFrame) -> DataFrame:
    """Every successful capture with its host, 10-second window and totals."""
    captured = F.struct("ts", "snapshot_id", capture_totals(F.col("listing")).alias("totals"))
    return listings.filter(F.col("listing").isNotNull()).select(
        "host", text.floor_to_seconds(F.col("ts"), MONITOR_PERIOD_S).alias("window_start"), captured.alias("capture")
    )


def latest_captures(captures: DataFrame) -> DataFrame:
    """The latest capture of each host and window."""
    return captures.groupBy("host", "window_start").agg(F.max("capture").alias("capture"))


def snapshot_totals(latest: DataFrame) -> DataFrame:
    return latest.select(
        "host",
        "window_start",
        F.col("capture.snapshot_id").alias("snapshot_id"),
        F.col("capture.totals.n_proc").cast("int").alias("n_proc"),
        F.col("capture.totals.cpu").cast("double").alias("cpu_total"),
        F.col("capture.totals.rss").cast("bigint").alias("rss_total"),
    )


def monitor_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and 10-second window, totals of the latest successful capture.

    Each capture's totals are computed inside its row, so the job needs a
    single aggregation (partial in every task) that keeps the latest capture
    per host and window.
    """
    return snapshot_totals(latest_captures(window_captures(read_table(spark, tables_dir, "process_listings"))))


def process_top_cpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three processes using the most CPU in every capture."""
    rows = probes.process_rows(read_table(spark, tables_dir, "process_listings")).filter(F.col("cpu").isNotNull())
    order = Window.partitionBy("snapshot_id").orderBy(F.col("cpu").desc(), F.col("pid").asc(), F.col("line_no").asc())
    ranked = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP_PROCESSES)
    return ranked.select("snapshot_id", "host", F.col("rank").cast("int"), "pid", "cpu", "cmd")


def process_memory_by_command(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples, peak resident memory and total CPU per host, hour and command name."""
    runs = probes.process_line_runs(read_table(spark, tables_dir, "process_listings"))
    rows = runs.select(
        "host",
        text.floor_to_seconds(F.col("ts"), 3600).alias("hour"),
        F.regexp_extract("cmd_text", r"^([^ ]*)", 1).alias("command"),
        probes.integer_or_null(F.col("rss_text")).alias("rss"),
        probes.decimal_or_null(F.col("cpu_text"), "decimal(38,10)").alias("cpu"),
    )
    out = rows.groupBy("host", "hour", "command").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.max("rss").alias("max_rss"),
        F.sum("cpu").alias("_cpu"),
    )
    return out.select(
        "host", "hour", "command", "n_samples", "max_rss",
        F.coalesce(F.col("_cpu").cast("double"), F.lit(0.0)).alias("cpu_sum"),
    )


# ---------------------------------------------------------------------------
# Heartbeats


def heartbeat_columns() -> list[F.Column]:
    """What every heartbeat says."""
    return [
        F.lit(HEARTBEAT_MESSAGE).alias("message"), F.lit(HEARTBEAT_PROGRAM).alias("program"), F.array(F.lit(HEARTBEAT_TAG)).alias("tags")
    ]


def heartbeat_ticks(spans: DataFrame, period_s: int = HEARTBEAT_PERIOD_S) -> DataFrame:
    """Ticks first + k * period (k >= 1, tick <= last) for rows of (host, first, last).

    Ticks are generated in chunks of at most ``TICKS_PER_CHUNK`` so that no
    array grows with the length of a host's activity.
    """
    period_us = (period_s if period_s > 0 else 10) * 1_000_000
    n = F.floor((F.unix_micros("last") - F.unix_micros("first")) / F.lit(period_us)).cast("bigint")
    with_n = spans.withColumn("_n", n).filter(F.col("_n") >= 1)
    chunks = with_n.select(
        "host", "first", "_n",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / F.lit(TICKS_PER_CHUNK)).cast("bigint"))).alias("_c"),
    )
    # Spread by an explicit count: few spans would otherwise stay in one task, with all their ticks.
    tasks = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ks = chunks.repartition(tasks, "host", "_c").select(
        "host", "first",
        F.explode(
            F.sequence(
                F.col("_c") * F.lit(TICKS_PER_CHUNK) + F.lit(1),
                F.least((F.col("_c") + F.lit(1)) * F.lit(TICKS_PER_CHUNK), F.col("_n")),
            )
        ).alias("_k"),
    )
    return ks.select(
        "host",
        F.timestamp_micros(F.unix_micros("first") + F.col("_k") * F.lit(period_us)).alias("tick_ts"),
        *heartbeat_columns(),
    )


def heartbeat_file_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A heartbeat message every 10 s over each host's active span."""
    msgs = read_table(spark, tables_dir, "log_messages")
    spans = msgs.groupBy("host").agg(F.min("received_ts").alias("first"), F.max("received_ts").alias("last"))
    return heartbeat_ticks(spans)


# ---------------------------------------------------------------------------
# Keyed state


def state_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state: the last write of every key."""
    return state.final_state(read_table(spark, tables_dir, "state_ops"))


def state_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every read answered with the latest earlier write to its key, or ''."""
    return state.answer_reads(read_table(spark, tables_dir, "state_ops"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views), used to
# test the jobs above against an independent formulation.

# DuckDB: frames ingest.
FRAMES_INGEST_SQL = r"""
WITH framed AS (
  SELECT frame_id, received_ts, peer,
         list_filter(list_transform(string_split(payload, chr(10)),
                                    lambda x: CASE WHEN ends_with(x, chr(13)) THEN x[:-2] ELSE x END),
                     lambda x: x <> '') AS lines
  FROM raw_frames WHERE payload IS NOT NULL
)
SELECT frame_id, unnest(range(1, len(lines) + 1))::INTEGER AS line_no, received_ts, peer, unnest(lines) AS message
FROM framed"""

# DuckDB: document ingest.
DOCUMENT_INGEST_SQL = r"""
SELECT doc_id, CASE WHEN regexp_full_match(coalesce("DATE", ''), '[0-9]{1,12}') THEN to_timestamp("DATE"::BIGINT) END AS ts,
       coalesce("HOST", '') AS host, coalesce("SOURCE", '') AS source, coalesce("PROGRAM", '') AS program,
       coalesce("MESSAGE", '') AS message
FROM stored_documents"""

# DuckDB: state set.
STATE_SET_SQL = r"""
SELECT k, arg_max(v, (ts, seq)) AS v, max(ts) AS ts, arg_max(seq, (ts, seq)) AS seq
FROM (SELECT DISTINCT * FROM state_ops WHERE v IS NOT NULL) GROUP BY k"""

# DuckDB: state get.
STATE_GET_SQL = r"""
WITH o AS (
  SELECT seq, k, v, last(v IGNORE NULLS) OVER (PARTITION BY k ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM state_ops
)
SELECT seq, k, coalesce(prev, '') AS value FROM o WHERE v IS NULL"""

# DuckDB: heartbeat file export.
HEARTBEAT_FILE_EXPORT_SQL = r"""
WITH spans AS (SELECT host, min(received_ts) AS f, max(received_ts) AS l FROM log_messages GROUP BY host),
ticks AS (SELECT host, f + to_microseconds(k * 10000000) AS tick_ts, l FROM spans,
          LATERAL (SELECT unnest(range(1, ((epoch_us(l) - epoch_us(f)) // 10000000) + 1)) AS k))
SELECT host, tick_ts, 'heartbeat' AS message, 'trigger' AS program, ['heartbeat'] AS tags FROM ticks"""

# DuckDB: typed process lines of every capture.
PROCESS_LINES_SQL = r"""
WITH caps AS (
  SELECT snapshot_id, host, ts,
         CASE WHEN ends_with(listing, chr(10)) THEN string_split(listing, chr(10))[:-2]
              ELSE string_split(listing, chr(10)) END AS lines
  FROM process_listings WHERE listing IS NOT NULL
),
numbered AS (
  SELECT snapshot_id, host, ts, unnest(lines) AS line, unnest(range(1, len(lines) + 1)) AS line_no FROM caps
),
runs AS (
  SELECT snapshot_id, host, ts, line_no::INTEGER AS line_no,
         regexp_extract(line, '(?s)^ *([^ ]*) *([^ ]*) *([^ ]*) *([^ ]*) *(.*)', 1) AS pid_text,
         regexp_extract(line, '(?s)^ *([^ ]*) *([^ ]*) *([^ ]*) *([^ ]*) *(.*)', 2) AS cpu_text,
         regexp_extract(line, '(?s)^ *([^ ]*) *([^ ]*) *([^ ]*) *([^ ]*) *(.*)', 3) AS rss_text,
         regexp_extract(line, '(?s)^ *([^ ]*) *([^ ]*) *([^ ]*) *([^ ]*) *(.*)', 4) AS vsize_text,
         regexp_extract(line, '(?s)^ *([^ ]*) *([^ ]*) *([^ ]*) *([^ ]*) *(.*)', 5) AS cmd
  FROM numbered WHERE line_no >= 2
),
procs AS (
  SELECT *,
         CASE WHEN regexp_full_match(pid_text, '[+-]?[0-9]+') THEN try_cast(pid_text AS BIGINT) END AS pid,
         CASE WHEN regexp_full_match(cpu_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(cpu_text AS DOUBLE) END AS cpu,
         CASE WHEN regexp_full_match(rss_text, '[+-]?[0-9]+') THEN try_cast(rss_text AS BIGINT) END AS rss,
         CASE WHEN regexp_full_match(vsize_text, '[+-]?[0-9]+') THEN try_cast(vsize_text AS BIGINT) END AS vsize,
         CASE WHEN regexp_full_match(cpu_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(cpu_text AS DECIMAL(38,10)) END AS cpu_dec
  FROM runs
)
"""

# DuckDB: parse process listing.
PARSE_PROCESS_LISTING_SQL = PROCESS_LINES_SQL + r"""SELECT snapshot_id, host, ts, line_no, pid, cpu, rss, vsize, cmd FROM procs"""

# DuckDB: process top cpu.
PROCESS_TOP_CPU_SQL = PROCESS_LINES_SQL + r""",
ranked AS (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY cpu DESC, pid ASC, line_no ASC) AS rank
           FROM procs WHERE cpu IS NOT NULL)
SELECT snapshot_id, host, rank::INTEGER AS rank, pid, cpu, cmd FROM ranked WHERE rank <= 3"""

# DuckDB: monitor process snapshots.
MONITOR_PROCESS_SNAPSHOTS_SQL = PROCESS_LINES_SQL + r"""
SELECT snapshot_id, host, ts, line_no::VARCHAR || '.' || c.name AS field,
       CASE c.name WHEN 'pid' THEN pid_text WHEN 'cpu' THEN cpu_text WHEN 'rss' THEN rss_text
                   WHEN 'vsize' THEN vsize_text ELSE cmd END AS value
FROM procs, (VALUES ('pid'), ('cpu'), ('rss'), ('vsize'), ('cmd')) c(name)"""

# DuckDB: process memory by command.
PROCESS_MEMORY_BY_COMMAND_SQL = PROCESS_LINES_SQL + r"""
SELECT host, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour, regexp_extract(cmd, '^([^ ]*)', 1) AS command,
       count(*) AS n_samples, max(rss) AS max_rss, coalesce(sum(cpu_dec), 0)::DOUBLE AS cpu_sum
FROM procs GROUP BY ALL"""

# DuckDB: monitor snapshots.
MONITOR_SNAPSHOTS_SQL = r"""
WITH caps AS (
  SELECT *, to_timestamp((epoch_us(ts) // 10000000) * 10) AS window_start FROM process_listings WHERE listing IS NOT NULL
),
latest AS (
  SELECT * FROM caps QUALIFY row_number() OVER (PARTITION BY host, window_start ORDER BY ts DESC, snapshot_id DESC) = 1
),
split AS (
  SELECT host, window_start, snapshot_id,
         CASE WHEN ends_with(listing, chr(10)) THEN string_split(listing, chr(10))[:-2]
              ELSE string_split(listing, chr(10)) END AS lines
  FROM latest
),
procs AS (
  SELECT host, window_start, snapshot_id, len(lines) - 1 AS n_proc, unnest(CASE WHEN len(lines) > 1 THEN lines[2:] ELSE [NULL] END) AS line
  FROM split
),
cols AS (
  SELECT *, regexp_extract(line, '(?s)^ *([^ ]*) *([^ ]*) *([^ ]*)', 2) AS cpu_text,
            regexp_extract(line, '(?s)^ *([^ ]*) *([^ ]*) *([^ ]*)', 3) AS rss_text
  FROM procs
)
SELECT host, window_start, snapshot_id, max(n_proc)::INTEGER AS n_proc,
       coalesce(sum(CASE WHEN regexp_full_match(cpu_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(cpu_text AS DECIMAL(38,10)) END), 0)::DOUBLE AS cpu_total,
       coalesce(sum(CASE WHEN regexp_full_match(rss_text, '[+-]?[0-9]+') THEN try_cast(rss_text AS BIGINT) END), 0)::BIGINT AS rss_total
FROM cols GROUP BY host, window_start, snapshot_id"""
