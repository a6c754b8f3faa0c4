"""Operational reports over the message table: distinct senders, frequent
message shapes, latency quantiles, receive lag and redelivery.

All are aggregations with partial (map-side) aggregation, so a hot host or
source is pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.fields import field_value
from logweave.functions.numbers import strict_long
from logweave.functions.text import utc_day
from logweave.sources.tables import read_table

# Shapes reported as frequent: at least this share of all rows. Any shape
# reaching it is reported with its exact count.
SHAPE_MIN_SHARE = 0.005
# Candidate shapes are found by hash first; a share below this cannot qualify.
SHAPE_CANDIDATE_SHARE = 0.004
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000
LATE_AFTER_S = 600.0


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_messages")


def approx_distinct_hosts_by_source_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sending hosts per receiving source and UTC day, and the row count.

    Counted as a two-level aggregation: (source, day, host) first, then
    (source, day). The intermediate table grows with the number of distinct
    senders, not with the rows, and the count is exact, which is within any
    error bound a sketch would be held to.
    """
    df = messages(spark, tables_dir).select("source", utc_day(F.col("received_ts")).alias("day"), "host")
    per_host = df.groupBy("source", "day", "host").agg(F.count(F.lit(1)).alias("_n"))
    return per_host.groupBy("source", "day").agg(
        F.count("host").cast("bigint").alias("hosts_est"),
        F.sum("_n").cast("bigint").alias("n_rows"),
    )


def message_shape(message: F.Column) -> F.Column:
    """The message with every maximal run of ASCII digits replaced by '#'."""
    return F.regexp_replace(F.coalesce(message, F.lit("")), "[0-9]+", "#")


def approx_top_message_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapes holding at least 0.5% of all messages, with their counts.

    Heavy hitters are found on 64-bit hashes of the shapes, so the shuffle
    carries (hash, count) pairs instead of message text. At most
    1 / 0.004 = 250 hashes can reach the candidate share, so the candidate set
    is broadcast with a proven bound; the candidates' exact texts and counts
    are then taken from the rows whose hash is a candidate.
    """
    shaped = messages(spark, tables_dir).select(message_shape(F.col("message")).alias("shape"))
    hashed = shaped.select("shape", F.xxhash64("shape").alias("_h"))
    counts = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
    total = messages(spark, tables_dir).count()
    candidates = counts.filter(F.col("_n") >= F.lit(total * SHAPE_CANDIDATE_SHARE)).select("_h")
    heavy = hashed.join(F.broadcast(candidates), "_h")
    exact = heavy.groupBy("shape").agg(F.count(F.lit(1)).alias("n_est"))
    return exact.filter(F.col("n_est") >= F.lit(total * SHAPE_MIN_SHARE)).select("shape", "n_est")


def approx_elapsed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of the 'elapsed_ms' field per program.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error 1/10,000 of the group size; each result is a value present in
    the group.
    """
    df = messages(spark, tables_dir).select("program", strict_long(field_value("elapsed_ms")).alias("v"))
    df = df.filter(F.col("v").isNotNull())
    agg = df.groupBy("program").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", QUANTILES, QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "program",
        "n",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def receive_lag_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: distinct messages, missing sender times, late and early arrivals, max lag."""
    df = messages(spark, tables_dir).select("source", "seq", "ts", "received_ts")
    # Copies share seq and are equal, so one row per (source, seq) suffices.
    once = df.groupBy("source", "seq").agg(F.first("ts").alias("ts"), F.first("received_ts").alias("received_ts"))
    lag = (F.unix_micros("received_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    once = once.withColumn("lag", lag)
    return once.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ts").isNull()).alias("n_no_ts"),
        F.count_if(F.col("lag") > F.lit(LATE_AFTER_S)).alias("n_late"),
        F.count_if(F.col("lag") < F.lit(0.0)).alias("n_ahead"),
        F.max("lag").alias("max_lag_s"),
    )


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: rows, distinct message numbers, redelivered numbers and extra rows."""
    per_seq = messages(spark, tables_dir).groupBy("source", "seq").agg(F.count(F.lit(1)).alias("_c"))
    out = per_seq.groupBy("source").agg(
        F.sum("_c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_seq"),
        F.count_if(F.col("_c") > 1).alias("n_redelivered"),
    )
    return out.select(
        "source",
        F.col("n_rows").cast("bigint"),
        F.col("n_seq").cast("bigint"),
        F.col("n_redelivered").cast("bigint"),
        (F.col("n_rows") - F.col("n_seq")).cast("bigint").alias("extra_rows"),
    )



IPV4_TEXT = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}\z"


def canonical_host(host: F.Column) -> F.Column:
    """A sender's identity across spellings: lower case, domain suffix dropped.

    Bare IPv4 addresses are kept as they are (mapping them to names needs a
    lookup table the messages do not carry).
    """
    return F.when(host.rlike(IPV4_TEXT), host).otherwise(F.split_part(F.lower(host), F.lit("."), F.lit(1)))


def host_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per canonical host: how many spellings it arrives under, its rows and the spellings.

    Grouping by exact host text splits one sender over several keys; this
    report shows which senders are affected and by how much. Two-level
    aggregation: (canonical, spelling) first, then canonical, so a hot host is
    pre-reduced in every task.
    """
    df = messages(spark, tables_dir).select(canonical_host(F.col("host")).alias("canonical_host"), "host")
    per_spelling = df.groupBy("canonical_host", "host").agg(F.count(F.lit(1)).alias("_n"))
    return per_spelling.groupBy("canonical_host").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.array_sort(F.collect_list("host")).alias("spellings"),
    )


def severity_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per host, facility and severity (priority = facility * 8 + severity).

    A NULL priority gives NULL facility and severity, counted as their own group.
    """
    df = messages(spark, tables_dir).select(
        "host",
        F.floor(F.col("pri") / F.lit(8)).cast("int").alias("facility"),
        F.pmod(F.col("pri"), F.lit(8)).cast("int").alias("severity"),
    )
    return df.groupBy("host", "facility", "severity").agg(F.count(F.lit(1)).alias("n"))



def message_rate_by_source_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival rate per receiving source and UTC minute: rows and distinct senders.

    Shows how load on each receiver varies over time, for sizing receivers
    and spotting bursts. Two-level aggregation: (source, minute, host) first,
    then (source, minute), so a hot sender is pre-reduced in every task.
    """
    from logweave.functions.text import floor_to_seconds

    df = messages(spark, tables_dir).select(
        "source", floor_to_seconds(F.col("received_ts"), 60).alias("minute"), "host"
    )
    per_host = df.groupBy("source", "minute", "host").agg(F.count(F.lit(1)).alias("_n"))
    return per_host.groupBy("source", "minute").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_hosts"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views), used to
# test the jobs above against an independent formulation.

# DuckDB: redelivery report.
REDELIVERY_REPORT_SQL = r"""
WITH per_seq AS (SELECT source, seq, count(*) AS c FROM log_messages GROUP BY source, seq)
SELECT source, sum(c)::BIGINT AS n_rows, count(*) AS n_seq, count(*) FILTER (WHERE c > 1) AS n_redelivered,
       (sum(c) - count(*))::BIGINT AS extra_rows
FROM per_seq GROUP BY source"""

# DuckDB: receive lag by source.
RECEIVE_LAG_BY_SOURCE_SQL = r"""
WITH once AS (SELECT DISTINCT source, seq, ts, received_ts FROM log_messages),
lagged AS (SELECT *, (epoch_us(received_ts) - epoch_us(ts)) / 1000000.0 AS lag FROM once)
SELECT source, count(*) AS n, count(*) FILTER (WHERE ts IS NULL) AS n_no_ts,
       count(*) FILTER (WHERE lag > 600) AS n_late, count(*) FILTER (WHERE lag < 0) AS n_ahead,
       max(lag)::DOUBLE AS max_lag_s
FROM lagged GROUP BY source"""

# DuckDB: approx distinct hosts by source day.
APPROX_DISTINCT_HOSTS_BY_SOURCE_DAY_SQL = r"""
SELECT source, (received_ts AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT host) AS hosts_est, count(*) AS n_rows
FROM log_messages GROUP BY ALL"""

# DuckDB: approx top message shapes.
APPROX_TOP_MESSAGE_SHAPES_SQL = r"""
WITH shapes AS (SELECT regexp_replace(coalesce(message, ''), '[0-9]+', '#', 'g') AS shape FROM log_messages),
counted AS (SELECT shape, count(*) AS n_est FROM shapes GROUP BY shape)
SELECT shape, n_est FROM counted WHERE n_est >= 0.005 * (SELECT count(*) FROM log_messages)"""

# DuckDB: host spelling variants.
HOST_SPELLING_VARIANTS_SQL = r"""
WITH c AS (
  SELECT CASE WHEN regexp_full_match(host, '[0-9]{1,3}(\.[0-9]{1,3}){3}') THEN host
              ELSE split_part(lower(host), '.', 1) END AS canonical_host, host
  FROM log_messages
),
per_spelling AS (SELECT canonical_host, host, count(*) AS n FROM c GROUP BY ALL)
SELECT canonical_host, count(*) AS n_spellings, sum(n)::BIGINT AS n_rows, list_sort(list(host)) AS spellings
FROM per_spelling GROUP BY canonical_host"""

# DuckDB: severity by host.
SEVERITY_BY_HOST_SQL = r"""
SELECT host, (pri // 8)::INTEGER AS facility, (pri % 8)::INTEGER AS severity, count(*) AS n
FROM log_messages GROUP BY ALL"""

# DuckDB: message rate by source and minute.
MESSAGE_RATE_BY_SOURCE_MINUTE_SQL = r"""
SELECT source, to_timestamp((epoch_us(received_ts) // 60000000) * 60) AS minute,
       count(*) AS n_rows, count(DISTINCT host) AS n_hosts
FROM log_messages GROUP BY ALL"""
