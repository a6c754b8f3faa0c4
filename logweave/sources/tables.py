"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) keeps the plan
stable across files, lets Spark prune columns and push filters into the
parquet scan, and makes a streaming read possible on the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FIELD_PAIR = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]
)

SCHEMAS: dict[str, T.StructType] = {
    # One row per received log message, in arrival order.
    "log_messages": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("received_ts", T.TimestampType()),
            T.StructField("host", T.StringType()),
            T.StructField("program", T.StringType()),
            T.StructField("source", T.StringType()),
            T.StructField("pri", T.IntegerType()),
            T.StructField("message", T.StringType()),
            T.StructField("fields", T.ArrayType(FIELD_PAIR)),
            T.StructField("tags", T.ArrayType(T.StringType())),
        ]
    ),
    # Newline-framed payloads as received on a socket.
    "raw_frames": T.StructType(
        [
            T.StructField("frame_id", T.LongType()),
            T.StructField("received_ts", T.TimestampType()),
            T.StructField("peer", T.StringType()),
            T.StructField("payload", T.StringType()),
        ]
    ),
    # Log documents exported from a document store.
    "stored_documents": T.StructType(
        [
            T.StructField("doc_id", T.StringType()),
            T.StructField("DATE", T.StringType()),
            T.StructField("HOST", T.StringType()),
            T.StructField("SOURCE", T.StringType()),
            T.StructField("PROGRAM", T.StringType()),
            T.StructField("MESSAGE", T.StringType()),
        ]
    ),
    # Process tables captured by a periodic probe.
    "process_listings": T.StructType(
        [
            T.StructField("snapshot_id", T.LongType()),
            T.StructField("host", T.StringType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("listing", T.StringType()),
        ]
    ),
    # Reads (NULL v) and writes of a global string-to-string state.
    "state_ops": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("k", T.StringType()),
            T.StructField("v", T.StringType()),
        ]
    ),
    # Availability of message-queue partitions.
    "partition_status": T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("available", T.BooleanType()),
        ]
    ),
    # Ordered grok rule sets.
    "grok_rules": T.StructType(
        [
            T.StructField("rule_set", T.StringType()),
            T.StructField("rule_order", T.IntegerType()),
            T.StructField("pattern", T.StringType()),
            T.StructField("tags", T.ArrayType(T.StringType())),
        ]
    ),
    # Lines of the pattern files of a pattern directory.
    "pattern_lines": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("line", T.StringType()),
        ]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Read a folder of parquet files of one table as a stream of files."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )
