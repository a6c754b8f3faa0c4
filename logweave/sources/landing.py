"""Landed text files as messages: one message per line, no syslog parsing.

Files written by a receiver (raw socket payloads, tool output) are read with
Spark's text source, batch or streaming; each line becomes one message with
its file and receive time, so the parsing jobs can run on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import strip_final_cr


def _as_messages(lines: DataFrame, source: str) -> DataFrame:
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("received_ts"),
        F.lit(source).alias("source"),
        strip_final_cr(F.col("value")).alias("message"),
    ).filter(F.col("message") != "")


def read_landed_lines(spark: SparkSession, folder: str, source: str = "landed") -> DataFrame:
    """Every non-empty line of the text files in ``folder`` as a message."""
    return _as_messages(spark.read.text(folder, lineSep="\n"), source)


def stream_landed_lines(spark: SparkSession, folder: str, source: str = "landed", files_per_batch: int = 1) -> DataFrame:
    """The same, as a stream of newly landed files."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder, lineSep="\n")
    return _as_messages(lines, source)
